"""Readers for the prepared inputs shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.design import model_rows
from shelfcast.operators.cleaning import CleaningVariant, drop_extremes
from shelfcast.operators.enrichment import add_report_measures, prepare_report_sales
from shelfcast.operators.panel import get_requested_pairs
from shelfcast.operators.snapshot import build_snapshot, materialize_feature_lines
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import Table


def read_report_sales(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    enriched_path: str | None = None,
) -> DataFrame:
    """Read report sales from ``enriched_path`` if given, else run ``prepare_report_sales`` on the raw tables by ``keys``."""
    if enriched_path:
        return add_report_measures(drop_extremes(Table(spark, enriched_path).read()))
    data = RetailData(spark, data_dir)
    return prepare_report_sales(data.sales, data.items, keys)


def read_model_rows(
    data: RetailData,
    months: Sequence[int],
    variant: CleaningVariant = CleaningVariant.FILTERED,
    sales: DataFrame | None = None,
) -> DataFrame:
    """Return the boosted model's label and features per requested pair and target month, from daily sales by default."""
    lines = materialize_feature_lines(
        data.sales if sales is None else sales, data.requests, max(months), variant
    )
    return model_rows(
        build_snapshot(lines, get_requested_pairs(data.requests), data.items, months)
    )
