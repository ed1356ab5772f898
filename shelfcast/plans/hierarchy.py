"""Hierarchical time series and coherent forecasts at the chain, shop and shop-item levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from shelfcast.domain import (
    BLOCK_COL,
    FORECAST_BLOCK,
    LAST_BLOCK,
    SHOP_ITEM_KEYS,
    DAILY_UNITS_COL,
)
from shelfcast.models import additive
from shelfcast.operators import hierarchy, series
from shelfcast.operators.cleaning import filter_block_range
from shelfcast.operators.ordering import select_distinct
from shelfcast.operators.panel import build_last_quarter
from shelfcast.plans.inputs import read_report_sales
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.workspace import materialize


def sales_hierarchy_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build monthly time series at the chain, shop and shop-item levels.

    Writes the series to ``hierarchy_series`` and each node's child count to ``hierarchy_nodes``.
    """
    output_folder = OutputFolder(spark, output_dir)
    leaf_series = series.build_monthly_series(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL]), SHOP_ITEM_KEYS
    )
    saved_series = output_folder.save(
        "hierarchy_series",
        hierarchy.rollup_hierarchy(
            leaf_series, SHOP_ITEM_KEYS, ["y"], by=[BLOCK_COL, "ds"]
        ),
    )
    pairs = select_distinct(
        saved_series.filter(col("level") == len(SHOP_ITEM_KEYS)), SHOP_ITEM_KEYS
    )
    output_folder.save(
        "hierarchy_nodes", hierarchy.rollup_hierarchy(pairs, SHOP_ITEM_KEYS)
    )
    return saved_series


def hierarchy_top_down_forecast(
    spark: SparkSession, data_dir: str, *, target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Disaggregate the chain-level additive forecast to shops and pairs in proportion to historical units."""
    last_month = target_month - 1
    sales = filter_block_range(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL]), 0, last_month
    )
    # Grouping sets compute monthly chain totals and per-pair totals (rows with a null block) in one pass.
    aggregated = sales.groupingSets(
        [[BLOCK_COL], SHOP_ITEM_KEYS], BLOCK_COL, *SHOP_ITEM_KEYS
    ).agg(F.sum(DAILY_UNITS_COL).alias(DAILY_UNITS_COL))
    totals = materialize(aggregated, "totals")
    chain_forecast = additive.forecast_series(
        series.build_series_histories(totals, last=last_month), 0, last_month
    )
    pair_units = totals.filter(isnull(BLOCK_COL)).withColumnRenamed(
        DAILY_UNITS_COL, "units"
    )
    return hierarchy.top_down(
        pair_units, lit(chain_forecast.filter(isnull("y")).first().yhat)
    )


def hierarchy_reconciled_forecast(
    spark: SparkSession, data_dir: str, *, target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Forecast the chain, shops and requested pairs with three-month medians, then reconcile the forecasts."""
    data = RetailData(spark, data_dir)
    base_forecasts = hierarchy.compute_median_forecasts(
        build_last_quarter(data.sales, data.requests, target_month)
    )
    return hierarchy.reconcile_forecasts(materialize(base_forecasts, "base-forecasts"))


def hierarchy_method_backtest(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Evaluate bottom-up, top-down and reconciled forecasts on the holdout month at every hierarchy level."""
    data = RetailData(spark, data_dir)
    return hierarchy.compare_reconciliation_methods(
        materialize(
            build_last_quarter(data.sales, data.requests, target_month), "quarter"
        )
    )


def crossed_forecast_reconciliation(
    spark: SparkSession, data_dir: str, *, target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Scale the pairs' three-month means toward last month's item and shop totals by iterative proportional fitting."""
    data = RetailData(spark, data_dir)
    pairs = build_last_quarter(data.sales, data.requests, target_month).select(
        *SHOP_ITEM_KEYS,
        col("recent_mean").alias("base_forecast"),
        col("units_1").alias("target")
    )
    return hierarchy.scale_to_margins(pairs)
