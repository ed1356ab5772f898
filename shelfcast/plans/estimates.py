"""Approximate reports with documented error bounds, for when exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import PRICE_COL, DAILY_UNITS_COL
from shelfcast.operators import sketches
from shelfcast.operators.cleaning import drop_price_outliers
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import OutputFolder


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall quartiles and 99th percentiles of price and units, within 0.1% rank error."""
    return sketches.estimate_column_quantiles(
        RetailData(spark, data_dir).sales, [PRICE_COL, DAILY_UNITS_COL]
    )


def approx_shop_assortment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each shop's monthly and cumulative distinct item counts, within 5% relative error.

    Writes ``assortment_sketches``, which can be merged over any range of months without rescanning the sales.
    """
    monthly_sketches = sketches.assortment_sketches(RetailData(spark, data_dir).sales)
    return sketches.estimate_cumulative_assortment(
        OutputFolder(spark, output_dir).save("assortment_sketches", monthly_sketches)
    )


def approx_item_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's median price across all shops, excluding price outliers, within 1% rank error."""
    return sketches.estimate_item_median_prices(
        drop_price_outliers(RetailData(spark, data_dir).sales)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that account for at least 1% of a shop's units, excluding returns."""
    return sketches.find_heavy_hitters(RetailData(spark, data_dir).sales)
