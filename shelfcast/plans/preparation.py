"""Jobs that clean, enrich, sort and densify the daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    floor,
    format_string,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.domain import (
    BLOCK_COL,
    DATE_COL,
    FORECAST_BLOCK,
    SHOP_ITEM_KEYS,
    PRICE_COL,
    DAILY_UNITS_COL,
)
from shelfcast.operators import cleaning, panel
from shelfcast.operators.enrichment import CatalogMatch, enrich_sales
from shelfcast.operators.evaluation import variant_impact
from shelfcast.operators.ordering import add_row_numbers
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import OutputFolder

# Spark zero-pads part-file numbers to five digits, so file names sort numerically only up to this many files.
RANGES_PER_FOLDER = 100_000


def enrich_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``enriched_sales``: sales of catalog items with category, calendar columns and monthly units."""
    data = RetailData(spark, data_dir)
    return OutputFolder(spark, output_dir).save(
        "enriched_sales", enrich_sales(data.sales, data.items)
    )


def trim_extreme_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales of catalog items, excluding null prices and the global minimum and maximum price."""
    data = RetailData(spark, data_dir)
    catalog_match = CatalogMatch.of(data.sales, data.items)
    return catalog_match.known_only(data.sales.filter(catalog_match.has_ordinary_price))


def clean_model_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``clean_sales``: drop price outliers, parse dates, add revenue, and fill, flag and clamp units."""
    sales = RetailData(spark, data_dir).sales
    cleaned = cleaning.clean_sales(cleaning.clamp_returns(sales, into="units_clamped"))
    projected = cleaned.select(
        *sales.columns, "revenue", "units_missing", "units_clamped"
    )
    return OutputFolder(spark, output_dir).save("clean_sales", projected)


def cleaning_variant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the requested pairs' labels and revenue per month under the two cleaning variants."""
    data = RetailData(spark, data_dir)
    return variant_impact(data.sales, data.requests)


def sorted_sales_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``sorted_sales``: all sales sorted by shop, item and date, with a global row number ``position``.

    Reading the files in path order yields the rows in ``position`` order.
    """
    sales = cleaning.parse_dates(RetailData(spark, data_dir).sales)
    # Break ties by input order so that heavily duplicated rows are spread across tasks, avoiding skew.
    with_row_id = sales.withColumn("origin", monotonically_increasing_id())
    numbered = add_row_numbers(
        with_row_id,
        [*SHOP_ITEM_KEYS, DATE_COL, BLOCK_COL, PRICE_COL, DAILY_UNITS_COL, "origin"],
    )
    section = format_string(
        "%05d", floor(spark_partition_id() / RANGES_PER_FOLDER)
    ).alias("section")
    sorted_sales = numbered.select(
        "position", *sales.columns, section
    ).sortWithinPartitions("section", "position")
    return (
        OutputFolder(spark, output_dir)
        .save("sorted_sales", sorted_sales, "section")
        .drop("section")
    )


def build_sales_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = FORECAST_BLOCK,
) -> DataFrame:
    """Write ``sales_panel``, partitioned by block: daily rows, or a placeholder, per requested pair and month."""
    data = RetailData(spark, data_dir)
    sales = cleaning.add_revenue(
        cleaning.parse_dates(cleaning.drop_price_outliers(data.sales))
    )
    dense_panel = panel.densify_sales(
        sales, data.requests, data.shops, data.items, target_month
    )
    return OutputFolder(spark, output_dir).save("sales_panel", dense_panel, BLOCK_COL)


def dense_monthly_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = FORECAST_BLOCK,
) -> DataFrame:
    """Write ``monthly_panel``: row count, units, max price and revenue for every requested pair and month."""
    data = RetailData(spark, data_dir)
    measures = ["n_rows", "units", "max_price", "revenue"]
    histories = panel.build_pair_histories(
        data.sales, data.requests, measures, 0, target_month
    )
    dense_panel = panel.unpack_months(histories, measures, 0, target_month)
    return OutputFolder(spark, output_dir).save("monthly_panel", dense_panel)
