"""Profiling jobs for the enriched sales: null counts, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    DATE_COL,
    ITEM_COL,
    MONTHLY_UNITS_COL,
    SHOP_ITEM_KEYS,
    PRICE_COL,
    SHOP_COL,
    DAILY_UNITS_COL,
)
from shelfcast.operators import profiling, reports
from shelfcast.operators.cleaning import drop_extremes, parse_dates
from shelfcast.operators.enrichment import (
    CatalogMatch,
    attach_category,
    aggregate_catalog_sales_by_month,
    aggregate_by_calendar_month,
    add_calendar_columns,
    parse_sale_dates,
    drop_unknown_items,
    enrich_sales,
    aggregate_item_sales,
    collect_unknown_items,
    flag_unknown_items,
)
from shelfcast.operators.quantiles import value_counts
from shelfcast.plans.inputs import read_report_sales
from shelfcast.plans.preparation import enrich_daily_sales
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import Table
from shelfcast.sources.workspace import materialize

DAILY_MEASURES = [
    DATE_COL,
    "day",
    BLOCK_COL,
    SHOP_COL,
    ITEM_COL,
    CATEGORY_COL,
    PRICE_COL,
    DAILY_UNITS_COL,
]
CALENDAR_FACTORS = ["year", "month", "weekday"]
CORRELATED_COLUMNS = [
    MONTHLY_UNITS_COL,
    SHOP_COL,
    ITEM_COL,
    CATEGORY_COL,
    PRICE_COL,
    BLOCK_COL,
]


def missing_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and null count of each column of the enriched sales."""
    data = RetailData(spark, data_dir)
    null_patterns = attach_category(
        profiling.aggregate_missing_patterns(parse_dates(data.sales), ITEM_COL),
        data.items,
    )
    # The monthly total is never null, so substitute a literal to avoid the join.
    return profiling.count_missing_cells(
        add_calendar_columns(null_patterns).withColumn(MONTHLY_UNITS_COL, lit(0.0)),
        weight="n_rows",
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, quartiles and mean of each numeric and date column of the enriched sales."""
    data = RetailData(spark, data_dir)
    # Weighting each pair-month by its row count is equivalent to joining its values onto the daily rows.
    monthly_sales = flag_unknown_items(
        aggregate_by_calendar_month(data.sales), data.items
    )
    monthly_counts = profiling.count_column_values(
        monthly_sales,
        [*SHOP_ITEM_KEYS, CATEGORY_COL, MONTHLY_UNITS_COL],
        weight="n_rows",
        keys=["unknown"],
    )
    monthly_counts = materialize(monthly_counts, "monthly-counts")
    catalog_sales = drop_unknown_items(
        data.sales, data.items, collect_unknown_items(monthly_counts)
    )
    # Count values per column first, so each distinct date string is parsed only once.
    raw_cols = [DATE_COL, BLOCK_COL, PRICE_COL, DAILY_UNITS_COL]
    raw_counts = catalog_sales.groupingSets(
        [[name] for name in raw_cols], *raw_cols
    ).count()
    daily_counts = profiling.count_column_values(
        parse_sale_dates(raw_counts), [*raw_cols, "day"], weight="count"
    )
    counts = daily_counts.unionByName(
        monthly_counts.filter(isnull("unknown")).drop("unknown")
    )
    return profiling.summarize_value_counts(
        counts, [*DAILY_MEASURES, MONTHLY_UNITS_COL]
    )


def calendar_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct years, months and weekdays with their level codes and row counts."""
    data = RetailData(spark, data_dir)
    catalog_sales = CatalogMatch.of(data.sales, data.items).measures_by(
        data.sales, [DATE_COL]
    )
    raw_date_counts = catalog_sales.groupBy(DATE_COL).agg(
        F.sum("n_rows").alias("count")
    )
    return profiling.count_factor_levels(
        parse_sale_dates(raw_date_counts), CALENDAR_FACTORS, weight="count"
    )


def distinct_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of shops, items, categories, pairs and pair-months in the trimmed sales."""
    return profiling.entity_counts(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, CATEGORY_COL, BLOCK_COL])
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate IDs, price, block and monthly units. Monthly totals are computed before prices are trimmed."""
    data = RetailData(spark, data_dir)
    trimmed = enrich_sales(data.sales, data.items).filter(
        CatalogMatch.of(data.sales, data.items).has_ordinary_price
    )
    return profiling.correlation_matrix(trimmed, CORRELATED_COLUMNS)


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve of prices before and after trimming the extremes."""
    data = RetailData(spark, data_dir)
    return profiling.compare_trimmed_density(
        aggregate_item_sales(data.sales, data.items, [PRICE_COL]), PRICE_COL, "n_rows"
    )


def monthly_units_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve of monthly units per pair, weighting each pair-month by its row count."""
    data = RetailData(spark, data_dir)
    counts = value_counts(
        aggregate_catalog_sales_by_month(data.sales, data.items),
        MONTHLY_UNITS_COL,
        weight="n_rows",
    )
    return profiling.density_curve(materialize(counts, "value-counts"))


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and kurtosis of prices and monthly units, before and after trimming."""
    data = RetailData(spark, data_dir)
    stage_filters = {
        "all": lit(True),
        "trimmed": CatalogMatch.of(data.sales, data.items).has_ordinary_price,
    }
    return profiling.distribution_shape(
        enrich_sales(data.sales, data.items),
        [PRICE_COL, MONTHLY_UNITS_COL],
        stage_filters,
    )


def sales_variance_by_factor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    enriched: str | None = None
) -> DataFrame:
    """Compute the share of variance in monthly units explained by each categorical column of the trimmed sales.

    If ``enriched`` is the path to an ``enriched_sales`` table, only that is read. Otherwise it is written first.
    """
    enriched_sales = (
        Table(spark, enriched).read()
        if enriched
        else enrich_daily_sales(spark, data_dir, output_dir)
    )
    return profiling.compute_variance_by_factor(
        drop_extremes(enriched_sales),
        MONTHLY_UNITS_COL,
        [*SHOP_ITEM_KEYS, CATEGORY_COL, *CALENDAR_FACTORS],
    )


def series_sparsity_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by their number of months with sales, which limits what a per-pair model can learn."""
    sales = read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL])
    return reports.profile_sparsity(sales, RetailData(spark, data_dir).requests)
