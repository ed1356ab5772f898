"""Sales reports.

Reports cover sales of catalog items, excluding rows at the global minimum and maximum price. Rows are not
deduplicated, returns are subtracted and null units count as 0. If ``enriched`` is the path to a table
written by ``enrich_daily_sales``, a report reads that instead of the raw tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    DATE_COL,
    LAST_BLOCK,
    MONTHLY_UNITS_COL,
    SHOP_ITEM_KEYS,
    PRICE_COL,
    SHOP_COL,
    DAILY_UNITS_COL,
)
from shelfcast.operators import profiling, reports
from shelfcast.operators.cleaning import drop_extremes, parse_dates, filter_block_range
from shelfcast.operators.enrichment import add_report_measures
from shelfcast.operators.ordering import get_first_n_rows
from shelfcast.operators.quantiles import value_counts
from shelfcast.plans.inputs import read_report_sales
from shelfcast.plans.preparation import dense_monthly_panel, enrich_daily_sales
from shelfcast.plans.profiles import (
    CALENDAR_FACTORS,
    CORRELATED_COLUMNS,
    DAILY_MEASURES,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import OutputFolder, Table
from shelfcast.sources.workspace import materialize


def monthly_pair_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    enriched: str | None = None
) -> DataFrame:
    """Write ``monthly_pair_sales`` (units and max price per pair and month) and a six-row preview."""
    out = OutputFolder(spark, output_dir)
    sales = read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL], enriched)
    monthly_sales = out.save("monthly_pair_sales", reports.monthly_pair_sales(sales))
    out.save(
        "monthly_pair_sales_preview",
        get_first_n_rows(monthly_sales, [*SHOP_ITEM_KEYS, BLOCK_COL]),
    )
    return monthly_sales


def units_by_shop(
    spark: SparkSession, data_dir: str, *, enriched: str | None = None
) -> DataFrame:
    """Rank shops by units sold over the full history."""
    return reports.units_by_shop(
        read_report_sales(spark, data_dir, [SHOP_COL], enriched)
    )


def assortment_by_shop(
    spark: SparkSession, data_dir: str, *, enriched: str | None = None
) -> DataFrame:
    """Rank shops by the number of distinct items and categories sold."""
    return reports.assortment_by_shop(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, CATEGORY_COL], enriched)
    )


def revenue_by_category(
    spark: SparkSession, data_dir: str, *, enriched: str | None = None
) -> DataFrame:
    """Rank categories by revenue, net of returns."""
    return reports.revenue_by_category(
        read_report_sales(spark, data_dir, [CATEGORY_COL], enriched)
    )


def units_by_month_day(
    spark: SparkSession, data_dir: str, *, enriched: str | None = None
) -> DataFrame:
    """Sum units sold by month and day of month, across all years."""
    return reports.units_by_month_day(_read_daily_units(spark, data_dir, enriched))


def units_by_year_month(
    spark: SparkSession, data_dir: str, *, enriched: str | None = None
) -> DataFrame:
    """Sum units sold by year and month of the sale date, and include the yearly total."""
    return reports.units_by_year_month(_read_daily_units(spark, data_dir, enriched))


def units_by_weekday(
    spark: SparkSession, data_dir: str, *, enriched: str | None = None
) -> DataFrame:
    """Rank the days of the week by units sold."""
    return reports.units_by_weekday(_read_daily_units(spark, data_dir, enriched))


def _read_daily_units(
    spark: SparkSession, data_dir: str, enriched: str | None
) -> DataFrame:
    """Return units sold per day, pre-aggregating so that each distinct date string is parsed only once."""
    units_by_date = (
        read_report_sales(spark, data_dir, [DATE_COL], enriched)
        .groupBy(DATE_COL)
        .agg(F.sum(DAILY_UNITS_COL).alias(DAILY_UNITS_COL))
    )
    return reports.aggregate_units_by_day(
        units_by_date if enriched else parse_dates(units_by_date)
    )


def best_item_per_shop(
    spark: SparkSession, data_dir: str, *, enriched: str | None = None
) -> DataFrame:
    """Find each shop's best-selling item, keeping all ties."""
    return reports.best_item_per_shop(
        read_report_sales(spark, data_dir, SHOP_ITEM_KEYS, enriched)
    )


def best_category_per_shop(
    spark: SparkSession, data_dir: str, *, enriched: str | None = None
) -> DataFrame:
    """Find each shop's best-selling category, keeping all ties."""
    return reports.best_category_per_shop(
        read_report_sales(spark, data_dir, [SHOP_COL, CATEGORY_COL], enriched)
    )


def assortment_sales_correlation(
    spark: SparkSession, data_dir: str, *, enriched: str | None = None
) -> DataFrame:
    """Correlate distinct item count with units sold across shops, per month and overall."""
    return reports.correlate_assortment_with_sales(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL], enriched)
    )


def item_life_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    panel: str | None = None
) -> DataFrame:
    """Summarize sales of the requested items by category and months since launch.

    If ``panel`` is the path to a ``monthly_panel`` table, only that and the catalog are read. Otherwise the
    panel is written first.
    """
    monthly_panel = (
        Table(spark, panel).read()
        if panel
        else dense_monthly_panel(spark, data_dir, output_dir)
    )
    return reports.compute_item_life_cycle(
        filter_block_range(monthly_panel, 0, LAST_BLOCK),
        RetailData(spark, data_dir).items,
    )


def exploratory_sales_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploratory profiles and reports, and return the top five rows for each of six findings.

    The raw sales are enriched once. Shape, summaries and densities cover all rows; counts, correlations
    and reports cover the rows that remain after trimming extreme prices. Most reports are derived from
    daily or per-pair aggregates.
    """
    out = OutputFolder(spark, output_dir)
    enriched = enrich_daily_sales(spark, data_dir, out.path)
    trimmed = add_report_measures(drop_extremes(enriched))
    daily_totals, pair_totals = run_concurrently(
        spark,
        [
            lambda: materialize(reports.aggregate_units_by_day(trimmed), "days"),
            lambda: materialize(
                trimmed.groupBy(*SHOP_ITEM_KEYS, CATEGORY_COL).agg(
                    F.sum(DAILY_UNITS_COL).alias(DAILY_UNITS_COL)
                ),
                "pairs",
            ),
        ],
    )
    saved_reports = out.save_all(
        shape_and_missing_cells=lambda: profiling.count_missing_cells(enriched),
        column_summary=lambda: profiling.column_summary(
            enriched, [*DAILY_MEASURES, MONTHLY_UNITS_COL]
        ),
        calendar_levels=lambda: profiling.count_factor_levels(
            enriched, CALENDAR_FACTORS
        ),
        price_density=lambda: profiling.compare_trimmed_density(enriched, PRICE_COL),
        monthly_units_density=lambda: profiling.density_curve(
            materialize(value_counts(enriched, MONTHLY_UNITS_COL), "value-counts")
        ),
        entity_counts=lambda: profiling.entity_counts(trimmed),
        correlations=lambda: profiling.correlation_matrix(trimmed, CORRELATED_COLUMNS),
        units_by_shop=reports.units_by_shop(pair_totals),
        assortment_by_shop=reports.assortment_by_shop(pair_totals),
        revenue_by_category=reports.revenue_by_category(trimmed),
        best_item_per_shop=reports.best_item_per_shop(pair_totals),
        best_category_per_shop=reports.best_category_per_shop(pair_totals),
        units_by_month_day=reports.units_by_month_day(daily_totals),
        units_by_year_month=reports.units_by_year_month(daily_totals),
        units_by_weekday=reports.units_by_weekday(daily_totals),
    )
    return out.save("headlines", reports.headlines(saved_reports))
