"""Sales reports. Input sales come from ``prepare_report_sales`` and must include each report's grouping keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    DATE_COL,
    ITEM_COL,
    SHOP_ITEM_KEYS,
    SHOP_COL,
    DAILY_UNITS_COL,
)
from shelfcast.functions.statistics import pearson_corr
from shelfcast.operators.enrichment import attach_category, add_calendar_columns
from shelfcast.operators.ordering import (
    select_distinct,
    rank_top_k,
    get_max_rows_per_key,
    rank_by,
)


def monthly_pair_sales(sales: DataFrame) -> DataFrame:
    """Aggregate units, max price and row count per block and shop-item pair, omitting months without rows."""
    return sales.groupBy(BLOCK_COL, *SHOP_ITEM_KEYS).agg(
        F.sum(DAILY_UNITS_COL).alias("item_sold"),
        F.max("max_price").alias("max_price"),
        F.sum("n_rows").alias("n_rows"),
    )


def units_by_shop(sales: DataFrame) -> DataFrame:
    """Sum units per shop and rank the shops by that total."""
    totals = sales.groupBy(SHOP_COL).agg(
        F.sum(DAILY_UNITS_COL).alias("total_sale_per_shop")
    )
    return totals.withColumn("sales_rank", rank_by("total_sale_per_shop"))


def assortment_by_shop(sales: DataFrame) -> DataFrame:
    """Count distinct items and categories per shop and rank the shops by each count."""
    item_counts = (
        select_distinct(sales, [SHOP_COL, CATEGORY_COL, ITEM_COL])
        .groupBy(SHOP_COL, CATEGORY_COL)
        .count()
    )
    totals = item_counts.groupBy(SHOP_COL).agg(
        F.sum("count").alias("total_items_inshop"),
        count(CATEGORY_COL).alias("total_categories"),
    )
    return totals.withColumns(
        {
            "items_rank": rank_by("total_items_inshop"),
            "categories_rank": rank_by("total_categories"),
        }
    )


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Sum revenue net of returns per category and rank the categories by that total, rounded to cents."""
    totals = sales.groupBy(CATEGORY_COL).agg(F.sum("net_revenue").alias("total_sold"))
    return totals.withColumn("revenue_rank", rank_by(F.round("total_sold", 2)))


def aggregate_units_by_day(sales: DataFrame) -> DataFrame:
    """Sum units per sale date and add calendar columns, as input for the three calendar reports.

    Dates must already be parsed. Sales with a null date are excluded.
    """
    daily = sales.groupBy(DATE_COL).agg(
        F.sum(DAILY_UNITS_COL).alias(DAILY_UNITS_COL), count(DATE_COL).alias("n_dated")
    )
    # A filter on the date itself would be pushed below the aggregation and parse every date twice.
    return add_calendar_columns(daily.filter(col("n_dated") > 0).drop("n_dated"))


def units_by_month_day(daily_units: DataFrame) -> DataFrame:
    """Sum units per month and day across all years."""
    return daily_units.groupBy("month", "day").agg(
        F.sum(DAILY_UNITS_COL).alias("total_everyday")
    )


def units_by_year_month(daily_units: DataFrame) -> DataFrame:
    """Sum units per year and month, and add the yearly total."""
    monthly = daily_units.groupBy("year", "month").agg(
        F.sum(DAILY_UNITS_COL).alias("month_units")
    )
    return monthly.withColumn(
        "year_units", F.sum("month_units").over(Window.partitionBy("year"))
    )


def units_by_weekday(daily_units: DataFrame) -> DataFrame:
    """Sum units per day of the week and rank the days by that total."""
    totals = daily_units.groupBy("weekday").agg(
        F.sum(DAILY_UNITS_COL).alias("total_sales")
    )
    return totals.withColumn("sales_rank", rank_by("total_sales"))


def best_item_per_shop(sales: DataFrame) -> DataFrame:
    """Return each shop's top-selling item by units, including ties."""
    return _get_top_sellers_per_shop(sales, ITEM_COL, "most_sold_item_total")


def best_category_per_shop(sales: DataFrame) -> DataFrame:
    """Return each shop's top-selling category by units, including ties."""
    return _get_top_sellers_per_shop(sales, CATEGORY_COL, "most_sold_category_total")


def _get_top_sellers_per_shop(
    sales: DataFrame, id_col: str, metric_col: str
) -> DataFrame:
    return get_max_rows_per_key(
        sales.groupBy(SHOP_COL, id_col).agg(F.sum(DAILY_UNITS_COL).alias(metric_col)),
        [SHOP_COL],
        metric_col,
    )


def correlate_assortment_with_sales(sales: DataFrame) -> DataFrame:
    """Correlate the shops' distinct item counts with their units sold, per block and overall (null block)."""
    shop_totals = sales.groupingSets(
        [[SHOP_COL, BLOCK_COL], [SHOP_COL]], SHOP_COL, BLOCK_COL
    ).agg(
        count_distinct(ITEM_COL).alias("n_items"), F.sum(DAILY_UNITS_COL).alias("units")
    )
    return shop_totals.groupBy(BLOCK_COL).agg(
        count("*").alias("n_shops"),
        pearson_corr(col("n_items"), col("units")).alias("r"),
    )


def profile_sparsity(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Group shop-item pairs by active month count, reporting total and requested pairs, mean span and units.

    Active months are encoded as one bitmask per 64 blocks, so a task holds an entry per pair rather than per month.
    """
    block = col(BLOCK_COL)
    word_index = shiftright(BLOCK_COL, 6)
    word_stats = sales.groupBy(*SHOP_ITEM_KEYS, word_index.alias("word")).agg(
        bit_count(bit_or(expr(f"shiftleft(1L, {BLOCK_COL} & 63)"))).alias("n_months"),
        F.min(block).alias("first"),
        F.max(block).alias("last"),
        F.sum(DAILY_UNITS_COL).alias("units"),
    )
    flagged = word_stats.unionByName(
        requests.select(*SHOP_ITEM_KEYS, lit(True).alias("requested")),
        allowMissingColumns=True,
    )
    pairs = flagged.groupBy(*SHOP_ITEM_KEYS).agg(
        F.sum("n_months").cast("int").alias("n_months"),
        (F.max("last") - F.min("first") + 1).alias("span"),
        F.sum("units").alias("units"),
        F.max("requested").alias("requested"),
    )
    histogram = (
        pairs.filter(isnotnull("n_months"))
        .groupBy("n_months")
        .agg(
            count("*").alias("n_pairs"),
            count("requested").alias("n_requested"),
            avg("span").alias("mean_span"),
            F.sum("units").alias("units"),
        )
    )
    return histogram.withColumn(
        "pair_share", col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy())
    )


def compute_item_life_cycle(panel: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate the dense monthly panel by category and item ``age`` in months since launch.

    Items that never sold are excluded, as are items sold in block 0, whose launch month is unknown.
    ``launch_ratio`` is the units divided by the same items' units at age 0.
    """
    has_sales = col("n_rows") > 0
    monthly = panel.groupBy(ITEM_COL, BLOCK_COL).agg(
        count("*").alias("n_pairs"),
        count_if(has_sales).alias("n_selling"),
        F.sum("units").alias("units"),
    )
    # There is now one row per item and month, so each window partition is small.
    launch = F.min(when(col("n_selling") > 0, struct(BLOCK_COL, "units"))).over(
        Window.partitionBy(ITEM_COL)
    )
    with_age = monthly.withColumn("launch", launch).withColumn(
        "age", col(BLOCK_COL) - col("launch")[BLOCK_COL]
    )
    launched = attach_category(
        with_age.filter((col("launch")[BLOCK_COL] > 0) & (col("age") >= 0)),
        items,
        "left",
    )
    n_pairs = F.sum("n_pairs")
    launch_units = F.sum("launch.units")
    return launched.groupBy(CATEGORY_COL, "age").agg(
        count("*").alias("n_items"),
        n_pairs.alias("n_pairs"),
        (F.sum("units") / n_pairs).alias("mean_units"),
        (F.sum("n_selling") / n_pairs).alias("selling_share"),
        when(launch_units > 0, F.sum("units") / launch_units).alias("launch_ratio"),
    )


def headlines(reports: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """Return the top ``k`` rows of six rankings, given the shop, category and best-seller reports keyed by name."""
    ranking_specs = {
        "shop_units": (reports["units_by_shop"], SHOP_COL, "total_sale_per_shop"),
        "shop_items": (reports["assortment_by_shop"], SHOP_COL, "total_items_inshop"),
        "shop_categories": (
            reports["assortment_by_shop"],
            SHOP_COL,
            "total_categories",
        ),
        "category_revenue": (
            reports["revenue_by_category"],
            CATEGORY_COL,
            "total_sold",
        ),
        "best_item": (
            reports["best_item_per_shop"].groupBy(ITEM_COL).count(),
            ITEM_COL,
            "count",
        ),
        "best_category": (
            reports["best_category_per_shop"].groupBy(CATEGORY_COL).count(),
            CATEGORY_COL,
            "count",
        ),
    }
    rankings = [
        rank_top_k(report, id_col, metric_col, k).select(
            lit(name).alias("finding"),
            "position",
            col(id_col).alias("subject_id"),
            col(metric_col).cast("double").alias("value"),
        )
        for name, (report, id_col, metric_col) in ranking_specs.items()
    ]
    return reduce(DataFrame.unionByName, rankings)
