"""Feature snapshot: join all feature groups per shop-item pair and target month, then impute and derive features."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    inline_outer,
    isnull,
    least,
    lit,
    nullifzero,
    nvl2,
    struct,
    when,
)

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    ITEM_COL,
    MONTHLY_UNITS_COL,
    SHOP_ITEM_KEYS,
    PRICE_COL,
    SHOP_COL,
    TARGET_MONTH_COL,
)
from shelfcast.functions.dates import block_to_month
from shelfcast.functions.history import MONTHS_COL
from shelfcast.functions.numeric import null_to_zero, revenue
from shelfcast.operators import features
from shelfcast.operators.cleaning import CleaningVariant, filter_block_range
from shelfcast.operators.columns import fill_by_prefix
from shelfcast.operators.enrichment import attach_dimensions
from shelfcast.operators.features import LABEL, LAG_DEPTH, STATS
from shelfcast.operators.joins import lookup
from shelfcast.operators.panel import (
    aggregate_lines,
    materialize_lookup_table,
    filter_requested_pairs,
    to_sales_lines,
)
from shelfcast.operators.quantiles import fits_in_one_task
from shelfcast.session import run_concurrently, temporary_settings
from shelfcast.sources.workspace import materialize

_LAGS = range(1, LAG_DEPTH + 1)

SNAPSHOT_COLUMNS = [
    *SHOP_ITEM_KEYS,
    "total_num_sales",
    "price",
    LABEL,
    *(f"price_{stat}" for stat in STATS),
    *(f"price_{stat}_all" for stat in STATS),
    "first_month",
    BLOCK_COL,
    *(f"last_sales{lag}" for lag in _LAGS),
    *(f"last_price{lag}" for lag in _LAGS),
    "last_sales1_3_mean",
    *(f"total_num_sales_{stat}" for stat in STATS),
    "no_sales",
    *(f"total_sales_{stat}" for stat in STATS),
    "num_item",
    "item_name",
    CATEGORY_COL,
    "past_total_num_sales_max",
    "item_category_name",
    "shop_name",
    "diff_price1",
    "diff_price2",
    "duration",
    "diff_sales_mean",
    "diff_sales_max",
    *(f"diff_sales_{lag}" for lag in _LAGS[:-1]),
    "is_release_month",
    "month",
]

ZERO_FILLED_PREFIXES = ("last_", "price_", "diff_")

# A task can aggregate and sort this many sales lines and pairs in a few hundred MB of memory.
LINES_PER_TASK = 500_000
# Without this, Spark reshuffles two tables co-partitioned by item in order to join them on shop and item.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_requested_lines(
    sales: DataFrame,
    requests: DataFrame,
    last_block: int,
    variant: CleaningVariant = CleaningVariant.FILTERED,
) -> DataFrame:
    """Aggregate raw sales into sales lines for the requested pairs in blocks 0 to ``last_block``."""
    return filter_requested_pairs(
        aggregate_lines(
            to_sales_lines(filter_block_range(sales, 0, last_block), variant)
        ),
        requests,
    )


def materialize_feature_lines(
    sales: DataFrame,
    requests: DataFrame,
    last_block: int,
    variant: CleaningVariant = CleaningVariant.FILTERED,
) -> DataFrame:
    """Materialize ``build_requested_lines`` so that several feature groups share one scan of the daily sales."""
    return materialize(
        build_requested_lines(sales, requests, last_block, variant), "lines"
    )


def impute_prices(df: DataFrame) -> DataFrame:
    """Fill null pair-level price statistics from the item level, and zero or null lag prices with the median."""
    stats = {
        f"price_{stat}": coalesce(f"price_{stat}", f"price_{stat}_all")
        for stat in STATS
    }
    lags = {
        f"last_price{lag}": coalesce(nullifzero(f"last_price{lag}"), "price_median")
        for lag in _LAGS
    }
    return df.withColumns(stats).withColumns(lags)


def add_price_trends(df: DataFrame) -> DataFrame:
    """Add the differences between the latest price and the pair-level and item-level medians."""
    latest_price = col("last_price1")
    return df.withColumns(
        {
            "diff_price1": latest_price - col("price_median"),
            "diff_price2": latest_price - col("price_median_all"),
        }
    )


def add_item_age(df: DataFrame) -> DataFrame:
    """Add the item's age in months and a flag for items with no prior sales, and cap ``no_sales`` at that age."""
    age = null_to_zero(col(TARGET_MONTH_COL) - col("first_month"))
    return df.withColumns(
        {
            "duration": age,
            "no_sales": least("no_sales", age),
            "is_release_month": (age == 0).cast("int"),
        }
    )


def add_sales_trends(df: DataFrame) -> DataFrame:
    """Add the differences between the latest month's units and the mean, the maximum and each earlier lag."""
    baselines = {"mean": "total_num_sales_mean", "max": "total_num_sales_max"}
    baselines |= {str(lag): f"last_sales{lag + 1}" for lag in _LAGS[:-1]}
    latest_units = col("last_sales1")
    return df.withColumns(
        {
            f"diff_sales_{name}": latest_units - col(baseline)
            for name, baseline in baselines.items()
        }
    )


def attach_launch_sales(df: DataFrame, launches: DataFrame) -> DataFrame:
    """Join the output of ``compute_launch_sales_max`` on target month, shop and category, using null-safe equality."""
    return lookup(
        df, launches.drop("n_pairs"), [TARGET_MONTH_COL, SHOP_COL, CATEGORY_COL]
    )


def apply_cold_start(df: DataFrame) -> DataFrame:
    """Set a new item's ``last_sales1`` to the maximum launch sales in its shop and category."""
    is_new = col("is_release_month") == 1
    return df.withColumn(
        "last_sales1",
        when(is_new, col("past_total_num_sales_max")).otherwise(col("last_sales1")),
    )


def _repartition_by_item(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition sales lines by item in a single shuffle that all pair-level and item-level feature groups reuse.

    Spark only reuses identical exchanges, and would push each feature group's filters and projections below this
    one. Packing the columns into a struct and inlining it blocks that pushdown. Revenue stays outside the struct
    so that Spark can still prune it when no feature group reads it.
    """
    packed_row = array(struct(*lines.drop(ITEM_COL, "revenue").columns))
    return lines.repartition(num_partitions, ITEM_COL).select(
        ITEM_COL, "revenue", inline(packed_row)
    )


def _materialize_pair_features(
    lines: DataFrame, pairs: DataFrame, items: DataFrame, months: Sequence[int]
) -> tuple[DataFrame, list[Column]]:
    """Materialize one row per pair with its summaries, pair and item prices for all months, and ``catalog`` rows.

    All inputs are co-partitioned by item, so the joins need no further shuffle and no packed history is shuffled.
    If any item is too large for one task, the data is partitioned by pair instead and item data is joined with a
    lookup. Also returns the column expressions that select a target month's prices.
    """
    pair_keys = lines.select(*SHOP_ITEM_KEYS).union(pairs.select(*SHOP_ITEM_KEYS))
    max_pair_lines, max_item_lines, n_lines = features.count_lines(pair_keys)
    catalog_agg = collect_list(struct(*items.drop(ITEM_COL).columns)).alias("catalog")
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    # Put the item key first so that the joins by pair and by item share one sort.
    pairs, null_id_catalog = pairs.select(ITEM_COL, SHOP_COL), items.filter(
        isnull(ITEM_COL)
    ).agg(catalog_agg)
    if copartitioned := fits_in_one_task(max_item_lines):
        num_partitions = parallelism * max(
            1, math.ceil(n_lines / LINES_PER_TASK / parallelism)
        )
        lines, pairs, items = _repartition_by_item(lines, num_partitions), *(
            df.repartition(num_partitions, ITEM_COL) for df in (pairs, items)
        )
    summaries = features.summarize_pairs(
        lines,
        pairs,
        ["units", "max_price", "mean_price", "units_missing"],
        copartitioned,
    )
    pair_prices = features.compute_pair_price_stats(
        lines, months, max_pair_lines, copartitioned
    )
    item_prices = features.compute_item_price_stats(
        lines, months, max_item_lines, copartitioned
    )
    pair_pivot, pair_price_cols = features.pivot_target_months(
        pair_prices, SHOP_ITEM_KEYS, months
    )
    item_pivot, item_price_cols = features.pivot_target_months(
        item_prices, [ITEM_COL], months
    )
    pair_features = summaries.join(pair_pivot, pairs.columns, "left")
    catalog = items.groupBy(ITEM_COL).agg(catalog_agg)
    if copartitioned:
        joined = pair_features.join(item_pivot, ITEM_COL, "left").join(
            catalog, ITEM_COL, "left"
        )
        # Match null item IDs to each other, like the null-safe join in ``lookup``.
        joined = joined.withColumn(
            "catalog", nvl2(col(ITEM_COL), col("catalog"), null_id_catalog.scalar())
        )
    else:
        # Join the catalog and item prices first, so that the pairs are shuffled by item at most once.
        joined = lookup(
            pair_features, catalog.join(item_pivot, ITEM_COL, "full"), [ITEM_COL]
        )
    with temporary_settings(lines.sparkSession, _COPARTITION_JOIN_CONF):
        materialized = materialize(joined, "pairs", {"compression": "zstd"})
    return materialized, [
        column.alias(name)
        for name, column in (pair_price_cols | item_price_cols).items()
    ]


def assemble_features(
    lines: DataFrame, pairs: DataFrame, items: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Join the pair-level, item-level and shop-level feature groups into one row per pair and target month.

    Pair and item features are joined before exploding by target month, and the shop summaries are materialized
    for a broadcast join, so the wide rows are only built after the last shuffle.
    """
    summaries, price_cols = _materialize_pair_features(lines, pairs, items, months)

    def build_pair_features() -> DataFrame:
        with_catalog = summaries.select("*", inline_outer("catalog"))
        histories = features.explode_target_months(with_catalog, months).select(
            TARGET_MONTH_COL, SHOP_COL, *items.columns, MONTHS_COL, *price_cols
        )
        return features.add_sales_stats(
            features.add_lags(features.add_target_label(histories))
        )

    def materialize_shop_features() -> DataFrame:
        return materialize_lookup_table(
            features.build_shop_features(lines, summaries, summaries, months), "shops"
        )

    def materialize_launch_sales() -> DataFrame:
        return materialize_lookup_table(
            features.compute_launch_sales_max(summaries, items, months), "launches"
        )

    pair_features, shop_features, launches = run_concurrently(
        lines.sparkSession,
        [build_pair_features, materialize_shop_features, materialize_launch_sales],
    )
    return attach_launch_sales(
        lookup(pair_features, shop_features, [TARGET_MONTH_COL, SHOP_COL]), launches
    )


def build_snapshot(
    lines: DataFrame,
    pairs: DataFrame,
    items: DataFrame,
    months: Sequence[int],
    shops: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Return ``target_month`` and ``SNAPSHOT_COLUMNS`` for every pair, except name columns from omitted dimensions.

    Step order matters: price trends use the imputed prices, sales trends are computed before the
    cold-start value is applied, and nulls are filled with 0 only at the end.
    """
    latest_block = col(TARGET_MONTH_COL) - 1
    snapshot = (
        assemble_features(lines, pairs, items, months)
        .transform(attach_dimensions, shops=shops, categories=categories)
        .transform(impute_prices)
        .transform(add_price_trends)
        .transform(add_item_age)
        .transform(add_sales_trends)
        .transform(apply_cold_start)
        .withColumns({BLOCK_COL: latest_block, "month": block_to_month(latest_block)})
        .transform(fill_by_prefix, ZERO_FILLED_PREFIXES)
    )
    available_cols = set(snapshot.columns)
    return snapshot.select(
        TARGET_MONTH_COL, *(name for name in SNAPSHOT_COLUMNS if name in available_cols)
    )


def forecasts_to_lines(forecasts: DataFrame) -> DataFrame:
    """Convert snapshot rows with a forecast into sales lines for their target month, as input for the next month.

    The latest price is carried forward. A forecast below 0.5 still contributes its units, but is treated
    as a month without a sale and does not count as a price observation.
    """
    units = col(MONTHLY_UNITS_COL)
    price = col("last_price1")
    has_sale = units >= 0.5
    return forecasts.select(
        *SHOP_ITEM_KEYS,
        col(TARGET_MONTH_COL).alias(BLOCK_COL),
        price.alias(PRICE_COL),
        has_sale.alias("is_dated"),
        lit(1).cast("bigint").alias("n_rows"),
        units.alias("units"),
        revenue(price, units).alias("revenue"),
        (~has_sale).cast("int").alias("units_missing"),
    )
