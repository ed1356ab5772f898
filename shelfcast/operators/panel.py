"""Transform daily sales into monthly totals, packed histories and dense panels.

*Lines* are cleaned sales projected to the columns needed for modelling: shop-item pair, block, price and ``is_dated``,
with the measures ``n_rows``, ``units``, ``revenue`` and ``units_missing``. One line may aggregate several rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    DATE_COL,
    FORECAST_BLOCK,
    ITEM_COL,
    SHOP_ITEM_KEYS,
    PRICE_COL,
    REQUEST_COL,
    SHOP_COL,
    DAILY_UNITS_COL,
)
from shelfcast.functions.history import MONTHS_COL, month_value
from shelfcast.operators.cleaning import (
    CleaningVariant,
    clean_sales,
    filter_block_range,
)
from shelfcast.operators.enrichment import attach_dimensions
from shelfcast.operators.joins import lookup
from shelfcast.operators.ordering import select_distinct
from shelfcast.sources.workspace import materialize

# A broadcast hash table with this many id pairs takes about 150 MB.
MAX_BROADCAST_REQUESTS = 2_000_000

QUARTER = ["units_1", "units_2", "units_3"]


def get_requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct shop-item pairs in the requests."""
    return select_distinct(requests, SHOP_ITEM_KEYS)


def filter_requested_pairs(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep only the rows of requested pairs.

    Apply this after an aggregation. A small request table is broadcast in a semi join, which Spark pushes
    below the aggregation. Otherwise an inner join, which is not pushed down, shuffles only the
    aggregated rows and so avoids skew. There are far fewer distinct shops and items than pairs, so where they
    are small enough to broadcast they still filter out most unrequested rows before the aggregation.
    """
    if requests.count() <= MAX_BROADCAST_REQUESTS:
        return df.join(
            broadcast(requests.select(*SHOP_ITEM_KEYS)), SHOP_ITEM_KEYS, "left_semi"
        )
    for key, n_distinct in zip(
        SHOP_ITEM_KEYS,
        requests.agg(*map(approx_count_distinct, SHOP_ITEM_KEYS)).first(),
        strict=True,
    ):
        if n_distinct <= MAX_BROADCAST_REQUESTS:
            df = df.join(broadcast(select_distinct(requests, [key])), key, "left_semi")
    return df.join(get_requested_pairs(requests), SHOP_ITEM_KEYS)


def materialize_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow numeric summary table, adding a broadcast hint if it is small enough."""
    materialized_df = materialize(df, label)
    return (
        broadcast(materialized_df)
        if materialized_df.count() * len(df.columns)
        <= MAX_BROADCAST_REQUESTS * len(SHOP_ITEM_KEYS)
        else materialized_df
    )


def attach_request_id(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join per-pair rows onto the requests, producing one row per request."""
    return lookup(requests.select(REQUEST_COL, *SHOP_ITEM_KEYS), df, SHOP_ITEM_KEYS)


def create_block_range(
    spark: SparkSession, first: int = 0, last: int = FORECAST_BLOCK
) -> DataFrame:
    """Create a DataFrame of the blocks from ``first`` to ``last``, inclusive."""
    return spark.range(first, last + 1, numPartitions=1).select(
        col("id").cast("int").alias(BLOCK_COL)
    )


def explode_blocks(
    df: DataFrame, first: Column | int = 0, last: Column | int = FORECAST_BLOCK
) -> DataFrame:
    """Repeat every row for each block from ``first`` to ``last``, without a shuffle."""
    return df.withColumn(BLOCK_COL, explode(sequence(lit(first), lit(last))))


def to_sales_lines(
    sales: DataFrame, variant: CleaningVariant = CleaningVariant.FILTERED
) -> DataFrame:
    """Clean raw sales, batch or streaming, and convert each row to a line."""
    return clean_sales(sales, variant).select(
        *SHOP_ITEM_KEYS,
        BLOCK_COL,
        PRICE_COL,
        col(DATE_COL).isNotNull().alias("is_dated"),
        lit(1).cast("bigint").alias("n_rows"),
        col(DAILY_UNITS_COL).alias("units"),
        "revenue",
        "units_missing",
    )


def aggregate_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines by pair, block, price and ``is_dated``. Every feature can still be computed from the result."""
    return lines.groupBy(*SHOP_ITEM_KEYS, BLOCK_COL, PRICE_COL, "is_dated").agg(
        *(F.sum(measure).alias(measure) for measure in ("n_rows", "units", "revenue")),
        F.max("units_missing").alias("units_missing"),
    )


def monthly_totals(lines: DataFrame, keys: Sequence[str] = SHOP_ITEM_KEYS) -> DataFrame:
    """Aggregate the measures for each key and block that has lines. Spark prunes any unused aggregates."""
    dated_price = when(col("is_dated"), col(PRICE_COL))
    return lines.groupBy(*keys, BLOCK_COL).agg(
        *(F.sum(measure).alias(measure) for measure in ("n_rows", "units", "revenue")),
        F.max("units_missing").alias("units_missing"),
        F.max(PRICE_COL).alias("max_price"),
        (F.sum(col(PRICE_COL) * col("n_rows")) / F.sum("n_rows")).alias("mean_price"),
        F.min(dated_price).alias("min_dated_price"),
        F.max(dated_price).alias("max_dated_price"),
        F.sum(when(col("is_dated"), col("units"))).alias("dated_units"),
    )


def pack_months(
    monthly_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Collect monthly rows into one packed history (a map from block to measures) per key, plus any ``extra_aggs``."""
    map_entry = struct(BLOCK_COL, struct(BLOCK_COL, *measures))
    return monthly_df.groupBy(*keys).agg(
        map_from_entries(collect_list(map_entry)).alias(MONTHS_COL), *extra_aggs
    )


def attach_history(
    keys_df: DataFrame,
    monthly_df: DataFrame,
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Left join the packed history onto each row of ``keys_df``. Keys with no monthly rows get an empty map."""
    keys = keys_df.columns
    packed_df = keys_df.join(
        pack_months(monthly_df, keys, measures, *extra_aggs), keys, "left"
    )
    return packed_df.withColumn(MONTHS_COL, coalesce(MONTHS_COL, create_map()))


def build_pair_histories(
    sales: DataFrame,
    requests: DataFrame,
    measures: Sequence[str],
    first: int,
    last: int,
) -> DataFrame:
    """Build the packed history of every requested pair from raw sales in blocks ``first`` to ``last``."""
    monthly_df = monthly_totals(to_sales_lines(filter_block_range(sales, first, last)))
    return attach_history(
        get_requested_pairs(requests),
        filter_requested_pairs(monthly_df, requests),
        measures,
    )


def build_last_quarter(
    sales: DataFrame, requests: DataFrame, target_month: int
) -> DataFrame:
    """Compute each requested pair's units in the target month and the three preceding months from raw sales.

    ``units_0`` is the target month, ``units_1`` to ``units_3`` are its lags, and ``recent_mean`` is the
    mean of the three lags. Empty months are filled with 0.
    """
    units_cols = ["units_0", *QUARTER]
    lines = to_sales_lines(
        filter_block_range(sales, target_month - len(QUARTER), target_month)
    )
    totals_df = lines.groupBy(*SHOP_ITEM_KEYS).agg(
        *(
            F.sum(when(col(BLOCK_COL) == target_month - lag, col("units"))).alias(name)
            for lag, name in enumerate(units_cols)
        )
    )
    units_df = (
        get_requested_pairs(requests)
        .join(totals_df, SHOP_ITEM_KEYS, "left")
        .fillna(0, units_cols)
    )
    return units_df.withColumn("recent_mean", sum(map(col, QUARTER)) / len(QUARTER))


def unpack_months(
    histories: DataFrame,
    measures: Sequence[str],
    first: Column | int = 0,
    last: Column | int = FORECAST_BLOCK,
) -> DataFrame:
    """Explode packed histories into one row per block, filling the measures of empty months with 0."""
    measure_exprs = {
        measure: month_value(measure, col(BLOCK_COL)) for measure in measures
    }
    return (
        explode_blocks(histories, first, last)
        .withColumns(measure_exprs)
        .drop(MONTHS_COL)
    )


def densify_sales(
    sales: DataFrame,
    requests: DataFrame,
    shops: DataFrame,
    items: DataFrame,
    last: int = FORECAST_BLOCK,
) -> DataFrame:
    """Return the daily rows of every requested pair in blocks 0 to ``last``, with a placeholder row per empty month.

    Each row gets the pair's lowest request id, shop and item names, and category. A pair's empty months stay
    in one array during the joins and are exploded only at the end. Rows are clustered by item, so a written
    panel stores each item name once per month rather than once per row.
    """
    sales = filter_block_range(sales, 0, last)
    pairs = materialize(
        requests.groupBy(*SHOP_ITEM_KEYS).agg(F.min(REQUEST_COL).alias(REQUEST_COL)),
        "pairs",
    )
    requested_sales_df = lookup(sales, pairs, SHOP_ITEM_KEYS, "inner").withColumns(
        {BLOCK_COL: array(BLOCK_COL), "is_placeholder": lit(False)}
    )

    active_blocks_df = sales.groupBy(*SHOP_ITEM_KEYS).agg(
        collect_set(BLOCK_COL).alias(BLOCK_COL)
    )
    empty_blocks = array_except(
        sequence(lit(0), lit(last)), coalesce(BLOCK_COL, array())
    )
    placeholders_df = pairs.join(active_blocks_df, SHOP_ITEM_KEYS, "left").withColumns(
        {BLOCK_COL: empty_blocks, "is_placeholder": lit(True)}
    )

    rebalanced_df = attach_dimensions(
        requested_sales_df.unionByName(placeholders_df, allowMissingColumns=True), shops
    ).hint("rebalance", ITEM_COL)
    enriched_df = attach_dimensions(rebalanced_df, items=items).sortWithinPartitions(
        ITEM_COL, SHOP_COL
    )
    detail_cols = [
        name for name in sales.columns if name not in (*SHOP_ITEM_KEYS, BLOCK_COL)
    ]
    return enriched_df.select(
        REQUEST_COL,
        *SHOP_ITEM_KEYS,
        explode(BLOCK_COL).alias(BLOCK_COL),
        "is_placeholder",
        *detail_cols,
        "shop_name",
        "item_name",
        CATEGORY_COL,
    )
