"""Point-in-time feature groups.

Every feature table has a ``target_month`` column and, except for the label, uses only earlier blocks. Multiple
target months are computed together. The ``add_*`` functions take packed histories; the others take sales
lines, where only sales with a valid date count toward price and launch features. Set ``prepartitioned`` when
the lines are already partitioned by item, to avoid another shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    map_values,
    min_by,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    ITEM_COL,
    SHOP_ITEM_KEYS,
    PRICE_COL,
    SHOP_COL,
    TARGET_MONTH_COL,
    UNITS_CAP,
)
from shelfcast.functions.history import (
    MONTHS_COL,
    array_sum,
    month_value,
    zero_padded_median,
    zero_padded_nth,
    trailing_mean,
    values_before,
)
from shelfcast.functions.numeric import as_label, null_to_zero
from shelfcast.functions.statistics import row_count
from shelfcast.operators.enrichment import attach_category
from shelfcast.operators.ordering import select_distinct
from shelfcast.operators.panel import attach_history, monthly_totals, pack_months
from shelfcast.operators.quantiles import describe, fits_in_one_task, value_counts
from shelfcast.sources.workspace import ship_library

LAG_DEPTH = 5
LABEL = "total_num_sales_limited"

# Maps the feature name suffix of each summary statistic to its column name in ``describe``.
STATS = {
    "min": "minimum",
    "mean": "mean",
    "median": "median",
    "max": "maximum",
    "sd": "sd",
}


def explode_target_months(df: DataFrame, target_months: Sequence[int]) -> DataFrame:
    """Repeat every row for each target month."""
    return df.withColumn(TARGET_MONTH_COL, explode(lit(list(target_months))))


def _explode_and_filter_history(
    df: DataFrame, target_months: Sequence[int]
) -> DataFrame:
    return explode_target_months(df, target_months).filter(
        col(BLOCK_COL) < col(TARGET_MONTH_COL)
    )


def _prepare_price_lines(
    lines: DataFrame,
    keys: Sequence[str],
    target_months: Sequence[int],
    max_distinct_prices: int,
    prepartitioned: bool,
) -> DataFrame:
    """Return the dated lines before each target month.

    If each key fits in one task, the lines are first partitioned by key so that no further shuffle is needed.
    """
    dated_df = lines.filter("is_dated")
    return _explode_and_filter_history(
        (
            dated_df.repartition(*keys)
            if fits_in_one_task(max_distinct_prices) and not prepartitioned
            else dated_df
        ),
        target_months,
    )


def pivot_target_months(
    df: DataFrame, keys: Sequence[str], target_months: Sequence[int]
) -> tuple[DataFrame, dict]:
    """Pivot target months into columns. Return one row per key, and expressions that select a target month's values."""
    value_cols = [name for name in df.columns if name not in (TARGET_MONTH_COL, *keys)]
    month_conditions = {
        i: col(TARGET_MONTH_COL) == month for i, month in enumerate(target_months)
    }
    pivot_exprs = [
        F.max(when(is_month, col(name))).alias(f"{name}_{i}")
        for name in value_cols
        for i, is_month in month_conditions.items()
    ]
    select_exprs = {
        name: coalesce(
            *(
                when(is_month, col(f"{name}_{i}"))
                for i, is_month in month_conditions.items()
            )
        )
        for name in value_cols
    }
    return df.groupBy(*keys).agg(*pivot_exprs), select_exprs


def add_target_label(histories: DataFrame) -> DataFrame:
    """Add the target month's units, mean price and capped label. These are never used as model inputs."""
    target_month = col(TARGET_MONTH_COL)
    units = month_value("units", target_month)
    return histories.withColumns(
        {
            "total_num_sales": units,
            "price": month_value("mean_price", target_month),
            LABEL: as_label(units),
        }
    )


def add_lags(histories: DataFrame, depth: int = LAG_DEPTH) -> DataFrame:
    """Add lagged units and maximum price for the last ``depth`` months, and the trailing three-month mean of units."""
    target_month = col(TARGET_MONTH_COL)
    lag_blocks = {lag: target_month - lag for lag in range(1, depth + 1)}
    return histories.withColumns(
        {
            f"last_sales{lag}": month_value("units", block)
            for lag, block in lag_blocks.items()
        }
        | {
            f"last_price{lag}": month_value("max_price", block)
            for lag, block in lag_blocks.items()
        }
        | {"last_sales1_3_mean": trailing_mean("units", target_month)}
    )


def add_history_stats(histories: DataFrame, measure: str, prefix: str) -> DataFrame:
    """Add summary statistics of a measure over all months before the target, treating empty months as 0."""
    n_months = col(TARGET_MONTH_COL)
    values = col("active_values")
    mean = col("history_mean")
    # Sum in sorted order so that identical histories produce bit-identical statistics.
    staged_df = histories.withColumn(
        "active_values", sort_array(values_before(measure, n_months))
    )
    staged_df = staged_df.withColumn(
        "history_mean", try_divide(array_sum(values), n_months)
    )
    sum_squared_deviations = aggregate(
        values,
        (n_months - size(values)) * mean * mean,
        lambda acc, x: acc + (x - mean) * (x - mean),
    )
    stat_exprs = {
        f"{prefix}_min": zero_padded_nth(values, n_months, 0),
        f"{prefix}_mean": mean,
        f"{prefix}_median": zero_padded_median(values, n_months),
        f"{prefix}_max": zero_padded_nth(values, n_months, n_months - 1),
        f"{prefix}_sd": sqrt(try_divide(sum_squared_deviations, n_months - 1)),
    }
    return staged_df.withColumns(stat_exprs).drop("active_values", "history_mean")


def add_sales_stats(histories: DataFrame) -> DataFrame:
    """Add summary statistics of monthly units, and ``no_sales``: the count of months with no rows or missing units."""
    target_month = col(TARGET_MONTH_COL)
    n_complete_months = size(
        array_remove(values_before("units_missing", target_month), 1)
    )
    return add_history_stats(histories, "units", "total_num_sales").withColumn(
        "no_sales", target_month - n_complete_months
    )


def count_lines(lines: DataFrame) -> tuple[int, int, int]:
    """Return an upper bound on lines per pair, the maximum lines per item, and the total line count.

    Counting by pair needs a much larger shuffle, so it only runs if an item is too large for one task. Otherwise
    the per-item maximum already guarantees that every pair fits.
    """

    def get_max_and_total_counts(keys: Sequence[str]) -> tuple[int, int]:
        counts_df = lines.groupBy(*keys).agg(row_count().alias("n"))
        return tuple(
            counts_df.agg(null_to_zero(F.max("n")), null_to_zero(F.sum("n"))).first()
        )

    max_per_item, n_lines = get_max_and_total_counts([ITEM_COL])
    return (
        (
            max_per_item
            if fits_in_one_task(max_per_item)
            else get_max_and_total_counts(SHOP_ITEM_KEYS)[0]
        ),
        max_per_item,
        n_lines,
    )


def estimate_max_line_counts(lines: DataFrame) -> tuple[int, int]:
    """Return upper bounds on the lines per pair and per item, which also bound their distinct price counts."""
    return count_lines(lines)[:2]


def compute_pair_price_stats(
    lines: DataFrame,
    target_months: Sequence[int],
    max_distinct_prices: int,
    prepartitioned: bool = False,
) -> DataFrame:
    """Compute summary statistics of each pair's prices, weighting every daily row equally.

    ``max_distinct_prices`` is an upper bound per pair, used to decide whether a pair fits in one task.
    """
    keys = [TARGET_MONTH_COL, *SHOP_ITEM_KEYS]
    counts_df = value_counts(
        _prepare_price_lines(
            lines, SHOP_ITEM_KEYS, target_months, max_distinct_prices, prepartitioned
        ),
        PRICE_COL,
        keys,
        "n_rows",
    )
    stat_exprs = (
        col(source_col).alias(f"price_{suffix}") for suffix, source_col in STATS.items()
    )
    return describe(counts_df, keys, most_values=max_distinct_prices).select(
        *keys, *stat_exprs
    )


def compute_item_price_stats(
    lines: DataFrame,
    target_months: Sequence[int],
    max_distinct_prices: int,
    prepartitioned: bool = False,
) -> DataFrame:
    """Compute summary statistics of each item's prices across all shops, and its ``first_month`` on sale."""
    keys = [TARGET_MONTH_COL, ITEM_COL]
    counts_df = (
        _prepare_price_lines(
            lines, [ITEM_COL], target_months, max_distinct_prices, prepartitioned
        )
        .groupBy(*keys, col(PRICE_COL).alias("value"))
        .agg(F.sum("n_rows").alias("weight"), F.min(BLOCK_COL).alias(BLOCK_COL))
    )
    stat_exprs = (
        col(source_col).alias(f"price_{suffix}_all")
        for suffix, source_col in STATS.items()
    )
    stats_df = describe(
        counts_df, keys, [F.min(BLOCK_COL).alias("first_month")], max_distinct_prices
    )
    return stats_df.select(*keys, *stat_exprs, "first_month")


def compute_item_first_month(
    lines: DataFrame, target_months: Sequence[int]
) -> DataFrame:
    """Compute only each item's ``first_month`` on sale, which avoids sorting its prices."""
    first_blocks_df = (
        lines.filter("is_dated")
        .groupBy(ITEM_COL)
        .agg(F.min(BLOCK_COL).alias(BLOCK_COL))
    )
    return _explode_and_filter_history(
        first_blocks_df, target_months
    ).withColumnRenamed(BLOCK_COL, "first_month")


def compute_shop_revenue_stats(
    lines: DataFrame, pairs: DataFrame, target_months: Sequence[int]
) -> DataFrame:
    """Compute summary statistics of monthly revenue for every shop in ``pairs``."""
    histories = attach_history(
        select_distinct(pairs, [SHOP_COL]),
        monthly_totals(lines, [SHOP_COL]),
        ["revenue"],
    )
    return add_history_stats(
        explode_target_months(histories, target_months), "revenue", "total_sales"
    ).drop(MONTHS_COL)


def _launch_agg_exprs() -> list[Column]:
    """Return aggregates over a pair's ``monthly_totals``: its first block with a dated sale and the dated units in it."""
    dated_block = when(isnotnull("dated_units"), col(BLOCK_COL))
    return [
        min_by("dated_units", dated_block).alias("launch_units"),
        F.min(dated_block).alias(BLOCK_COL),
    ]


def compute_pair_launches(lines: DataFrame) -> DataFrame:
    """Return each pair's first block with a dated sale and its ``launch_units`` in that block, or nulls if none."""
    return monthly_totals(lines).groupBy(*SHOP_ITEM_KEYS).agg(*_launch_agg_exprs())


def summarize_pairs(
    lines: DataFrame,
    pairs: DataFrame,
    measures: Sequence[str],
    prepartitioned: bool = False,
) -> DataFrame:
    """Compute each pair's packed history and the ``compute_pair_launches`` columns in a single aggregation."""
    monthly_df = monthly_totals(
        lines if prepartitioned else lines.repartition(*SHOP_ITEM_KEYS)
    )
    return attach_history(pairs, monthly_df, measures, *_launch_agg_exprs())


def compute_shop_assortment(
    launches: DataFrame, target_months: Sequence[int]
) -> DataFrame:
    """Count the distinct items each shop has sold, as ``num_item``. Shops with no sales are omitted."""
    return (
        _explode_and_filter_history(launches, target_months)
        .groupBy(TARGET_MONTH_COL, SHOP_COL)
        .agg(count("*").alias("num_item"))
    )


def build_shop_features(
    lines: DataFrame,
    launches: DataFrame,
    pairs: DataFrame,
    target_months: Sequence[int],
) -> DataFrame:
    """Build revenue statistics and assortment size for every shop in ``pairs``."""
    return compute_shop_revenue_stats(lines, pairs, target_months).join(
        compute_shop_assortment(launches, target_months),
        [TARGET_MONTH_COL, SHOP_COL],
        "left",
    )


def compute_launch_sales_max(
    launches: DataFrame, items: DataFrame, target_months: Sequence[int]
) -> DataFrame:
    """Compute the maximum launch-month units and the number of launched pairs per shop and category."""
    return (
        _explode_and_filter_history(
            attach_category(launches, items, "left"), target_months
        )
        .groupBy(TARGET_MONTH_COL, SHOP_COL, CATEGORY_COL)
        .agg(
            F.max("launch_units").alias("past_total_num_sales_max"),
            count("*").alias("n_pairs"),
        )
    )


def build_backfill_histories(
    lines: DataFrame, pairs: DataFrame, last_target_month: int
) -> DataFrame:
    """Build the ``backfill_features`` input: one row per pair, covering target months up to ``last_target_month``."""
    min_prices = transform(
        sequence(lit(0), lit(last_target_month)),
        lambda target_month: array_min(values_before("min_dated_price", target_month)),
    )
    item_histories = pack_months(
        monthly_totals(lines, [ITEM_COL]), [ITEM_COL], ["min_dated_price"]
    )
    histories = attach_history(
        pairs,
        monthly_totals(lines.repartition(*SHOP_ITEM_KEYS)),
        ["units", "max_dated_price"],
    )
    return histories.join(
        item_histories.select(ITEM_COL, min_prices.alias("item_price_floors")),
        ITEM_COL,
        "left",
    )


def backfill_lookup_exprs() -> dict[str, Column]:
    """Return expressions for the ``backfill_features`` that are direct lookups in a history with a target month."""
    target_month = col(TARGET_MONTH_COL)
    return {
        "label": as_label(month_value("units", target_month)),
        "last_sales1_3_mean": trailing_mean("units", target_month),
        "price_min_all": null_to_zero(get("item_price_floors", target_month)),
    }


def backfill_features(histories: DataFrame, target_months: Sequence[int]) -> DataFrame:
    """Compute each pair's label, unit statistics and price bounds for many target months (>= 2) without a shuffle.

    Each Arrow batch of histories is converted once to pair-by-block matrices, which are reused for all target months.
    """
    if min(target_months, default=2) < 2:
        raise ValueError("A target month needs two months before it.")
    output_cols = (
        "label",
        "last_sales1_3_mean",
        *(f"total_num_sales_{stat}" for stat in STATS),
        "price_max",
        "price_min_all",
    )

    def compute_feature_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, max_prices, min_prices = _build_block_matrices(
                batch, max(target_months, default=0) + 1
            )
            for target_month in target_months:
                past_units = np.sort(units[:, :target_month])
                recent_mean = (
                    sum(units[:, block] for block in range(target_month)[:-4:-1]) / 3
                )
                median = (
                    past_units[:, (target_month - 1) // 2]
                    + past_units[:, target_month // 2]
                ) / 2
                stats = (
                    past_units[:, 0],
                    past_units.mean(axis=1),
                    median,
                    past_units[:, -1],
                    past_units.std(axis=1, ddof=1),
                )
                keys = (
                    np.full(len(batch), target_month, np.int32),
                    batch[SHOP_COL],
                    batch[ITEM_COL],
                )
                label = np.fmin(units[:, target_month], UNITS_CAP)
                price_bounds = (
                    max_prices[:, target_month - 1],
                    min_prices[:, target_month],
                )
                yield pa.record_batch(
                    [*keys, label, recent_mean, *stats, *price_bounds],
                    names=[TARGET_MONTH_COL, *SHOP_ITEM_KEYS, *output_cols],
                )

    ship_library(histories.sparkSession)
    schema_df = histories.select(
        lit(0).alias(TARGET_MONTH_COL),
        *SHOP_ITEM_KEYS,
        *(lit(0.0).alias(name) for name in output_cols),
    )
    packed_df = histories.select(
        *SHOP_ITEM_KEYS, map_values(MONTHS_COL).alias(MONTHS_COL), "item_price_floors"
    )
    return packed_df.mapInArrow(compute_feature_batches, schema_df.schema)


def _build_block_matrices(
    batch: pa.RecordBatch, n_blocks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pair-by-block matrices of units, the running maximum price, and the item's minimum price before each block."""
    entries = batch[MONTHS_COL].flatten()
    min_price_lists = batch["item_price_floors"]
    indices = (
        batch[MONTHS_COL].value_parent_indices().to_numpy(),
        entries.field(BLOCK_COL).to_numpy(),
    )
    n_min_prices = min_price_lists.value_lengths().fill_null(0).to_numpy()
    shape = len(batch), max(
        n_blocks, indices[1].max(initial=0) + 1, n_min_prices.max(initial=0)
    )
    units = np.zeros(shape)
    min_prices = np.zeros(shape)
    max_prices = np.full(shape, -np.inf)
    has_price = np.zeros(shape, bool)
    units[indices] = entries.field("units").fill_null(0).to_numpy()
    max_prices[indices] = entries.field("max_dated_price").fill_null(-np.inf).to_numpy()
    has_price[indices] = (
        entries.field("max_dated_price").is_valid().to_numpy(zero_copy_only=False)
    )
    min_prices[np.arange(shape[1]) < n_min_prices[:, None]] = (
        min_price_lists.flatten().fill_null(0).to_numpy()
    )
    return (
        units,
        np.where(
            np.logical_or.accumulate(has_price, 1),
            np.maximum.accumulate(max_prices, 1),
            0,
        ),
        min_prices,
    )
