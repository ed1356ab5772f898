"""Exact quartiles and moments for groups of any size.

Spark's ``percentile`` holds an entire group in one task's memory. This module first aggregates rows to
counts per value, then derives the quartiles from the cumulative sum of those counts.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    monotonically_increasing_id,
    sqrt,
    try_divide,
    when,
)

from shelfcast.functions.numeric import null_to_zero
from shelfcast.functions.statistics import row_count, has_multiple_values
from shelfcast.sources.workspace import checkpoint_dataframe

# Above this many distinct values, groups are range-partitioned so that no task sorts an entire group.
MAX_VALUES_PER_TASK = 2**18

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame,
    value: Column | str,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and non-null ``value``, with its row count as ``weight``."""
    value = col(value) if isinstance(value, str) else value
    counts = df.groupBy(*keys, value.cast("double").alias("value")).agg(
        row_count(weight).alias("weight")
    )
    return counts.filter(col("value").isNotNull())


def fits_in_one_task(n_values: int) -> bool:
    """Return whether a group with ``n_values`` distinct values is small enough to sort in a single task."""
    return n_values <= MAX_VALUES_PER_TASK


def describe(
    counts: DataFrame,
    keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    most_values: int | None = None,
) -> DataFrame:
    """Summarize ``value_counts`` per group, including any ``extra_aggs``. Keys must not be null.

    Returns ``n``, ``minimum``, ``q1``, ``median``, ``q3``, ``maximum``, ``mean`` and the sample standard
    deviation ``sd``. Quantile p is interpolated linearly at position 1 + (n - 1)p. ``most_values`` is an
    upper bound on the distinct values per group; if omitted, the rows of ``counts`` are counted.
    """
    use_window = fits_in_one_task(
        counts.count() if most_values is None else most_values
    )
    ranked = (
        _rank_with_window(counts, keys)
        if use_window
        else _rank_with_range_partitions(counts, keys)
    )
    value, n = col("value"), F.sum("weight")
    sum_of_squares = F.sum(col("weight") * F.pow(value - col("centre"), 2))
    return ranked.groupBy(*keys).agg(
        null_to_zero(n).alias("n"),
        F.min(value).alias("minimum"),
        *(_interpolate_quantile(p).alias(name) for name, p in QUARTILES.items()),
        F.max(value).alias("maximum"),
        when(has_multiple_values(value), F.max("centre"))
        .otherwise(F.min(value))
        .alias("mean"),
        when(has_multiple_values(value), sqrt(try_divide(sum_of_squares, n - 1)))
        .when(n > 1, 0.0)
        .alias("sd"),
        *extra_aggs,
    )


def _cumulative_window(keys: Sequence[str], order: str):
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _unbounded_window(keys: Sequence[str], order: str):
    return _cumulative_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _rank_with_window(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's cumulative weight (``up_to``) and its group's ``total`` weight and mean (``centre``)."""
    total = F.sum("weight").over(_unbounded_window(keys, "value"))
    return counts.withColumns(
        {
            "up_to": F.sum("weight").over(_cumulative_window(keys, "value")),
            "total": total,
            "centre": F.sum(col("value") * col("weight")).over(
                _unbounded_window(keys, "value")
            )
            / total,
        }
    )


def _rank_with_range_partitions(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``_rank_with_window``, but split each group into sorted ranges with cumulative offsets.

    Only ranges that contain a quartile are ranked value by value. Every other range lies entirely on one
    side of each quartile, so all its values can use the cumulative weight at the end of the range.
    """
    range_id = floor(monotonically_increasing_id() / MAX_VALUES_PER_TASK)
    ranges = checkpoint_dataframe(
        counts.orderBy(*keys, "value").withColumn("range_id", range_id)
    )
    range_keys = [*keys, "range_id"]
    range_totals = ranges.groupBy(*range_keys).agg(
        F.sum("weight").alias("rows"),
        F.sum(col("value") * col("weight")).alias("amount"),
    )
    total = F.sum("rows").over(_unbounded_window(keys, "range_id"))
    offsets = range_totals.select(
        *range_keys,
        "rows",
        (F.sum("rows").over(_cumulative_window(keys, "range_id")) - col("rows")).alias(
            "before"
        ),
        total.alias("total"),
        (F.sum("amount").over(_unbounded_window(keys, "range_id")) / total).alias(
            "centre"
        ),
    )
    with_offsets = ranges.join(offsets, range_keys)
    start = col("before")
    end = col("before") + col("rows")
    has_quartile = reduce(
        or_,
        (
            expr(_quantile_position_sql(p)).between(start - 1, end)
            for p in QUARTILES.values()
        ),
    )
    ranked = with_offsets.filter(has_quartile).withColumn(
        "up_to", start + F.sum("weight").over(_cumulative_window(range_keys, "value"))
    )
    return ranked.unionByName(
        with_offsets.filter(~has_quartile).withColumn("up_to", end)
    )


def _quantile_position_sql(p: float) -> str:
    """Return the SQL expression for a quantile's zero-based position in a group's sorted rows."""
    return f"((total - 1) * {p}D)"


def _interpolate_quantile(p: float) -> Column:
    position = _quantile_position_sql(p)
    lower, upper = (
        f"min(if(up_to > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")
