"""Sort, number, rank and deduplicate rows."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rank,
    row_number,
    shiftright,
    struct,
)

from shelfcast.sources.workspace import checkpoint_dataframe

# Number of low bits in which monotonically_increasing_id() stores a row's index within its partition.
_ROW_BITS = 33


def _parse_sort_keys(keys: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in keys
    ]


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by several columns with nulls last. A leading ``-`` makes a key descending."""
    return df.orderBy(*_parse_sort_keys(keys))


def get_first_n_rows(df: DataFrame, keys: Sequence[str], n: int = 6) -> DataFrame:
    """Return the first ``n`` rows in ``sort_rows`` order, without a full sort."""
    return sort_rows(df, keys).limit(n)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Sort a DataFrame of any size and add consecutive row numbers starting at 1.

    The sorted range partitions are checkpointed and counted, then each is offset by the row count before it.
    Rows with equal keys share a partition, so add a tie-breaking key if there can be many of them. The
    result is sorted within and across partitions.
    """
    sorted_df = checkpoint_dataframe(
        sort_rows(df, keys).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = get(lit(np.fromiter(offsets, np.int64)), partition_id)
    return sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def rank_top_k(df: DataFrame, label_col: str, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure`` with their ``position``, breaking ties by ascending ``label_col``."""
    sort_keys = [f"-{measure}", label_col]
    return get_first_n_rows(df, sort_keys, k).withColumn(
        "position", row_number().over(Window.orderBy(*_parse_sort_keys(sort_keys)))
    )


def rank_by(measure: Column | str) -> Column:
    """Rank rows by ``measure`` in descending order. Ties share a rank and leave a gap after it.

    The unpartitioned window runs in one task, so use it only on summaries with a row per shop, category or weekday.
    """
    return rank().over(Window.orderBy(desc(measure)))


def get_max_rows_per_key(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Return the rows with the maximum ``measure`` for each key, including ties. Keys must not be null.

    Only the maximum is aggregated per group, so groups can be of any size.
    """
    max_df = df.groupBy(*keys).agg(F.max(measure).alias(measure))
    return df.join(max_df, [*keys, measure], "left_semi").select(*df.columns)


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the ``order`` columns."""
    return _deduplicate_by_key(df, keys, order, min_by)


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to the ``order`` columns."""
    return _deduplicate_by_key(df, keys, order, max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("picked")
    )
    return deduplicated_df.select(*keys, "picked.*").select(*df.columns)


def select_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the given columns."""
    return df.select(*columns).distinct()
