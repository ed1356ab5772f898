"""Column expressions over a sparse sales history: a ``months`` map from each active block to its measures.

Most shop-item pairs have sales in only a few months. Storing just those, in one row per pair, allows lags and
trailing statistics to be computed for any target month without gap-filling, shuffling or sorting the empty months.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    get,
    greatest,
    least,
    lit,
    map_keys,
    map_values,
    sequence,
    shiftright,
    size,
    transform,
    try_element_at,
)

from shelfcast.domain import BLOCK_COL
from shelfcast.functions.numeric import null_to_zero

MONTHS_COL = "months"


def month_value(measure: str, block: Column | int) -> Column:
    """Return the value of a measure in a block, or 0 if the block is missing."""
    return null_to_zero(try_element_at(MONTHS_COL, lit(block))[measure])


def values_before(measure: str, target_month: Column | int) -> Column:
    """Return an unordered array of a measure's values in the active months before ``target_month``."""
    return F.filter(
        map_values(MONTHS_COL), lambda month: month[BLOCK_COL] < target_month
    )[measure]


def trailing_mean(
    measure: str, target_month: Column | int, n_months: int = 3
) -> Column:
    """Average a measure over the ``n_months`` before ``target_month``, treating missing months as 0."""
    return (
        reduce(
            add,
            (
                month_value(measure, target_month - lag)
                for lag in range(1, n_months + 1)
            ),
        )
        / n_months
    )


def dense_values(
    measure: str, first_block: Column | int, last_block: Column | int
) -> Column:
    """Return a zero-filled array of a measure's values from ``first_block`` to ``last_block`` inclusive."""
    return transform(
        sequence(lit(first_block), lit(last_block)),
        lambda block: month_value(measure, block),
    )


def first_active_block() -> Column:
    """Return the earliest active block, or null if there is none."""
    return array_min(map_keys(MONTHS_COL))


def last_active_block() -> Column:
    """Return the latest active block, or null if there is none."""
    return array_max(map_keys(MONTHS_COL))


def array_sum(values: Column) -> Column:
    """Sum a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def zero_padded_nth(
    sorted_values: Column, length: Column, index: Column | int
) -> Column:
    """Return the value at a 0-based index of a sorted array, as if it were zero-padded to ``length`` and re-sorted.

    The padding sorts between the negative values, which keep their index, and the positive values,
    which shift right. At most one of the two terms is therefore nonzero.
    """
    index = lit(index)
    negative = least(get(sorted_values, index), lit(0.0))
    positive = greatest(
        get(sorted_values, index - length + size(sorted_values)), lit(0.0)
    )
    return negative + positive


def zero_padded_median(sorted_values: Column, length: Column) -> Column:
    """Return the median of a sorted array, as if it were zero-padded to ``length``."""
    lower = shiftright(length - 1, 1)
    upper = shiftright(length, 1)
    return (
        zero_padded_nth(sorted_values, length, lower)
        + zero_padded_nth(sorted_values, length, upper)
    ) / 2
