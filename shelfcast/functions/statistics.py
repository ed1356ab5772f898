"""Aggregate expressions that return null for undefined statistics instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_samp,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)


def row_count(weight_col: str | None = None) -> Column:
    """Count rows, weighted by ``weight_col`` if given."""
    return F.sum(weight_col) if weight_col else count("*")


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has more than one distinct value.

    Compares min and max because rounding error can make the variance of a constant column nonzero.
    """
    return F.min(value) < F.max(value)


def sample_stddev(value: Column) -> Column:
    """Compute the sample standard deviation: exactly 0 for constant values, and null for fewer than two values."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def pearson_corr(a: Column, b: Column) -> Column:
    """Compute the Pearson correlation, or null if either column is constant. Both must be null in the same rows."""
    stddev_product = stddev_samp(a) * stddev_samp(b)
    return when(
        has_multiple_values(a) & has_multiple_values(b),
        try_divide(covar_samp(a, b), stddev_product),
    )


def rmse(error: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg(error * error))


def r_squared(error: Column, label: Column) -> Column:
    """Compute R-squared as 1 - MSE / *sample* variance of the labels. Returns null for constant labels."""
    return when(
        has_multiple_values(label), 1 - try_divide(avg(error * error), var_samp(label))
    )
