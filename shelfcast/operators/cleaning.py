"""Row-level cleaning of daily sales."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.domain import (
    BLOCK_COL,
    DATE_COL,
    PRICE_COL,
    MAX_VALID_PRICE,
    DAILY_UNITS_COL,
    UNKNOWN_PRICE,
)
from shelfcast.functions.dates import parse_day
from shelfcast.functions.numeric import clip, is_price_outlier, revenue
from shelfcast.operators.columns import fill_and_flag


class CleaningVariant(StrEnum):
    """Strategies for cleaning sales before modelling.

    ``FILTERED`` drops price outliers and keeps returns as negative units. ``CLAMPED`` keeps every row and
    clamps negative units to 0.
    """

    FILTERED = "filtered"
    CLAMPED = "clamped"


def parse_dates(df: DataFrame, column: str = DATE_COL) -> DataFrame:
    """Parse a day.month.year string column into dates; invalid values become null."""
    return df.withColumn(column, parse_day(col(column)))


def is_between_extremes(df: DataFrame, column: str) -> Column:
    """Return a predicate for values strictly between the column's minimum and maximum in ``df``.

    Spark merges the two scalar subqueries into one pass over the column.
    """
    min_value = df.agg(F.min(column)).scalar()
    max_value = df.agg(F.max(column)).scalar()
    return (col(column) > min_value) & (col(column) < max_value)


def drop_extremes(df: DataFrame, column: str = PRICE_COL) -> DataFrame:
    """Drop rows where the column is null or equals its global minimum or maximum."""
    return df.filter(is_between_extremes(df, column))


def drop_price_outliers(
    sales: DataFrame, unknown: float = UNKNOWN_PRICE, limit: float = MAX_VALID_PRICE
) -> DataFrame:
    """Drop sales priced exactly ``unknown`` or above ``limit``. Null and other negative prices are kept."""
    return sales.filter(~is_price_outlier(col(PRICE_COL), unknown, limit))


def filter_block_range(df: DataFrame, first_block: int, last_block: int) -> DataFrame:
    """Filter to rows from ``first_block`` to ``last_block``, inclusive."""
    return df.filter(col(BLOCK_COL).between(first_block, last_block))


def add_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue`` as price times units, or 0 for a return or a negative price."""
    return sales.withColumn("revenue", revenue(col(PRICE_COL), col(DAILY_UNITS_COL)))


def clamp_returns(sales: DataFrame, into: str = DAILY_UNITS_COL) -> DataFrame:
    """Clamp negative units to 0, in place or in a new column. Nulls are preserved."""
    return sales.withColumn(into, clip(col(DAILY_UNITS_COL), low=0.0))


def clean_sales(
    sales: DataFrame, variant: CleaningVariant = CleaningVariant.FILTERED
) -> DataFrame:
    """Clean raw batch or streaming sales for modelling.

    Applies the variant-specific step, then parses dates, fills null prices and units with 0, and adds
    ``units_missing`` and ``revenue``.
    """
    preprocessed_df = (
        drop_price_outliers(sales)
        if CleaningVariant(variant) is CleaningVariant.FILTERED
        else clamp_returns(sales)
    )
    return (
        preprocessed_df.transform(parse_dates)
        .transform(fill_and_flag, PRICE_COL)
        .transform(fill_and_flag, DAILY_UNITS_COL, flag="units_missing")
        .transform(add_revenue)
    )
