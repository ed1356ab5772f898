"""Numeric column expressions for prices and units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, least, lit, log, when

from shelfcast.domain import MAX_VALID_PRICE, UNITS_CAP, UNKNOWN_PRICE


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip a value to optional lower and upper bounds, preserving nulls."""
    clipped = value if low is None else greatest(value, lit(low))
    clipped = clipped if high is None else least(clipped, lit(high))
    return when(value.isNotNull(), clipped)


def as_label(units: Column) -> Column:
    """Cap monthly units at ``UNITS_CAP`` for use as a training label. Net returns stay negative."""
    return clip(units, high=UNITS_CAP)


def as_forecast(units: Column) -> Column:
    """Clip predicted units to the published range, ``[0, UNITS_CAP]``."""
    return clip(units, 0.0, UNITS_CAP)


def revenue(price: Column, units: Column) -> Column:
    """Compute price times units, or 0 if either is negative, as for a product return."""
    return when((price < 0) | (units < 0), 0.0).otherwise(price * units)


def is_price_outlier(
    price: Column, sentinel: float = UNKNOWN_PRICE, max_price: float = MAX_VALID_PRICE
) -> Column:
    """Check whether a price equals the "unknown" sentinel or exceeds ``max_price``. False for a null price."""
    return price.isNotNull() & ((price == sentinel) | (price > max_price))


def box_cox(value: Column, power: float, shift: float = 0.0) -> Column:
    """Apply the Box-Cox transform to ``value + shift``. Returns null where that sum is not positive."""
    x = value + shift
    return when(x > 0, log(x) if power == 0 else (F.pow(x, power) - 1) / power)


def inverse_box_cox(value: Column, power: float, shift: float = 0.0) -> Column:
    """Invert ``box_cox``. Returns null for values outside the range of the transform."""
    if power == 0:
        return exp(value) - shift
    base = 1 + power * value
    return when(base > 0, F.pow(base, 1 / power) - shift)
