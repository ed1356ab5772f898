"""Column expressions for date parsing, date parts and month blocks."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    concat_ws,
    date_from_unix_date,
    floor,
    get,
    lit,
    pmod,
    reverse,
    split,
    substring_index,
    trim,
    unix_seconds,
    weekday,
    when,
)

from shelfcast.domain import ORIGIN_DATE

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE_PATTERN = r"^ *\d{1,2}\.\d{1,2}\.(?!0000)\d{4} *\z"
_SECONDS_PER_DAY = 86400


def parse_day(text: Column) -> Column:
    """Parse a day-first string such as ``5.1.2013`` or `` 05.01.2013`` as a date, or null if it is invalid.

    The parts are rearranged into ISO order and cast. This is faster than using a format pattern and does not
    depend on the session time zone or time parser policy.
    """
    trimmed = trim(text)
    day = substring_index(trimmed, ".", 1)
    year = substring_index(trimmed, ".", -1)
    month = substring_index(substring_index(trimmed, ".", 2), ".", -1)
    return when(
        text.rlike(_DATE_PATTERN), concat_ws("-", year, month, day).try_cast("date")
    )


def format_date(date_col: Column) -> Column:
    """Format a date as ``dd.MM.yyyy``, the inverse of ``parse_day``."""
    return array_join(reverse(split(date_col.cast("string"), "-")), ".")


def weekday_name(date_col: Column) -> Column:
    """Return the full English weekday name of a date, regardless of locale."""
    return get(lit(list(WEEKDAYS)), weekday(date_col))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def block_start(block: Column, origin: date = ORIGIN_DATE) -> Column:
    """Return the first day of a block."""
    return add_months(lit(origin), block)


def date_to_block(date_col: Column, origin: date = ORIGIN_DATE) -> Column:
    """Return the block that contains a date."""
    return (F.year(date_col) - origin.year) * 12 + F.month(date_col) - origin.month


def block_to_month(block: Column, base: int = 0) -> Column:
    """Return the month-of-year index of a block, where block 0 maps to ``base``."""
    return pmod(block, lit(12)) + base
