"""Strict parsing of numbers and fields from raw text, and column name quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import length, substring, when


def parse_digits(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string of ASCII digits as an integer. Returns null for any other input and on overflow."""
    return when(text.rlike(r"^\d+\z"), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint. Returns null for any other input and on overflow."""
    return when(text.rlike(r"^-?\d+\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5``. Returns null for scientific notation, ``NaN`` and any other input."""
    return when(text.rlike(r"^-?\d+(\.\d+)?\z"), text.try_cast("double"))


def is_missing(text: Column) -> Column:
    """Check whether a field is a missing-value marker: an empty string or ``NA``."""
    return text.isin("", "NA")


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    return when(field.like('"%"'), substring(field, 2, length(field) - 2)).otherwise(
        field
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), substring(line, 1, length(line) - 1)).otherwise(
        line
    )


def quote_name(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"
