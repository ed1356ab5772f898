"""Column selection, casting and null filling."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.text import quote_name


def select_column_names(columns: Sequence[str], rules: Iterable[str]) -> list[str]:
    """Select column names by applying include and exclude rules in order.

    ``name`` includes that column and ``prefix*`` includes all columns with that prefix. A leading ``-``
    removes the matches from the selection. A column included twice keeps its first position.
    """
    selected: dict[str, None] = {}
    for rule in rules:
        pattern = rule.removeprefix("-")
        if pattern.endswith("*"):
            matches = [name for name in columns if name.startswith(pattern[:-1])]
        elif pattern in columns or rule.startswith("-"):
            matches = [pattern]
        else:
            raise ValueError(f"There is no column {pattern!r}")
        for name in matches:
            if rule.startswith("-"):
                selected.pop(name, None)
            else:
                selected.setdefault(name)
    return list(selected)


def project(
    df: DataFrame, rules: Iterable[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the columns matching ``rules`` (see ``select_column_names``) and optionally rename them."""
    selected_df = df.select(*map(quote_name, select_column_names(df.columns, rules)))
    return selected_df.withColumnsRenamed(dict(rename)) if rename else selected_df


def cast_keys_to_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ID columns to strings so that they are counted and sorted as categorical rather than numeric values."""
    return df.withColumns({name: col(name).cast("string") for name in columns})


def fill_and_flag(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Fill a column's nulls with 0, optionally adding a 0/1 missing-value indicator column named ``flag``."""
    if flag:
        df = df.withColumn(flag, col(column).isNull().cast("int"))
    return df.fillna(0, [column])


def fill_by_prefix(df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Fill nulls with 0 in every numeric column whose name starts with one of the prefixes."""
    return df.fillna(
        0, [quote_name(name) for name in df.columns if name.startswith(tuple(prefixes))]
    )
