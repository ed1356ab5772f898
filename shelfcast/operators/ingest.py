"""Parse and validate raw CSV lines independently, so that a malformed line never affects adjacent lines.

The input has one row per line: ``line_id``, ``file_name``, ``line_no`` and ``line_text``. The parsers add
the typed fields and a rejection ``reason``, which is null for valid lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    posexplode,
    replace,
    size,
    split,
    substring,
    substring_index,
    trim,
    when,
)

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    DATE_COL,
    ITEM_COL,
    PRICE_COL,
    SHOP_COL,
    DAILY_UNITS_COL,
)
from shelfcast.functions.dates import parse_day
from shelfcast.functions.text import (
    strip_carriage_return,
    is_missing,
    parse_decimal,
    parse_digits,
    parse_integer,
    unquote,
)

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line_text"]
SALES_FIELD_COUNT = 6

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent backtracking, so matching stays linear even for very long names.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_THREE_FIELDS_PATTERN = rf"^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"


def _extract_records(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") != 1).withColumn(
        "record", strip_carriage_return(col("line_text"))
    )


def _first_reject_reason(reject_rules: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(condition, reason) for reason, condition in reject_rules.items())
    )


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into date, block, shop, item, price and units. Headers and blank lines are skipped."""
    split_df = (
        _extract_records(lines)
        .filter(trim("record") != "")
        .withColumn("fields", split("record", ","))
    )
    field_names = [DATE_COL, BLOCK_COL, SHOP_COL, ITEM_COL, PRICE_COL, DAILY_UNITS_COL]
    raw_cols = {name: col(f"raw_{name}") for name in field_names}
    parsed_df = split_df.withColumns(
        {
            f"raw_{name}": unquote(trim(get("fields", index)))
            for index, name in enumerate(field_names)
        }
    ).withColumns(
        {
            DATE_COL: parse_day(raw_cols[DATE_COL]),
            BLOCK_COL: parse_digits(raw_cols[BLOCK_COL], "int"),
            SHOP_COL: parse_digits(raw_cols[SHOP_COL]),
            ITEM_COL: parse_digits(raw_cols[ITEM_COL]),
            PRICE_COL: parse_decimal(raw_cols[PRICE_COL]),
            DAILY_UNITS_COL: parse_decimal(raw_cols[DAILY_UNITS_COL]),
        }
    )
    reject_rules = {"wrong_field_count": size("fields") != SALES_FIELD_COUNT}
    reject_rules |= {
        f"bad_{name}": isnull(name)
        for name in (DATE_COL, BLOCK_COL, SHOP_COL, ITEM_COL)
    }
    reject_rules |= {
        f"bad_{name}": isnull(name) & ~is_missing(raw_cols[name])
        for name in (PRICE_COL, DAILY_UNITS_COL)
    }
    return parsed_df.select(
        *LINE_COLUMNS, _first_reject_reason(reject_rules).alias("reason"), *field_names
    )


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into item name, item id and category id. Headers and empty lines are skipped."""
    record = col("record")
    # Valid ids contain no commas, so splitting on the last two commas is safe even if the name contains some.
    raw_ids = substring_index(record, ",", -2)
    raw_name = unquote(substring(record, 1, length(record) - length(raw_ids) - 1))
    raw_category = unquote(substring_index(raw_ids, ",", -1))
    parsed_df = (
        _extract_records(lines)
        .filter(record != "")
        .withColumns(
            {
                "item_name": nullif(replace(raw_name, lit('""'), lit('"')), lit("")),
                ITEM_COL: parse_digits(unquote(substring_index(raw_ids, ",", 1))),
                CATEGORY_COL: parse_digits(raw_category),
            }
        )
    )
    reject_rules = {
        "malformed_fields": ~record.rlike(_THREE_FIELDS_PATTERN),
        f"bad_{ITEM_COL}": isnull(ITEM_COL),
        f"bad_{CATEGORY_COL}": isnull(CATEGORY_COL) & (raw_category != ""),
    }
    return parsed_df.select(
        *LINE_COLUMNS,
        _first_reject_reason(reject_rules).alias("reason"),
        "item_name",
        ITEM_COL,
        CATEGORY_COL,
    )


def infer_field_types(
    lines: DataFrame, field_count: int = SALES_FIELD_COUNT
) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and field position.

    Only lines with exactly ``field_count`` fields are considered.
    """
    n_commas = octet_length("line_text") - octet_length(replace("line_text", lit(",")))
    cells_df = (
        lines.filter((col("line_no") != 1) & (n_commas == field_count - 1))
        .select("file_name", posexplode(split("line_text", ",")).alias("slot", "cell"))
        .withColumn("cell", btrim("cell", lit(' "\r')))
    )
    cell, n_values = col("cell"), col("n_values")
    counts_df = cells_df.groupBy("file_name", "slot").agg(
        count_if(~is_missing(cell)).alias("n_values"),
        count_if(is_missing(cell)).alias("n_missing"),
        count(parse_integer(cell)).alias("n_integers"),
        count(parse_decimal(cell)).alias("n_decimals"),
    )
    inferred_type = (
        when(n_values == 0, "string")
        .when(col("n_integers") == n_values, "bigint")
        .when(col("n_decimals") == n_values, "double")
        .otherwise("string")
    )
    return counts_df.select(
        "file_name",
        (col("slot") + 1).alias("position"),
        inferred_type.alias("inferred_type"),
        n_values,
        "n_missing",
    )
