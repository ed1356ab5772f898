"""DuckDB reference queries for the ingestion and validation jobs."""

from shelfcast.plans.inputs_sql import PARSED_SALE_DATE, IS_PRICE_OUTLIER

_SELECT_RECORDS = (
    r"SELECT line_id, file_name, regexp_replace(line_text, '\r$', '') AS record"
)

INGEST_SALES_FILES = rf"""
WITH records AS ({_SELECT_RECORDS} FROM sales_csv_lines WHERE line_no <> 1),
split AS (
    SELECT *, [regexp_replace(trim(x, ' '), '(?s)^"(.*)"$', '\1') FOR x IN string_split(record, ',')] AS f
    FROM records WHERE trim(record, ' ') <> ''),
dated AS (SELECT *, {PARSED_SALE_DATE} AS sale_day FROM (SELECT *, f[1] AS sale_date FROM split)),
checked AS (
    SELECT *, coalesce(
        len(f) = 6 AND sale_day IS NOT NULL
        AND regexp_full_match(f[2], '[0-9]+') AND try_cast(f[2] AS INT) IS NOT NULL
        AND regexp_full_match(f[3], '[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[4], '[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[5], '|NA|-?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(f[6], '|NA|-?[0-9]+(\.[0-9]+)?'), false) AS accepted
    FROM dated)
SELECT line_id, file_name, accepted,
       CASE WHEN accepted THEN sale_day END AS sale_date,
       CASE WHEN accepted THEN try_cast(f[2] AS INT) END AS date_block_num,
       CASE WHEN accepted THEN try_cast(f[3] AS BIGINT) END AS shop_id,
       CASE WHEN accepted THEN try_cast(f[4] AS BIGINT) END AS item_id,
       CASE WHEN accepted THEN try_cast(f[5] AS DOUBLE) END AS item_price,
       CASE WHEN accepted THEN try_cast(f[6] AS DOUBLE) END AS item_cnt_day
FROM checked
"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

INGEST_CATALOG_FILES = rf"""
WITH records AS ({_SELECT_RECORDS} FROM catalog_csv_lines WHERE line_no <> 1),
split AS (
    SELECT *, regexp_extract(record, '^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}$', ['a', 'b', 'c']) AS raw
    FROM records WHERE record <> ''),
fields AS (
    SELECT *, [replace(regexp_replace(x, '(?s)^"(.*)"$', '\1'), '""', '"') FOR x IN [raw.a, raw.b, raw.c]] AS f
    FROM split),
checked AS (
    SELECT *, coalesce(
        regexp_full_match(f[2], '[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
        AND (f[3] = '' OR regexp_full_match(f[3], '[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL),
        false) AS accepted
    FROM fields)
SELECT line_id, file_name, accepted,
       CASE WHEN accepted THEN nullif(f[1], '') END AS item_name,
       CASE WHEN accepted THEN try_cast(f[2] AS BIGINT) END AS item_id,
       CASE WHEN accepted THEN try_cast(f[3] AS BIGINT) END AS item_category_id
FROM checked
"""

CSV_SCHEMA_INFERENCE = r"""
WITH split AS (
    SELECT file_name, string_split(line_text, ',') AS f FROM sales_csv_lines WHERE line_no <> 1),
cells AS (
    SELECT file_name, CAST(generate_subscripts(f, 1) AS INT) AS position,
           nullif(nullif(trim(unnest(f), ' "' || chr(13)), ''), 'NA') AS cell
    FROM split WHERE len(f) = 6)
SELECT file_name, position,
       CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL)
                 FILTER (cell IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS n_values, count(*) - count(cell) AS n_missing
FROM cells GROUP BY ALL
"""


def _check_sql(check_name: str, table: str, failure_condition: str) -> str:
    return f"SELECT '{check_name}' AS check_name, count(*) AS n_checked, count(*) FILTER ({failure_condition}) AS n_failed FROM {table}"


_UNKNOWN_SHOP = "shop_id NOT IN (SELECT shop_id FROM shops)"
_UNKNOWN_ITEM = "item_id NOT IN (SELECT item_id FROM item_catalog)"
_CHECKS = [
    _check_sql("bad_date", "sales", "sale_day IS NULL"),
    _check_sql(
        "block_mismatch",
        "sales",
        "date_diff('month', DATE '2013-01-01', sale_day) <> date_block_num",
    ),
    _check_sql("null_price", "sales", "item_price IS NULL"),
    _check_sql("null_units", "sales", "item_cnt_day IS NULL"),
    _check_sql("price_outlier", "sales", IS_PRICE_OUTLIER),
    _check_sql("unknown_shop", "sales", _UNKNOWN_SHOP),
    _check_sql("unknown_item", "sales", _UNKNOWN_ITEM),
    _check_sql("repeated_row", "sales", "copy_no > 1"),
    _check_sql("request_unknown_shop", "requests", _UNKNOWN_SHOP),
    _check_sql("request_unknown_item", "requests", _UNKNOWN_ITEM),
    _check_sql("repeated_pair", "requests", "copy_no > 1"),
    _check_sql(
        "request_without_history",
        "requests",
        "(shop_id, item_id) NOT IN (SELECT (shop_id, item_id) FROM sales)",
    ),
    _check_sql(
        "unknown_category",
        "item_catalog",
        "item_category_id IS NULL OR item_category_id NOT IN (SELECT item_category_id FROM item_categories)",
    ),
]

INPUT_INTEGRITY_AUDIT = f"""
WITH sales AS (
    SELECT *, {PARSED_SALE_DATE} AS sale_day, row_number() OVER (
        PARTITION BY sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day) AS copy_no
    FROM daily_sales),
requests AS (SELECT *, row_number() OVER (PARTITION BY shop_id, item_id) AS copy_no FROM forecast_requests)
{" UNION ALL ".join(_CHECKS)}
"""

SUBMISSION_SHEET_CHECK = """
WITH sheet AS (SELECT request_id, count(*) AS n, max(item_cnt_month) AS v FROM submission_template GROUP BY 1)
SELECT request_id, coalesce(n, 0) AS n_rows,
       CASE WHEN shop_id IS NULL THEN 'unknown_id' WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated'
            WHEN v IS NULL THEN 'no_value' WHEN v < 0 OR v > 20 THEN 'out_of_range' ELSE 'ok' END AS status
FROM sheet FULL JOIN forecast_requests USING (request_id)
"""
