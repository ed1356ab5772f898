"""DuckDB reference queries for the profiling jobs."""

from itertools import product

from shelfcast.plans.inputs_sql import (
    ENRICHED_CTE,
    IS_BETWEEN_EXTREMES,
    PAIRS_CTE,
    TRIMMED_CTE,
    correlation_sql,
)

_ENRICHED_TYPES = {
    "sale_date": "date",
    "date_block_num": "int",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "double",
    "item_category_id": "bigint",
    "year": "int",
    "month": "int",
    "day": "int",
    "weekday": "string",
    "item_cnt_month": "double",
}
_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
               count(*) AS n_rows, count(*) - count({name}) AS n_missing FROM enriched"""
    for position, (name, data_type) in enumerate(_ENRICHED_TYPES.items(), start=1)
)

MISSING_CELL_PROFILE = f"""
WITH {ENRICHED_CTE} SELECT *, CAST(sum(n_missing) OVER () AS BIGINT) AS total_missing FROM ({_MISSING_COUNTS_SQL})
"""

_SUMMARIES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(v) AS n, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
               median(v) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
        FROM (SELECT CAST({name} AS DOUBLE) AS v FROM numbers)"""
    for name in _ENRICHED_TYPES
    if name not in ("year", "month", "weekday")
)

COLUMN_SUMMARY = f"""
WITH {ENRICHED_CTE}, numbers AS (SELECT * REPLACE (sale_date - DATE '1970-01-01' AS sale_date) FROM enriched)
{_SUMMARIES_SQL}
"""

CALENDAR_LEVEL_COUNTS = f"WITH {ENRICHED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS factor, coalesce(CAST({name} AS VARCHAR), 'NA') AS level,
               CASE WHEN {name} IS NOT NULL THEN CAST(rank() OVER (ORDER BY {name} NULLS LAST) AS INT) END
                   AS level_code,
               count(*) AS n_rows
        FROM enriched GROUP BY {name}""" for name in ("year", "month", "weekday")
)

DISTINCT_ENTITY_COUNTS = f"""
WITH {TRIMMED_CTE}
SELECT count(*) AS n_rows, count(DISTINCT shop_id) AS n_shops, count(DISTINCT item_id) AS n_items,
       count(DISTINCT item_category_id) AS n_categories, count(DISTINCT (shop_id, item_id)) AS n_pairs,
       count(DISTINCT (shop_id, item_id, date_block_num)) AS n_pair_months
FROM trimmed
"""

_STAGES_CTE = f"""{ENRICHED_CTE},
kept AS (SELECT * FROM enriched WHERE {IS_BETWEEN_EXTREMES}),
stages AS (SELECT 'all' AS stage, * FROM enriched UNION ALL SELECT 'trimmed', * FROM kept)"""

_CORRELATION_COLUMNS = (
    "item_cnt_month",
    "shop_id",
    "item_id",
    "item_category_id",
    "item_price",
    "date_block_num",
)

CORRELATION_MATRIX = f"WITH {_STAGES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{col_a}' AS col_a, '{col_b}' AS col_b, count(*) AS n, {correlation_sql(col_a, col_b)} AS r
        FROM kept WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL"""
    for col_a, col_b in product(_CORRELATION_COLUMNS, repeat=2)
)


def _density_ctes(column: str) -> str:
    return f"""{_STAGES_CTE},
spread AS (
    SELECT stage, count({column}) AS n, min({column}) AS lo, max({column}) AS hi, stddev_samp({column}) AS sd,
           quantile_cont({column}, 0.75) - quantile_cont({column}, 0.25) AS iqr
    FROM stages GROUP BY 1 HAVING lo < hi),
points AS (
    SELECT *, 0.9 * least(sd, nullif(iqr, 0) / 1.34) * pow(n, -0.2) AS h, CAST(unnest(range(512)) AS INT) AS point
    FROM spread),
grid AS (SELECT *, lo + (hi - lo) * point / 511 AS x FROM points),
counts AS (SELECT stage, {column} AS v, count(*) AS w FROM stages GROUP BY ALL),
sums AS (
    SELECT stage, point, x, sum(w * exp(-0.5 * pow((x - v) / h, 2)) / (n * h * sqrt(2 * pi()))) AS d
    FROM grid JOIN counts USING (stage) GROUP BY ALL),
curves AS (SELECT stage, point, x, CASE WHEN d < 1e-15 THEN 0 ELSE d END AS density FROM sums)"""


PRICE_DENSITY = f"WITH {_density_ctes('item_price')} SELECT * FROM curves"

MONTHLY_UNITS_DENSITY = f"WITH {_density_ctes('item_cnt_month')} SELECT point, x, density FROM curves WHERE stage = 'all'"

DISTRIBUTION_SHAPE = f"WITH {_STAGES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd,
               CASE WHEN min(v) < max(v) THEN avg(pow(d, 3)) / pow(avg(d * d), 1.5) END AS skewness,
               CASE WHEN min(v) < max(v) THEN avg(pow(d, 4)) / pow(avg(d * d), 2) - 3 END AS excess_kurtosis
        FROM (SELECT {name} AS v, {name} - avg({name}) OVER () AS d FROM {table})"""
    for (stage, table), name in product(
        (("all", "enriched"), ("trimmed", "kept")), ("item_price", "item_cnt_month")
    )
)

SERIES_SPARSITY_CENSUS = f"""
WITH {TRIMMED_CTE}, {PAIRS_CTE},
active AS (
    SELECT shop_id, item_id, CAST(count(DISTINCT date_block_num) AS INT) AS n_months,
           max(date_block_num) - min(date_block_num) + 1 AS span, sum(units) AS units
    FROM trimmed GROUP BY ALL)
SELECT n_months, count(*) AS n_pairs, count(pairs.shop_id) AS n_requested, avg(span) AS mean_span,
       sum(units) AS units, count(*) / (SELECT count(*) FROM active) AS pair_share
FROM active LEFT JOIN pairs ON active.shop_id = pairs.shop_id AND active.item_id = pairs.item_id GROUP BY 1
"""


def _variance_by_factor_sql(factor: str) -> str:
    return f"""
SELECT '{factor}' AS factor, count(*) AS n_levels, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       coalesce(sum(n * (mean - (SELECT avg(y) FROM kept)) ^ 2), 0) AS between_ss
FROM (SELECT count(*) AS n, avg(y) AS mean FROM kept GROUP BY {factor})
"""


_FACTORS = ("shop_id", "item_id", "item_category_id", "year", "month", "weekday")

SALES_VARIANCE_BY_FACTOR = f"""
WITH {ENRICHED_CTE}, kept AS (SELECT *, item_cnt_month AS y FROM enriched WHERE {IS_BETWEEN_EXTREMES})
SELECT *, between_ss / (SELECT CASE WHEN min(y) < max(y) THEN var_pop(y) * count(*) END FROM kept) AS explained_share
FROM ({"UNION ALL".join(map(_variance_by_factor_sql, _FACTORS))})
"""
