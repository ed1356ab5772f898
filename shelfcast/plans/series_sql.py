"""DuckDB reference queries for the time series jobs that do not fit a model."""

from shelfcast.plans.inputs_sql import TRIMMED_CTE

BLOCK_START_DATE = "CAST(DATE '2013-01-01' + to_months(date_block_num) AS DATE)"

PAIR_SERIES_FRAME = f"""
WITH {TRIMMED_CTE},
months AS (
    SELECT shop_id, item_id, date_block_num, sum(units) AS units
    FROM trimmed WHERE date_block_num BETWEEN 0 AND 33 GROUP BY ALL),
spans AS (SELECT shop_id, item_id, min(date_block_num) AS lo, max(date_block_num) AS hi FROM months GROUP BY ALL),
grid AS (SELECT *, CAST(unnest(range(lo, hi + 2)) AS INT) AS date_block_num FROM spans)
SELECT shop_id, item_id, {BLOCK_START_DATE} AS ds,
       CASE WHEN date_block_num <= hi THEN coalesce(units, 0) END AS y, date_block_num > hi AS is_future
FROM grid LEFT JOIN months USING (shop_id, item_id, date_block_num)
"""

SHOP_CATEGORY_SERIES = f"""
WITH {TRIMMED_CTE}
SELECT ['shop_category', 'shop', 'category', 'total'][grouping(shop_id, item_category_id) + 1] AS grain,
       shop_id, item_category_id, date_block_num,
       sum(units) AS units, sum(units * price) AS revenue, count(DISTINCT item_id) AS n_items
FROM trimmed GROUP BY date_block_num, CUBE (shop_id, item_category_id)
"""
