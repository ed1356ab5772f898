"""DuckDB reference queries for the baseline jobs."""

from shelfcast.plans.inputs_sql import PANEL_CTE

_ERROR_METRICS = """sqrt(avg(pow(label - pred, 2))) AS rmse,
       CASE WHEN min(label) < max(label) THEN 1 - avg(pow(label - pred, 2)) / var_samp(label) END AS r_squared"""

EXPORT_BASELINE_SUBMISSION = f"""
WITH {PANEL_CTE}
SELECT request_id, least(greatest(sum(units) / 3, 0), 20) AS item_cnt_month
FROM forecast_requests JOIN panel USING (shop_id, item_id) WHERE date_block_num BETWEEN 31 AND 33 GROUP BY 1
"""

BASELINE_BACKTEST = f"""
WITH {PANEL_CTE},
scored AS (
    SELECT date_block_num AS target_month, least(units, 20) AS label, lag(units) OVER w AS last_month,
           (lag(units) OVER w + lag(units, 2) OVER w + lag(units, 3) OVER w) / 3 AS three_month_mean,
           lag(units, 12) OVER w AS last_year
    FROM panel WINDOW w AS (PARTITION BY shop_id, item_id ORDER BY date_block_num))
SELECT target_month, method, count(*) AS n_pairs, {_ERROR_METRICS}
FROM scored UNPIVOT (pred FOR method IN (last_month, three_month_mean, last_year))
WHERE target_month BETWEEN 12 AND 33 GROUP BY 1, 2
"""

BASELINE_ERROR_BREAKDOWN = f"""
WITH {PANEL_CTE},
scored AS (
    SELECT shop_id, item_id, least(sum(units) FILTER (date_block_num = 33), 20) AS label,
           sum(units) FILTER (date_block_num BETWEEN 30 AND 32) / 3 AS pred
    FROM panel GROUP BY ALL),
members AS (
    SELECT 'shop' AS grain, shop_id AS group_id, label, pred FROM scored
    UNION ALL SELECT 'category', item_category_id, label, pred FROM scored LEFT JOIN item_catalog USING (item_id)
    UNION ALL SELECT 'all', NULL, label, pred FROM scored)
SELECT grain, group_id, count(*) AS n_pairs, avg(label - pred) AS bias, {_ERROR_METRICS} FROM members GROUP BY 1, 2
"""
