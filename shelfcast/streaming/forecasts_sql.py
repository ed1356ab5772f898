"""DuckDB reference SQL for the forecast error stream's output after all input has been processed."""

from shelfcast.plans.inputs_sql import PANEL_CTE, REPORTS_CTE

STREAM_FORECAST_ERROR = f"""
WITH {PANEL_CTE}, {REPORTS_CTE},
booked AS (
    SELECT shop_id, item_id, sum(units) FILTER (date_block_num = 33) AS booked,
           least(greatest(sum(units) FILTER (date_block_num BETWEEN 30 AND 32) / 3, 0), 20) AS forecast
    FROM panel GROUP BY ALL),
added AS (SELECT shop_id, item_id, sum(units) AS added FROM reports WHERE date_block_num = 33 GROUP BY ALL),
compared AS (
    SELECT shop_id, forecast, least(booked + coalesce(added, 0), 20) AS actual
    FROM booked LEFT JOIN added USING (shop_id, item_id))
SELECT shop_id, count(*) AS n_pairs, sum(forecast) AS forecast_sum, sum(actual) AS actual_sum,
       sqrt(avg(pow(actual - forecast, 2))) AS rmse
FROM compared GROUP BY 1
"""
