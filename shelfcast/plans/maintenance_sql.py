"""DuckDB reference queries for the maintenance jobs, written as full rebuilds from all sources."""

from shelfcast.plans.inputs_sql import (
    PARSED_SALE_DATE,
    IS_PRICE_OUTLIER,
    PANEL_CTE,
    REPORTS_CTE,
)

APPLY_SALES_CORRECTIONS = f"""
WITH sales AS (SELECT * REPLACE ({PARSED_SALE_DATE} AS sale_date) FROM daily_sales),
corrections AS (
    SELECT * REPLACE ({PARSED_SALE_DATE} AS sale_date, lower(trim(change_kind, ' ')) AS change_kind) FROM sales_corrections),
winners AS (
    SELECT * FROM corrections WHERE sale_date IS NOT NULL AND change_kind IN ('replace', 'void')
    QUALIFY row_number() OVER (
        PARTITION BY sale_date, shop_id, item_id ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT *, CAST(NULL AS BIGINT) AS correction_id FROM sales ANTI JOIN winners USING (sale_date, shop_id, item_id)
UNION ALL
SELECT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day, correction_id
FROM winners WHERE change_kind = 'replace'
"""

REFRESH_MONTHLY_TOTALS = f"""
WITH {REPORTS_CTE},
combined AS (
    SELECT date_block_num, shop_id, item_id, price, units, true AS reported FROM reports
    UNION ALL
    SELECT date_block_num, shop_id, item_id, coalesce(item_price, 0), coalesce(item_cnt_day, 0), false
    FROM daily_sales WHERE NOT {IS_PRICE_OUTLIER})
SELECT date_block_num, shop_id, item_id, count(*) AS n_rows, sum(units) AS units, max(price) AS max_price,
       CASE WHEN bool_and(reported) THEN 'inserted' WHEN bool_or(reported) THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM combined GROUP BY ALL
"""

REFRESH_STALE_FORECASTS = f"""
WITH {PANEL_CTE}, {REPORTS_CTE},
booked AS (
    SELECT shop_id, item_id, sum(units) AS booked FROM panel WHERE date_block_num BETWEEN 31 AND 33 GROUP BY ALL),
added AS (
    SELECT shop_id, item_id, sum(units) AS added FROM reports WHERE date_block_num BETWEEN 31 AND 33 GROUP BY ALL)
SELECT request_id, shop_id, item_id, least(greatest(booked / 3, 0), 20) AS old_forecast,
       least(greatest((booked + added) / 3, 0), 20) AS new_forecast
FROM forecast_requests JOIN booked USING (shop_id, item_id) JOIN added USING (shop_id, item_id)
WHERE old_forecast <> new_forecast
"""
