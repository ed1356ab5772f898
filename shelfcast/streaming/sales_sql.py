"""DuckDB reference SQL for the sales streams' outputs after all input has been processed."""

from shelfcast.plans.inputs_sql import (
    PARSED_SALE_DATE,
    IS_PRICE_OUTLIER,
    PANEL_CTE,
    REPORTS_CTE,
    REVENUE,
)

STREAM_CLEAN_SALES = f"""
SELECT report_id,
       CASE WHEN sale_date IS NULL THEN 'bad_date' WHEN {IS_PRICE_OUTLIER} THEN 'price_outlier'
            WHEN item_id NOT IN (SELECT item_id FROM item_catalog) THEN 'unknown_item' ELSE 'ok' END AS status,
       sale_date, date_block_num, shop_id, item_id, item_category_id, item_price, item_cnt_day,
       {REVENUE} AS revenue
FROM (SELECT DISTINCT * REPLACE ({PARSED_SALE_DATE} AS sale_date) FROM sales_feed) LEFT JOIN item_catalog USING (item_id)
"""

STREAM_MONTHLY_PAIR_TOTALS = f"""
WITH {REPORTS_CTE}
SELECT date_block_num, shop_id, item_id, count(*) AS n_reports, sum(units) AS units,
       least(sum(units), 20) AS units_limited, max(price) AS max_price
FROM reports GROUP BY ALL
"""

STREAM_DAILY_SHOP_SALES = f"""
WITH {REPORTS_CTE}
SELECT shop_id, sale_date, count(*) AS n_reports, sum(units) AS units, sum(revenue) AS revenue,
       count(*) FILTER (epoch(sent_at) >= epoch(sale_date + 2)) AS n_late
FROM reports WHERE sale_date IS NOT NULL GROUP BY ALL
"""

STREAM_BEST_SELLERS = f"""
WITH {REPORTS_CTE}
SELECT date_block_num, shop_id, item_id, sum(units) AS units FROM reports GROUP BY 1, 2, 3
QUALIFY rank() OVER (PARTITION BY date_block_num, shop_id ORDER BY sum(units) DESC) = 1
"""

STREAM_ITEM_PRICE_STATS = f"""
WITH {PANEL_CTE}
SELECT item_id, count(*) AS n_rows, min(price) AS price_min_all, avg(price) AS price_mean_all,
       max(price) AS price_max_all, stddev_samp(price) AS price_sd_all, min(date_block_num) AS first_month
FROM sold WHERE sale_date IS NOT NULL GROUP BY 1
"""

STREAM_REQUEST_COVERAGE = f"""
WITH {PANEL_CTE},
dated AS (SELECT * FROM sold WHERE sale_date IS NOT NULL),
own AS (
    SELECT shop_id, item_id, count(*) AS n, sum(units) AS total, max(date_block_num) AS last_month
    FROM dated GROUP BY ALL),
launches AS (SELECT item_id, min(date_block_num) AS first_month FROM dated GROUP BY ALL)
SELECT request_id, shop_id, item_id, coalesce(n, 0) AS n_rows, coalesce(total, 0) AS units, last_month, first_month,
       CASE WHEN n > 0 THEN 'sold_here' WHEN first_month IS NULL THEN 'new_item' ELSE 'sold_elsewhere' END AS status
FROM forecast_requests LEFT JOIN own USING (shop_id, item_id) LEFT JOIN launches USING (item_id)
"""
