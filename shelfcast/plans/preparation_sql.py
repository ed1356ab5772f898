"""DuckDB reference queries for the preparation jobs."""

from shelfcast.plans.inputs_sql import (
    CATALOGED_CTE,
    CLAMPED_PANEL_CTE,
    PARSED_SALE_DATE,
    ENRICHED_CTE,
    IS_BETWEEN_EXTREMES,
    IS_PRICE_OUTLIER,
    PANEL_CTE,
    REVENUE,
)

ENRICH_DAILY_SALES = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

TRIM_EXTREME_PRICES = f"WITH {CATALOGED_CTE} SELECT * EXCLUDE (item_category_id) FROM cataloged WHERE {IS_BETWEEN_EXTREMES}"

CLEAN_MODEL_SALES = f"""
SELECT {PARSED_SALE_DATE} AS sale_date, date_block_num, shop_id, item_id,
       coalesce(item_price, 0) AS item_price, coalesce(item_cnt_day, 0) AS item_cnt_day,
       coalesce({REVENUE}, 0) AS revenue, CAST(item_cnt_day IS NULL AS INT) AS units_missing,
       CASE WHEN item_cnt_day < 0 THEN 0 ELSE item_cnt_day END AS units_clamped
FROM daily_sales WHERE NOT {IS_PRICE_OUTLIER}
"""

CLEANING_VARIANT_IMPACT = f"""
WITH f AS (WITH {PANEL_CTE} SELECT * FROM panel), c AS (WITH {CLAMPED_PANEL_CTE} SELECT * FROM panel),
blocks AS (SELECT CAST(unnest(range(34)) AS INT) AS date_block_num)
SELECT date_block_num, count(*) FILTER (least(f.units, 20) <> least(c.units, 20)) AS n_labels_changed,
       coalesce(sum(least(f.units, 20)) FILTER (f.units IS NOT NULL), 0) AS label_sum_filtered,
       coalesce(sum(least(c.units, 20)) FILTER (c.units IS NOT NULL), 0) AS label_sum_clamped,
       coalesce(sum(f.revenue), 0) AS revenue_filtered, coalesce(sum(c.revenue), 0) AS revenue_clamped
FROM blocks LEFT JOIN f USING (date_block_num) LEFT JOIN c USING (shop_id, item_id, date_block_num)
GROUP BY 1
"""

SORTED_SALES_HISTORY = f"""
SELECT row_number() OVER (ORDER BY shop_id, item_id, sale_date NULLS LAST, date_block_num,
                                   item_price NULLS LAST, item_cnt_day NULLS LAST) AS position, *
FROM (SELECT * REPLACE ({PARSED_SALE_DATE} AS sale_date) FROM daily_sales)
"""

BUILD_SALES_PANEL = f"""
WITH pairs AS (SELECT min(request_id) AS request_id, shop_id, item_id FROM forecast_requests GROUP BY ALL),
grid AS (SELECT *, CAST(unnest(range(35)) AS INT) AS date_block_num FROM pairs),
sold AS (
    SELECT * REPLACE ({PARSED_SALE_DATE} AS sale_date), {REVENUE} AS revenue, true AS found
    FROM daily_sales WHERE NOT {IS_PRICE_OUTLIER})
SELECT request_id, shop_id, item_id, date_block_num, found IS NULL AS is_placeholder, sale_date,
       item_price, item_cnt_day, revenue, shop_name, item_name, item_category_id
FROM grid LEFT JOIN sold USING (shop_id, item_id, date_block_num)
LEFT JOIN shops USING (shop_id) LEFT JOIN item_catalog USING (item_id)
"""

DENSE_MONTHLY_PANEL = (
    f"WITH {PANEL_CTE} SELECT * EXCLUDE (mean_price, is_gap) FROM panel"
)
