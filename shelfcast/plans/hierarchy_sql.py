"""DuckDB reference query for the hierarchical time series."""

from shelfcast.plans.inputs_sql import TRIMMED_CTE
from shelfcast.plans.series_sql import BLOCK_START_DATE

SALES_HIERARCHY_SERIES = f"""
WITH {TRIMMED_CTE}
SELECT CAST(2 - grouping(shop_id) - grouping(item_id) AS INT) AS level, shop_id, item_id, date_block_num,
       {BLOCK_START_DATE} AS ds, sum(units) AS y,
       CASE WHEN grouping(shop_id) = 1 THEN count(DISTINCT shop_id)
            WHEN grouping(item_id) = 1 THEN count(DISTINCT item_id) ELSE 0 END AS n_children
FROM trimmed GROUP BY date_block_num, ROLLUP (shop_id, item_id)
"""
