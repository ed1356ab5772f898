"""DuckDB reference queries for the sales reports."""

from shelfcast.plans.inputs_sql import PANEL_CTE, TRIMMED_CTE, correlation_sql


def _rank_sql(measure: str) -> str:
    return f"CAST(rank() OVER (ORDER BY {measure} DESC) AS INT)"


MONTHLY_PAIR_SALES = f"""
WITH {TRIMMED_CTE}
SELECT date_block_num, shop_id, item_id, sum(units) AS item_sold, max(price) AS max_price, count(*) AS n_rows
FROM trimmed GROUP BY ALL
"""

UNITS_BY_SHOP = f"""
WITH {TRIMMED_CTE}
SELECT shop_id, sum(units) AS total_sale_per_shop, {_rank_sql("sum(units)")} AS sales_rank FROM trimmed GROUP BY 1
"""

ASSORTMENT_BY_SHOP = f"""
WITH {TRIMMED_CTE}
SELECT *, {_rank_sql("total_items_inshop")} AS items_rank, {_rank_sql("total_categories")} AS categories_rank
FROM (SELECT shop_id, count(DISTINCT item_id) AS total_items_inshop,
             count(DISTINCT item_category_id) AS total_categories
      FROM trimmed GROUP BY 1)
"""

REVENUE_BY_CATEGORY = f"""
WITH {TRIMMED_CTE}
SELECT item_category_id, sum(units * price) AS total_sold, {_rank_sql("round(sum(units * price), 2)")} AS revenue_rank
FROM trimmed GROUP BY 1
"""

UNITS_BY_MONTH_DAY = f"""
WITH {TRIMMED_CTE}
SELECT CAST(month(sale_date) AS INT) AS month, CAST(day(sale_date) AS INT) AS day, sum(units) AS total_everyday
FROM trimmed WHERE sale_date IS NOT NULL GROUP BY ALL
"""

UNITS_BY_YEAR_MONTH = f"""
WITH {TRIMMED_CTE}
SELECT *, sum(month_units) OVER (PARTITION BY year) AS year_units
FROM (SELECT CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
             sum(units) AS month_units
      FROM trimmed WHERE sale_date IS NOT NULL GROUP BY ALL)
"""

UNITS_BY_WEEKDAY = f"""
WITH {TRIMMED_CTE}
SELECT dayname(sale_date) AS weekday, sum(units) AS total_sales, {_rank_sql("sum(units)")} AS sales_rank
FROM trimmed WHERE sale_date IS NOT NULL GROUP BY 1
"""

BEST_ITEM_PER_SHOP = f"""
WITH {TRIMMED_CTE}
SELECT shop_id, item_id, sum(units) AS most_sold_item_total FROM trimmed GROUP BY 1, 2
QUALIFY rank() OVER (PARTITION BY shop_id ORDER BY sum(units) DESC) = 1
"""

BEST_CATEGORY_PER_SHOP = f"""
WITH {TRIMMED_CTE}
SELECT shop_id, item_category_id, sum(units) AS most_sold_category_total FROM trimmed GROUP BY 1, 2
QUALIFY rank() OVER (PARTITION BY shop_id ORDER BY sum(units) DESC) = 1
"""

ASSORTMENT_SALES_CORRELATION = f"""
WITH {TRIMMED_CTE},
points AS (
    SELECT date_block_num, count(DISTINCT item_id) AS items, sum(units) AS units
    FROM trimmed GROUP BY date_block_num, shop_id
    UNION ALL
    SELECT NULL, count(DISTINCT item_id), sum(units) FROM trimmed GROUP BY shop_id)
SELECT date_block_num, count(*) AS n_shops, {correlation_sql("items", "units")} AS r FROM points GROUP BY 1
"""

EXPLORATORY_SALES_REPORT = f"""
WITH findings (finding, subject_id, value) AS (
    SELECT 'shop_units', shop_id, total_sale_per_shop FROM ({UNITS_BY_SHOP})
    UNION ALL SELECT 'shop_items', shop_id, total_items_inshop FROM ({ASSORTMENT_BY_SHOP})
    UNION ALL SELECT 'shop_categories', shop_id, total_categories FROM ({ASSORTMENT_BY_SHOP})
    UNION ALL SELECT 'category_revenue', item_category_id, total_sold FROM ({REVENUE_BY_CATEGORY})
    UNION ALL SELECT 'best_item', item_id, count(*) FROM ({BEST_ITEM_PER_SHOP}) GROUP BY 2
    UNION ALL SELECT 'best_category', item_category_id, count(*) FROM ({BEST_CATEGORY_PER_SHOP}) GROUP BY 2)
SELECT finding,
       CAST(row_number() OVER (PARTITION BY finding ORDER BY value DESC, subject_id NULLS LAST) AS INT) AS position,
       subject_id, value
FROM findings QUALIFY position <= 5
"""

ITEM_LIFE_CYCLE = f"""
WITH {PANEL_CTE},
launches AS (SELECT item_id, min(date_block_num) AS launch FROM panel WHERE n_rows > 0 GROUP BY item_id),
aged AS (
    SELECT *, date_block_num - launch AS age,
           first(units) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) AS launch_units
    FROM panel JOIN launches USING (item_id) WHERE launch > 0 AND date_block_num BETWEEN launch AND 33)
SELECT item_category_id, age, count(DISTINCT item_id) AS n_items, count(*) AS n_pairs, avg(units) AS mean_units,
       avg(CAST(n_rows > 0 AS INT)) AS selling_share,
       CASE WHEN sum(launch_units) > 0 THEN sum(units) / sum(launch_units) END AS launch_ratio
FROM aged LEFT JOIN item_catalog USING (item_id) GROUP BY item_category_id, age
"""
