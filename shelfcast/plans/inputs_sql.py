"""Common table expressions shared by the DuckDB reference queries.

The queries favour readability over performance: they use dense grids and whole-table windows wherever
the Spark jobs use an optimization, so that the two implementations cross-check each other.
"""

PARSED_SALE_DATE = r"""CASE WHEN regexp_full_match(trim(sale_date, ' '), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
    AND trim(sale_date, ' ') NOT LIKE '%.0000'
    THEN CAST(try_strptime(trim(sale_date, ' '), '%d.%m.%Y') AS DATE) END"""

IS_PRICE_OUTLIER = "coalesce(item_price = -1 OR item_price > 300000, false)"

REVENUE = "CASE WHEN item_price < 0 OR item_cnt_day < 0 THEN 0 ELSE item_price * item_cnt_day END"

CATALOGED_CTE = """cataloged AS (
    SELECT s.*, i.item_category_id FROM daily_sales s JOIN item_catalog i USING (item_id))"""

IS_BETWEEN_EXTREMES = """item_price > (SELECT min(item_price) FROM cataloged)
    AND item_price < (SELECT max(item_price) FROM cataloged)"""

ENRICHED_CTE = f"""{CATALOGED_CTE},
dated AS (SELECT * REPLACE ({PARSED_SALE_DATE} AS sale_date) FROM cataloged),
enriched AS (
    SELECT *, CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
           CAST(day(sale_date) AS INT) AS day, dayname(sale_date) AS weekday,
           sum(coalesce(item_cnt_day, 0)) OVER (
               PARTITION BY shop_id, item_id, year(sale_date), month(sale_date)) AS item_cnt_month
    FROM dated)"""

TRIMMED_CTE = f"""{CATALOGED_CTE},
trimmed AS (
    SELECT {PARSED_SALE_DATE} AS sale_date, date_block_num, shop_id, item_id, item_category_id,
           item_price AS price, coalesce(item_cnt_day, 0) AS units
    FROM cataloged WHERE {IS_BETWEEN_EXTREMES})"""

PAIRS_CTE = "pairs AS (SELECT DISTINCT shop_id, item_id FROM forecast_requests)"


def _panel_cte(row_filter: str, units_expr: str) -> str:
    return f"""{PAIRS_CTE},
sold AS (
    SELECT {PARSED_SALE_DATE} AS sale_date, date_block_num, shop_id, item_id, coalesce(item_price, 0) AS price,
           {units_expr} AS units, item_cnt_day IS NULL AS units_missing, coalesce({REVENUE}, 0) AS revenue
    FROM daily_sales JOIN pairs USING (shop_id, item_id) WHERE {row_filter}),
grid AS (SELECT *, CAST(unnest(range(35)) AS INT) AS date_block_num FROM pairs),
panel AS (
    SELECT shop_id, item_id, date_block_num, count(price) AS n_rows, coalesce(sum(units), 0) AS units,
           coalesce(max(price), 0) AS max_price, coalesce(sum(revenue), 0) AS revenue,
           coalesce(avg(price), 0) AS mean_price, coalesce(bool_or(units_missing), true) AS is_gap
    FROM grid LEFT JOIN sold USING (shop_id, item_id, date_block_num) GROUP BY ALL)"""


PANEL_CTE = _panel_cte(f"NOT {IS_PRICE_OUTLIER}", "coalesce(item_cnt_day, 0)")
CLAMPED_PANEL_CTE = _panel_cte("true", "greatest(coalesce(item_cnt_day, 0), 0)")

REPORTS_CTE = f"""reports AS (
    SELECT report_id, sent_at, {PARSED_SALE_DATE} AS sale_date, date_block_num, shop_id, item_id,
           coalesce(item_price, 0) AS price, coalesce(item_cnt_day, 0) AS units,
           coalesce({REVENUE}, 0) AS revenue
    FROM (SELECT DISTINCT * FROM sales_feed) WHERE NOT {IS_PRICE_OUTLIER})"""


def correlation_sql(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation of two expressions, which is null if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )
