"""DuckDB reference queries for the feature jobs, computed over the dense panel."""

from shelfcast.plans.inputs_sql import (
    CLAMPED_PANEL_CTE,
    PAIRS_CTE,
    PANEL_CTE,
    correlation_sql,
)

_STATS = {
    "min": "min",
    "mean": "avg",
    "median": "median",
    "max": "max",
    "sd": "stddev_samp",
}
_LAGS = range(1, 6)


def _format_each(template: str, values) -> str:
    return ", ".join(template.format(value) for value in values)


def _stats_sql(column: str, alias_template: str, window: str = "") -> str:
    return ", ".join(
        f"{function}({column}) {window} AS {alias_template.format(stat)}"
        for stat, function in _STATS.items()
    )


def _feature_ctes(target_month: int, panel_cte: str = PANEL_CTE) -> str:
    lag_filter = f"FILTER (date_block_num = {target_month} - {{0}})"
    return f"""{panel_cte},
observed AS (SELECT * FROM sold WHERE sale_date IS NOT NULL AND date_block_num BETWEEN 0 AND {target_month} - 1),
history AS (SELECT * FROM panel WHERE date_block_num < {target_month}),
labelled AS (
    SELECT shop_id, item_id, units AS total_num_sales, mean_price AS price,
           least(units, 20) AS total_num_sales_limited
    FROM panel WHERE date_block_num = {target_month}),
pair_prices AS (SELECT shop_id, item_id, {_stats_sql("price", "price_{}")} FROM observed GROUP BY ALL),
item_prices AS (
    SELECT item_id, {_stats_sql("price", "price_{}_all")}, min(date_block_num) AS first_month
    FROM observed GROUP BY ALL),
lags AS (
    SELECT shop_id, item_id, {_format_each(f"sum(units) {lag_filter} AS last_sales{{0}}", _LAGS)},
           {_format_each(f"sum(max_price) {lag_filter} AS last_price{{0}}", _LAGS)},
           avg(units) FILTER (date_block_num >= {target_month} - 3) AS last_sales1_3_mean
    FROM history GROUP BY ALL),
pair_sales AS (
    SELECT shop_id, item_id, {_stats_sql("units", "total_num_sales_{}")},
           CAST(count(*) FILTER (is_gap) AS INT) AS no_sales
    FROM history GROUP BY ALL),
shop_months AS (SELECT shop_id, date_block_num, sum(revenue) AS revenue FROM history GROUP BY ALL),
shop_stats AS (
    SELECT * FROM (SELECT shop_id, {_stats_sql("revenue", "total_sales_{}")} FROM shop_months GROUP BY ALL)
    LEFT JOIN (SELECT shop_id, count(DISTINCT item_id) AS num_item FROM observed GROUP BY ALL) USING (shop_id)),
first_months AS (
    SELECT shop_id, item_id, sum(units) AS units FROM observed GROUP BY shop_id, item_id, date_block_num
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) = 1),
launches AS (
    SELECT shop_id, item_category_id, max(units) AS past_total_num_sales_max, count(*) AS n_pairs
    FROM first_months LEFT JOIN item_catalog USING (item_id) GROUP BY ALL),
joined AS (
    SELECT *, coalesce(price_median, price_median_all) AS usual_price, coalesce({target_month} - first_month, 0) AS age
    FROM labelled JOIN lags USING (shop_id, item_id) JOIN pair_sales USING (shop_id, item_id)
    LEFT JOIN pair_prices USING (shop_id, item_id) LEFT JOIN item_prices USING (item_id)
    LEFT JOIN shop_stats USING (shop_id) LEFT JOIN shops USING (shop_id)
    LEFT JOIN item_catalog USING (item_id) LEFT JOIN item_categories USING (item_category_id)),
features AS (
    SELECT j.shop_id, item_id, total_num_sales, price, total_num_sales_limited,
           {_format_each("coalesce(price_{0}, price_{0}_all, 0) AS price_{0}", _STATS)},
           {_format_each("coalesce(price_{0}_all, 0) AS price_{0}_all", _STATS)},
           first_month, {target_month} - 1 AS date_block_num,
           CASE WHEN age = 0 THEN coalesce(past_total_num_sales_max, 0) ELSE j.last_sales1 END AS last_sales1,
           {_format_each("last_sales{}", _LAGS[1:])},
           {_format_each("coalesce(nullif(last_price{0}, 0), usual_price, 0) AS last_price{0}", _LAGS)},
           last_sales1_3_mean, {_format_each("total_num_sales_{}", _STATS)}, least(no_sales, age) AS no_sales,
           {_format_each("total_sales_{}", _STATS)}, num_item,
           item_name, j.item_category_id, past_total_num_sales_max, item_category_name, shop_name,
           coalesce(coalesce(nullif(j.last_price1, 0), usual_price) - usual_price, 0) AS diff_price1,
           coalesce(coalesce(nullif(j.last_price1, 0), usual_price) - j.price_median_all, 0) AS diff_price2,
           age AS duration,
           j.last_sales1 - total_num_sales_mean AS diff_sales_mean,
           j.last_sales1 - total_num_sales_max AS diff_sales_max,
           j.last_sales1 - last_sales2 AS diff_sales_1, j.last_sales1 - last_sales3 AS diff_sales_2,
           j.last_sales1 - last_sales4 AS diff_sales_3, j.last_sales1 - last_sales5 AS diff_sales_4,
           CAST(age = 0 AS INT) AS is_release_month, ({target_month} - 1) % 12 AS month
    FROM joined j LEFT JOIN launches l
      ON j.shop_id = l.shop_id AND j.item_category_id IS NOT DISTINCT FROM l.item_category_id)"""


_WITH_FEATURE_CTES = f"WITH {_feature_ctes(33)}"

TARGET_LABELS = f"{_WITH_FEATURE_CTES} SELECT * FROM labelled"
LAG_FEATURES = f"{_WITH_FEATURE_CTES} SELECT * FROM lags"
PAIR_SALES_STATS = f"{_WITH_FEATURE_CTES} SELECT * FROM pair_sales"
PAIR_PRICE_STATS = f"{_WITH_FEATURE_CTES} SELECT * FROM pair_prices"
ITEM_PRICE_STATS = f"{_WITH_FEATURE_CTES} SELECT * FROM item_prices"
SHOP_HISTORY_STATS = f"{_WITH_FEATURE_CTES} SELECT * FROM shop_stats"
LAUNCH_SALES_MAX = f"{_WITH_FEATURE_CTES} SELECT * FROM launches"
FEATURE_SNAPSHOT = f"{_WITH_FEATURE_CTES} SELECT * FROM features"
FEATURE_SNAPSHOT_CLAMPED = (
    f"WITH {_feature_ctes(33, CLAMPED_PANEL_CTE)} SELECT * FROM features"
)

IMPUTED_PRICE_FEATURES = f"""{_WITH_FEATURE_CTES}
SELECT shop_id, item_id, {_format_each("price_{}", _STATS)}, {_format_each("last_price{}", _LAGS)}, diff_price1, diff_price2
FROM features
"""

ITEM_AGE_FEATURES = f"""{_WITH_FEATURE_CTES}
SELECT shop_id, item_id, first_month, duration, no_sales, is_release_month FROM features
"""

SALES_TREND_FEATURES = f"""{_WITH_FEATURE_CTES}
SELECT shop_id, item_id, is_release_month, last_sales1, COLUMNS('^diff_sales_') FROM features
"""

ONE_HOT_INDICATORS = f"""
WITH {PAIRS_CTE},
named AS (
    SELECT shop_id, item_id, CAST(item_category_id AS VARCHAR) AS item_category_id, item_category_name, shop_name
    FROM pairs LEFT JOIN item_catalog USING (item_id) LEFT JOIN item_categories USING (item_category_id)
    LEFT JOIN shops USING (shop_id)),
cells AS (FROM named UNPIVOT (level FOR source_column IN (item_category_id, item_category_name, shop_name)))
SELECT shop_id, item_id, source_column, source_column || level AS indicator,
       CAST(dense_rank() OVER (PARTITION BY source_column ORDER BY level) AS INT) AS level_code,
       CAST(count(DISTINCT level) OVER (PARTITION BY source_column) AS INT) AS n_levels
FROM cells
"""

_INPUT_COLUMNS = [
    *("price_max", "price_min_all", "price_sd_all"),
    *("last_sales1", "last_sales4", "last_sales5", "last_sales1_3_mean"),
    *(f"total_num_sales_{stat}" for stat in _STATS),
    *(f"total_sales_{stat}" for stat in _STATS),
    *("num_item", "diff_price1", "diff_price2"),
    *(f"diff_sales_{suffix}" for suffix in ("mean", "max", 1, 2, 3, 4)),
    *("duration", "no_sales", "is_release_month", "month"),
]
_SPLITS_SQL = " UNION ALL ".join(
    f"""(WITH {_feature_ctes(target_month)}
         SELECT {target_month} AS target_month, shop_id, item_id, '{split}' AS split, total_num_sales_limited AS label,
                {_format_each("CAST(coalesce({0}, 0) AS DOUBLE) AS {0}", _INPUT_COLUMNS)}, item_category_id
         FROM features)"""
    for target_month, split in ((32, "train"), (33, "valid"), (34, "predict"))
)

MODEL_DESIGN_MATRIX = f"""
WITH splits AS ({_SPLITS_SQL}),
slots AS (
    SELECT item_category_id, row_number() OVER (ORDER BY CAST(item_category_id AS VARCHAR)) AS slot
    FROM splits WHERE item_category_id <> 0 GROUP BY 1)
SELECT * EXCLUDE (item_category_id, slot), CAST(coalesce(slot, 0) AS INT) AS category_slot
FROM splits LEFT JOIN slots USING (item_category_id)
"""

MODEL_INPUT_PROFILE = f"""
WITH splits AS ({_SPLITS_SQL})
SELECT target_month, feature, min(v) AS minimum, avg(v) AS mean, max(v) AS maximum, stddev_samp(v) AS sd,
       CASE WHEN target_month < 34 THEN {correlation_sql("v", "label")} END AS label_r
FROM splits UNPIVOT (v FOR feature IN ({", ".join(_INPUT_COLUMNS)})) GROUP BY 1, 2
"""

FEATURE_HISTORY_BACKFILL = f"""
WITH {PANEL_CTE},
prices AS (
    SELECT shop_id, item_id, date_block_num, min(price) AS lo, max(price) AS hi
    FROM sold WHERE sale_date IS NOT NULL GROUP BY ALL),
months AS (
    SELECT *, min(lo) OVER (PARTITION BY item_id, date_block_num) AS item_lo
    FROM panel LEFT JOIN prices USING (shop_id, item_id, date_block_num))
SELECT date_block_num AS target_month, shop_id, item_id, least(units, 20) AS label,
       avg(units) OVER recent AS last_sales1_3_mean, {_stats_sql("units", "total_num_sales_{}", "OVER earlier")},
       coalesce(max(hi) OVER earlier, 0) AS price_max, coalesce(min(item_lo) OVER earlier, 0) AS price_min_all
FROM months
WINDOW recent AS (PARTITION BY shop_id, item_id ORDER BY date_block_num ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY shop_id, item_id ORDER BY date_block_num
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY date_block_num >= 5
"""
