"""DuckDB reference query for the Box-Cox lambda search."""

from shelfcast.plans.inputs_sql import TRIMMED_CTE

BOX_COX_LAMBDA_SEARCH = f"""
WITH {TRIMMED_CTE},
shifted AS (SELECT date_block_num, shop_id, item_id, sum(units) + 30 AS x FROM trimmed GROUP BY ALL HAVING x > 0),
numbered AS (
    SELECT x, row_number() OVER (ORDER BY date_block_num, shop_id, item_id) - 1 - count(*) OVER () % 2 AS i
    FROM shifted),
twos AS (SELECT avg(x) AS m, stddev_samp(x) AS s FROM numbered WHERE i >= 0 GROUP BY i // 2),
ratios AS (SELECT step, s / pow(m, 1 - step / 100) AS r FROM (SELECT *, unnest(range(-100, 201)) AS step FROM twos)),
spreads AS (SELECT step, stddev_samp(r) / nullif(avg(r), 0) AS cv FROM ratios GROUP BY 1)
SELECT CAST(step AS INT) AS step, step / 100 AS box_cox_lambda, cv,
       step = coalesce((SELECT step FROM spreads WHERE cv IS NOT NULL ORDER BY cv, step LIMIT 1), 100) AS is_best
FROM range(-100, 201) AS steps (step) LEFT JOIN spreads USING (step)
"""
