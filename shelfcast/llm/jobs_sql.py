"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
remainders AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN split_part(split_part(url[strpos(url, '://') + 3:], '#', 1), '?', 1)
                ELSE '' END AS remainder
    FROM pages),
addresses AS (
    SELECT page_id,
           translate(split_part(remainder, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           remainder[length(split_part(remainder, '/', 1)) + 1:] AS path
    FROM remainders)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def _assignment_cte(done: int) -> str:
    return f"""
assigned_{done} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN codebooks_{done} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1)"""


def _training_round_ctes(done: int) -> str:
    return f"""{_assignment_cte(done)},
codebooks_{done + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(mean, centre) AS centre
    FROM codebooks_{done} LEFT JOIN (
        SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM components JOIN assigned_{done} USING (vec_id, part) GROUP BY ALL) USING (part, entry, place))"""


VECTOR_CODES = f"""
WITH complete AS (FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
components AS MATERIALIZED (
    SELECT vec_id, place * 8 // len(embedding) AS part, place,
           floor(4096 * embedding[place + 1]::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM complete)),
codebooks_0 AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, value AS centre
    FROM components QUALIFY entry < 16),
{",".join(map(_training_round_ctes, range(6)))},
{_assignment_cte(6)},
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned_6 GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks_6) AS codebooks_sha256
FROM codes JOIN complete USING (vec_id)
"""
