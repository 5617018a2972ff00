"""Reference SQL (DuckDB dialect) for the recommender's data preparation and requests."""

from cartwheel.plans.features_sql import INTERACTION_MATRIX_SQL, VALID_INTERACTIONS_SQL


def bucket_sql(key_sql: str, seed: int = 42) -> str:
    """First 8 hex digits of md5('<seed>:' || key) as an integer."""
    return f"('0x' || substr(md5('{seed}:' || {key_sql}), 1, 8))::BIGINT"


SPLIT_INTERACTIONS_SQL = f"""
SELECT v.*, CASE WHEN {bucket_sql("customer_unique_id || ':' || product_id")} % 100 < 80
                 THEN 'train' ELSE 'test' END AS side
FROM ({VALID_INTERACTIONS_SQL}) v
"""

RECOMMENDER_STAGE_COUNTS_SQL = f"""
WITH s AS ({SPLIT_INTERACTIONS_SQL})
SELECT 'matrix' AS stage, (SELECT count(*) FROM ({INTERACTION_MATRIX_SQL}))::BIGINT AS rows
UNION ALL SELECT 'valid', (SELECT count(*) FROM s)
UNION ALL SELECT 'train', (SELECT count(*) FROM s WHERE side = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM s WHERE side = 'test')
"""

PARSE_SCORE_REQUESTS_SQL = """
WITH p AS (
  SELECT request_id, received_at, body,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body) THEN 'malformed'
              ELSE CASE WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
                        WHEN json_type(body, '$.user_id') IS NULL THEN 'missing_user_id'
                        WHEN json_type(body, '$.user_id') <> 'VARCHAR' THEN 'bad_user_id'
                        ELSE 'ok' END END AS parse_status
  FROM score_requests)
SELECT request_id, received_at, parse_status,
       CASE WHEN parse_status = 'ok' THEN json_extract_string(CASE WHEN parse_status = 'ok' THEN body END,
                                                              '$.user_id') END AS user_key
FROM p
"""

BESTSELLER_RANKING_SQL = f"""
WITH s AS ({SPLIT_INTERACTIONS_SQL}), train AS (SELECT * FROM s WHERE side = 'train'),
sales AS (SELECT product_id, sum(interaction_strength) AS sold FROM train GROUP BY product_id),
targets AS (SELECT customer_unique_id AS u, product_id AS p FROM s
            WHERE side = 'test' AND interaction_strength > 0 AND product_id IN (SELECT product_id FROM sales)
              AND customer_unique_id IN (SELECT customer_unique_id FROM train)),
lists AS (SELECT u, product_id AS p FROM (SELECT DISTINCT u FROM targets) CROSS JOIN sales
          WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.customer_unique_id = u AND t.product_id = sales.product_id)
          QUALIFY row_number() OVER (PARTITION BY u ORDER BY sold DESC, product_id) <= 10),
hits AS (SELECT u, count(*) AS targets, count(*) FILTER (WHERE (u, p) IN (SELECT (u, p) FROM lists)) AS hits
         FROM targets GROUP BY u)
SELECT 'bestsellers' AS method, count(*) AS persons, avg((hits > 0)::INT) AS hit_rate,
       avg(hits / 10) AS "precision", avg(hits / targets) AS recall
FROM hits
"""
