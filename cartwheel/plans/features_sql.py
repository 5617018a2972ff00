"""Reference SQL (DuckDB dialect) for the gold features, over the raw tables by name."""

from cartwheel.plans.silver_sql import (SILVER_CLICKSTREAM_SQL, SILVER_ORDER_ITEMS_SQL,
                                        SILVER_ORDERS_SQL)

TRANSACTIONS_CTE = f"""
o AS ({SILVER_ORDERS_SQL}),
i AS ({SILVER_ORDER_ITEMS_SQL}),
t AS (SELECT o.order_id, o.customer_id, o.order_purchase_timestamp AS ts, i.product_id, i.price
      FROM o JOIN i ON o.order_id = i.order_id)
"""


def customer_features_sql(key: str = "customer_id", as_of: str | None = None) -> str:
    """customer_360 by ``key``; ``as_of`` keeps purchases before it and anchors on it."""
    people = ("JOIN customers c ON c.customer_id = t.customer_id"
              if key == "customer_unique_id" else "")
    where = f"WHERE t.ts < TIMESTAMP '{as_of}'" if as_of else ""
    anchor = (f"SELECT TIMESTAMP '{as_of}' AS anchor" if as_of
              else "SELECT max(order_purchase_timestamp) AS anchor FROM o")
    return f"""
WITH {TRANSACTIONS_CTE},
a AS ({anchor}),
g AS (SELECT {key}, count(DISTINCT t.order_id) AS frequency, sum(t.price) AS spend,
             count(t.price) AS priced, max(t.ts) AS last_purchase_date,
             count(t.product_id) AS items
      FROM t {people} {where} GROUP BY {key}),
r AS (SELECT g.*, date_diff('day', last_purchase_date::DATE, (SELECT anchor FROM a)::DATE)
                  AS recency FROM g)
SELECT {key}, frequency::BIGINT AS frequency, spend::DOUBLE AS total_monetary,
       spend::DOUBLE / nullif(priced, 0) AS avg_basket_value, last_purchase_date,
       items::BIGINT AS total_items_bought, recency::INTEGER AS recency_days,
       (CASE WHEN recency > 90 THEN 1 ELSE 0 END)::INTEGER AS churn_risk_label
FROM r
"""


CUSTOMER_360_SQL = customer_features_sql()
CUSTOMER_360_BY_PERSON_SQL = customer_features_sql("customer_unique_id")
CUSTOMER_360_AS_OF_SQL = customer_features_sql(as_of="2018-06-01 00:00:00")

PURCHASE_ANCHOR_SQL = f"""
SELECT max(order_purchase_timestamp) AS latest_purchase FROM ({SILVER_ORDERS_SQL})
"""

RESOLVE_ORDER_PERSON_SQL = """
WITH p AS (SELECT customer_id, min(customer_unique_id) AS person FROM customers GROUP BY customer_id)
SELECT o.order_id, o.customer_id, coalesce(p.person, md5(o.order_id)) AS customer_unique_id,
       p.person IS NOT NULL AS matched
FROM store_orders o LEFT JOIN p ON p.customer_id = o.customer_id
"""

def interaction_matrix_sql(events_sql: str = SILVER_CLICKSTREAM_SQL) -> str:
    """Weighted matrix from the clickstream rows of ``events_sql`` plus purchases."""
    return f"""
WITH c AS ({events_sql}),
o AS ({SILVER_ORDERS_SQL}),
i AS ({SILVER_ORDER_ITEMS_SQL}),
ev AS (SELECT customer_unique_id, product_id,
              CASE WHEN event_type = 'product_view' THEN 1
                   WHEN event_type = 'add_to_cart' THEN 3 ELSE 0 END AS score FROM c),
pu AS (SELECT cu.customer_unique_id, i.product_id, 5 AS score
       FROM o JOIN i ON o.order_id = i.order_id JOIN customers cu ON cu.customer_id = o.customer_id)
SELECT customer_unique_id, product_id, sum(score)::BIGINT AS interaction_strength
FROM (SELECT * FROM ev UNION ALL SELECT * FROM pu)
GROUP BY customer_unique_id, product_id
"""


INTERACTION_MATRIX_SQL = interaction_matrix_sql()

VALID_INTERACTIONS_SQL = f"""
SELECT * FROM ({INTERACTION_MATRIX_SQL})
WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL AND product_id <> 'nan'
"""

INTERACTION_ID_MAPS_SQL = f"""
WITH v AS ({VALID_INTERACTIONS_SQL}),
u AS (SELECT customer_unique_id AS key, count(*) AS n FROM v GROUP BY 1),
p AS (SELECT product_id AS key, count(*) AS n FROM v GROUP BY 1)
SELECT 'user' AS kind, key, (row_number() OVER (ORDER BY n DESC, key) - 1)::INTEGER AS idx FROM u
UNION ALL
SELECT 'item' AS kind, key, (row_number() OVER (ORDER BY n DESC, key) - 1)::INTEGER AS idx FROM p
"""

BUILD_GOLD_FEATURES_SQL = f"""
SELECT 'customer_360' AS table_name, (SELECT count(*) FROM ({CUSTOMER_360_SQL}))::BIGINT AS rows_written
UNION ALL
SELECT 'interaction_matrix', (SELECT count(*) FROM ({INTERACTION_MATRIX_SQL}))::BIGINT
"""
