"""Reference SQL (DuckDB dialect) for cross-selling, cart recovery and order attribution."""

from cartwheel.plans.silver_sql import SILVER_CLICKSTREAM_SQL, SILVER_ORDER_ITEMS_SQL, SILVER_ORDERS_SQL

BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items SEMI JOIN store_orders USING (order_id)),
n AS (SELECT product_id, count(*) AS baskets FROM held GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together
      FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, baskets_together, na.baskets AS baskets_a, nb.baskets AS baskets_b,
       baskets_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held)
       / (na.baskets::DOUBLE * nb.baskets) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""

ABANDONED_CARTS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), i AS ({SILVER_ORDER_ITEMS_SQL}),
sales AS (SELECT customer_id, product_id, price, order_purchase_timestamp AS t
          FROM o JOIN i USING (order_id) WHERE order_purchase_timestamp IS NOT NULL),
adds AS (SELECT DISTINCT event_id, customer_unique_id AS u, product_id AS p, "timestamp" AS t
         FROM ({SILVER_CLICKSTREAM_SQL}) WHERE event_type = 'add_to_cart' AND "timestamp" IS NOT NULL)
SELECT u AS customer_unique_id, p AS product_id, count(*) AS cart_adds, max(t) AS last_added_at,
       (SELECT s.price FROM sales s WHERE s.product_id = p AND s.price IS NOT NULL
        ORDER BY s.t DESC, s.price DESC LIMIT 1) AS unit_price
FROM adds
WHERE NOT EXISTS (SELECT 1 FROM sales s JOIN customers c USING (customer_id)
                  WHERE c.customer_unique_id = u AND s.product_id = p AND s.t >= adds.t)
GROUP BY u, p
"""

ORDER_ATTRIBUTION_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), i AS ({SILVER_ORDER_ITEMS_SQL}), e AS ({SILVER_CLICKSTREAM_SQL}),
people AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
found AS (
  SELECT o.order_id, e.session_id, e.device,
         date_diff('second', e."timestamp", o.order_purchase_timestamp) AS seconds_before
  FROM o JOIN people USING (customer_id) JOIN e USING (customer_unique_id)
  WHERE e."timestamp" BETWEEN o.order_purchase_timestamp - INTERVAL 60 MINUTE AND o.order_purchase_timestamp
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY e."timestamp" DESC, e.event_id) = 1)
SELECT order_id, session_id, device, seconds_before, revenue
FROM store_orders LEFT JOIN found USING (order_id)
LEFT JOIN (SELECT order_id, sum(price)::DOUBLE AS revenue FROM i GROUP BY order_id) USING (order_id)
"""
