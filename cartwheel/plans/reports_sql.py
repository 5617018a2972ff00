"""Reference SQL (DuckDB dialect) for the reports, over the raw tables by name."""

from cartwheel.plans.features_sql import CUSTOMER_360_BY_PERSON_SQL, CUSTOMER_360_SQL
from cartwheel.plans.silver_sql import SILVER_CLICKSTREAM_SQL, SILVER_ORDER_ITEMS_SQL, SILVER_ORDERS_SQL, wallclock_sql

LIFETIME_VALUE_SQL = f"""
SELECT count(*)::BIGINT AS persons, avg(total_monetary) AS lifetime_value,
       max(total_monetary) AS max_value
FROM ({CUSTOMER_360_BY_PERSON_SQL})
"""

WHALES_SQL = f"""
WITH c AS ({CUSTOMER_360_SQL}),
v AS (SELECT total_monetary AS x, row_number() OVER (ORDER BY total_monetary) - 1 AS r
      FROM c WHERE total_monetary IS NOT NULL),
p AS (SELECT 0.9::DOUBLE * (count(*) - 1) AS pos FROM v HAVING count(*) > 0),
b AS (SELECT pos, (SELECT x FROM v WHERE r = floor(pos)) AS lo,
             (SELECT x FROM v WHERE r = ceil(pos)) AS hi FROM p),
th AS (SELECT lo + (pos - floor(pos)) * (hi - lo) AS t FROM b)
SELECT customer_id, total_monetary, recency_days, (SELECT t FROM th) AS spend_threshold
FROM c WHERE total_monetary >= (SELECT t FROM th) AND recency_days > 90
"""

WHALE_SCATTER_SQL = f"""
WITH c AS ({CUSTOMER_360_SQL}),
v AS (SELECT total_monetary AS x, row_number() OVER (ORDER BY total_monetary) - 1 AS r
      FROM c WHERE total_monetary IS NOT NULL),
p AS (SELECT 0.9::DOUBLE * (count(*) - 1) AS pos FROM v HAVING count(*) > 0),
b AS (SELECT pos, (SELECT x FROM v WHERE r = floor(pos)) AS lo,
             (SELECT x FROM v WHERE r = ceil(pos)) AS hi FROM p),
th AS (SELECT lo + (pos - floor(pos)) * (hi - lo) AS t FROM b)
SELECT customer_id, total_monetary, recency_days, (SELECT t FROM th) AS spend_threshold,
       coalesce(total_monetary >= (SELECT t FROM th) AND recency_days > 90, false) AS is_whale
FROM c
"""

RISK_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN recency_days IS NULL THEN 'unknown' WHEN recency_days <= 30 THEN 'active'
            WHEN recency_days <= 90 THEN 'cooling' ELSE 'at_risk' END AS recency_segment,
       CASE WHEN frequency = 1 THEN 'one_time' ELSE 'repeat' END AS buyer_type,
       count(*)::BIGINT AS persons, sum(total_monetary) AS total_spend
FROM ({CUSTOMER_360_BY_PERSON_SQL})
GROUP BY 1, 2
"""

CALL_LIST_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_monetary DESC, customer_id))::INTEGER AS rank,
       customer_id, total_monetary, recency_days
FROM ({WHALES_SQL})
QUALIFY rank <= 100
"""

ONE_TIME_BUYER_SHARE_SQL = f"""
SELECT (SELECT avg((frequency = 1)::INTEGER)::DOUBLE FROM ({CUSTOMER_360_SQL})) AS share_by_customer_id,
       (SELECT avg((frequency = 1)::INTEGER)::DOUBLE FROM ({CUSTOMER_360_BY_PERSON_SQL})) AS share_by_person
"""

DEDUPED_CLICKSTREAM_SQL = f"SELECT DISTINCT ON (event_id) * FROM ({SILVER_CLICKSTREAM_SQL})"

SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(customer_unique_id) AS customer_unique_id,
       min("timestamp") AS first_event, max("timestamp") AS last_event,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'product_view')::BIGINT AS product_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS cart_adds,
       coalesce(bool_or(event_type = 'checkout_start'), false) AS reached_checkout,
       count(DISTINCT CASE WHEN product_id IS NOT NULL AND product_id <> 'nan'
                           THEN product_id END)::BIGINT AS distinct_products
FROM ({DEDUPED_CLICKSTREAM_SQL})
GROUP BY session_id
"""

LATE_EVENT_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (event_id) event_id, {wallclock_sql('"timestamp"')} AS ts, ingested_at
           FROM clickstream),
r AS (SELECT event_id, ts, ingested_at,
             CASE WHEN ts IS NULL THEN 'bad_time'
                  WHEN ingested_at > ts + INTERVAL 24 HOUR THEN 'late' END AS reason FROM d)
SELECT event_id, reason,
       CASE WHEN reason = 'late' THEN (epoch_us(ingested_at) - epoch_us(ts)) // 1000000 END::BIGINT
           AS lateness_seconds
FROM r WHERE reason IS NOT NULL
"""

SAMPLE_ORDERS_EXACT_SQL = f"""
SELECT order_id, customer_id, {wallclock_sql('order_purchase_timestamp')} AS order_purchase_timestamp
FROM store_orders
ORDER BY ('0x' || substr(md5('42:' || order_id), 1, 8))::BIGINT, order_id
LIMIT 1000
"""

COHORT_RETENTION_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), i AS ({SILVER_ORDER_ITEMS_SQL}),
people AS (SELECT DISTINCT customer_id, customer_unique_id AS person FROM customers),
bought AS (SELECT order_id, person, date_trunc('month', order_purchase_timestamp)::DATE AS month
           FROM o JOIN people USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
cohorts AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
months AS (SELECT DISTINCT cohort_month, unnest(generate_series(cohort_month,
               (SELECT max(order_purchase_timestamp) FROM o), INTERVAL 1 MONTH))::DATE AS month FROM cohorts),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
active AS (SELECT cohort_month, month, count(DISTINCT person) AS n FROM bought JOIN cohorts USING (person) GROUP BY ALL),
sales AS (SELECT cohort_month, month, sum(price) AS revenue
          FROM bought JOIN cohorts USING (person) JOIN i USING (order_id) GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_size, coalesce(n, 0) AS active_persons,
       coalesce(n, 0) / cohort_size AS retention, coalesce(revenue, 0)::DOUBLE AS revenue
FROM months JOIN sizes USING (cohort_month) LEFT JOIN active USING (cohort_month, month) LEFT JOIN sales USING (cohort_month, month)
"""

SELLER_SCORECARD_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), i AS ({SILVER_ORDER_ITEMS_SQL}),
held AS (SELECT DISTINCT seller_id, order_id FROM i),
late AS (SELECT DISTINCT seller_id, order_id FROM i JOIN o USING (order_id) WHERE order_delivered_carrier_date > shipping_limit_date),
sales AS (SELECT seller_id, sum(price)::DOUBLE AS revenue FROM i SEMI JOIN o USING (order_id) GROUP BY seller_id)
SELECT seller_id, count(*) AS orders, any_value(revenue) AS revenue, count(*) FILTER (order_status = 'canceled') AS canceled,
       count(late.order_id) AS late_handovers, count(order_delivered_customer_date) AS delivered,
       count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) AS late_deliveries,
       avg(date_diff('second', order_purchase_timestamp, order_delivered_customer_date)) / 86400 AS delivery_days
FROM held JOIN o USING (order_id) LEFT JOIN late USING (seller_id, order_id) LEFT JOIN sales USING (seller_id)
GROUP BY seller_id
"""
