"""Reference SQL (DuckDB dialect) for the silver tables, over the raw tables by name.

Used by the tests as an independent statement of what the silver jobs return.
"""

WALLCLOCK_REGEX = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
MONEY_REGEX = r"\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*"


def wallclock_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{WALLCLOCK_REGEX}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def money_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{MONEY_REGEX}') "
            f"THEN TRY_CAST(regexp_extract({col}, '{MONEY_REGEX}', 1) AS DECIMAL(18,2)) END")


SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {wallclock_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
       {wallclock_sql('order_approved_at')} AS order_approved_at,
       {wallclock_sql('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {wallclock_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
       {wallclock_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM store_orders
"""

SILVER_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {wallclock_sql('shipping_limit_date')} AS shipping_limit_date,
       {money_sql('price')} AS price,
       {money_sql('freight_value')} AS freight_value
FROM order_items
"""

KEEP_EVENT_SQL = ("coalesce(event_type IN ('page_view', 'checkout_start') "
                  "OR (product_id IS NOT NULL AND product_id <> 'nan'), false)")

SILVER_CLICKSTREAM_SQL = f"""
SELECT event_id, session_id, customer_unique_id, event_type, product_id,
       {wallclock_sql('"timestamp"')} AS "timestamp",
       device, location_state, ingested_at
FROM clickstream
WHERE {KEEP_EVENT_SQL}
"""

BUILD_SILVER_SQL = f"""
SELECT 'orders' AS table_name, (SELECT count(*) FROM store_orders)::BIGINT AS rows_read,
       (SELECT count(*) FROM store_orders)::BIGINT AS rows_written
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM order_items)
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM customers)
UNION ALL
SELECT 'clickstream', (SELECT count(*) FROM clickstream),
       (SELECT count(*) FROM ({SILVER_CLICKSTREAM_SQL}))
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH ck AS (SELECT event_id, customer_unique_id, event_type, product_id, "timestamp" FROM clickstream)
SELECT 'orders_bad_purchase_time' AS "check", 'store_orders' AS table_name,
       count(*) FILTER (WHERE ({wallclock_sql('order_purchase_timestamp')}) IS NULL)::BIGINT AS rows
FROM store_orders
UNION ALL
SELECT 'orders_without_lines', 'store_orders',
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_items)) FROM store_orders
UNION ALL
SELECT 'orders_without_customer', 'store_orders',
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) FROM store_orders
UNION ALL
SELECT 'lines_without_order', 'order_items',
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM store_orders)) FROM order_items
UNION ALL
SELECT 'lines_repeated', 'order_items',
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL
SELECT 'lines_bad_price', 'order_items',
       count(*) FILTER (WHERE ({money_sql('price')}) IS NULL) FROM order_items
UNION ALL
SELECT 'customers_repeated', 'customers',
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers))
UNION ALL
SELECT 'clickstream_dropped', 'clickstream', count(*) FILTER (WHERE NOT {KEEP_EVENT_SQL}) FROM ck
UNION ALL
SELECT 'clickstream_repeated_event', 'clickstream', count(*) - count(DISTINCT event_id) FROM ck
UNION ALL
SELECT 'clickstream_unknown_person', 'clickstream',
       count(*) FILTER (WHERE customer_unique_id NOT IN (SELECT customer_unique_id FROM customers))
FROM ck
UNION ALL
SELECT 'clickstream_bad_time', 'clickstream',
       count(*) FILTER (WHERE ({wallclock_sql('"timestamp"')}) IS NULL) FROM ck
UNION ALL
SELECT 'clickstream_unknown_product', 'clickstream',
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id <> 'nan'
                        AND product_id NOT IN (SELECT product_id FROM products))
FROM ck
"""
