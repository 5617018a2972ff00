"""Declared schemas of the raw landing tables.

Reading with a declared schema avoids an inference pass over the data and pins the
types the cleaning operators expect: times and money arrive as text.
"""

from pyspark.sql import types as T

STORE_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.StringType()),
    T.StructField("order_approved_at", T.StringType()),
    T.StructField("order_delivered_carrier_date", T.StringType()),
    T.StructField("order_delivered_customer_date", T.StringType()),
    T.StructField("order_estimated_delivery_date", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("freight_value", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_weight_g", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
])

CLICKSTREAM = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("location_state", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RAW_SCHEMAS = {
    "store_orders": STORE_ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "clickstream": CLICKSTREAM,
    "score_requests": SCORE_REQUESTS,
}
