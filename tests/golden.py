"""A small hand-made marketplace that hits each boundary and null case.

Made-up rows for the tests: two customer ids of one person, a cancelled order, an
order without lines, an orphan line, a label boundary at exactly 90 days, a customer
without a customers row, 'nan' and null products, a null event type and a clickstream
'purchase' event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.cleaning import clean_clickstream, clean_items, clean_orders
from cartwheel.schemas import CLICKSTREAM, CUSTOMERS, ORDER_ITEMS, STORE_ORDERS

CUSTOMER_ROWS = [("c1", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", "u3"), ("c5", "u4"), ("c6", "u5")]

ORDER_ROWS = [
    ("o1", "c1", "delivered", "2017-01-01 10:00:00"),
    ("o2", "c2", "delivered", "2017-12-28 09:00:00"),
    ("o3", "c3", "canceled", "2018-05-31 23:59:59"),
    ("o4", "c4", "delivered", "2018-06-01 00:00:00"),
    ("o5", "c5", "shipped", "2018-08-20 00:00:00"),
    ("o6", "c6", "unavailable", "2018-08-30 08:00:00"),
    ("o7", "c7", "delivered", "2018-06-04 12:00:00"),
]

ITEM_ROWS = [
    ("o1", 1, "p1", "60.00", "5.00"), ("o1", 2, "p1", "60.00", "5.00"),
    ("o2", 1, "p2", "100.00", "8.00"), ("o3", 1, "p2", "150.50", "8.00"),
    ("o4", 1, "p3", "20.25", "2.00"), ("o5", 1, "p1", "30.00", "5.00"),
    ("o7", 1, "p3", "10.00", "2.00"), ("o9", 1, "p1", "999.00", "5.00"),
]

EVENT_ROWS = [
    ("e01", "u1", "product_view", "p1"), ("e02", "u1", "add_to_cart", "p1"),
    ("e03", "u1", "page_view", None), ("e04", "u2", "page_view", "p3"),
    ("e05", "u2", "product_view", None), ("e06", "u2", "add_to_cart", "nan"),
    ("e07", "u3", "checkout_start", "nan"), ("e08", "u9", "product_view", "p2"),
    ("e09", "u3", None, "p3"), ("e10", "u3", None, None), ("e11", "u4", "purchase", "p2"),
]


def raw_tables(spark: SparkSession) -> dict[str, DataFrame]:
    customers = spark.createDataFrame([(a, b, None, None, None) for a, b in CUSTOMER_ROWS], CUSTOMERS)
    orders = spark.createDataFrame([r + (None, None, None, None) for r in ORDER_ROWS], STORE_ORDERS)
    items = spark.createDataFrame([(o, n, p, "s1", None, pr, fr) for o, n, p, pr, fr in ITEM_ROWS],
                                  ORDER_ITEMS)
    events = spark.createDataFrame(
        [(e, "s-" + u, u, t, p, "2018-01-01 00:00:00", None, None, None)
         for e, u, t, p in EVENT_ROWS], CLICKSTREAM)
    return {"store_orders": orders, "order_items": items, "customers": customers,
            "clickstream": events}


def silver_tables(spark: SparkSession) -> dict[str, DataFrame]:
    raw = raw_tables(spark)
    return {"orders": clean_orders(raw["store_orders"]), "items": clean_items(raw["order_items"]),
            "customers": raw["customers"], "clickstream": clean_clickstream(raw["clickstream"])}
