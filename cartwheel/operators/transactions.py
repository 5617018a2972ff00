"""Joins between order headers, order lines and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.hashing import stand_in_id

#: Weight of one purchased order line in the interaction matrix.
PURCHASE_WEIGHT = 5


def transactions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order line with its order header: an inner join on ``order_id``.

    Orders without lines and lines without an order drop out; a repeated line counts
    each time it occurs.
    """
    return orders.join(items, "order_id")


def purchase_events(orders: DataFrame, items: DataFrame, customers: DataFrame,
                    weight: int = PURCHASE_WEIGHT) -> DataFrame:
    """One weighted purchase signal per order line, keyed by the person who bought it."""
    people = customers.select("customer_id", "customer_unique_id")
    return (transactions(orders.select("order_id", "customer_id"),
                         items.select("order_id", "product_id"))
            .join(people, "customer_id")
            .select("customer_unique_id", "product_id",
                    F.lit(weight).alias("score"), F.lit("purchase").alias("event_type")))


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values (or value combinations) of ``cols``; null is a value of its own."""
    return df.select(*cols).distinct()


def resolve_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The person behind every order, or a stable stand-in id when no customers row has
    the order's ``customer_id``.

    Customers are first reduced to one row per ``customer_id`` (the smallest person id),
    so repeated rows cannot multiply orders and the join stays one-to-one.
    """
    people = (customers.groupBy("customer_id")
                       .agg(F.min("customer_unique_id").alias("_person")))
    return (orders.select("order_id", "customer_id")
                  .join(people, "customer_id", "left")
                  .select("order_id", "customer_id",
                          F.coalesce(F.col("_person"), stand_in_id("order_id"))
                           .alias("customer_unique_id"),
                          F.col("_person").isNotNull().alias("matched")))
