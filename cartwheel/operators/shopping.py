"""What shoppers put together, left behind and looked at before they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import dedupe_events
from cartwheel.operators.features import PURCHASE_TIME
from cartwheel.operators.transactions import transactions

HOUR = 3600


def wallclock_seconds(ts: str) -> Column:
    """Seconds from 1970 to a wall-clock time, without the session's time zone."""
    return (F.unix_date(F.to_date(ts)).cast("long") * 24 * HOUR
            + F.hour(ts) * HOUR + F.minute(ts) * 60 + F.second(ts).cast("long"))


def bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift: how many times more orders
    hold both than if products were bought independently.

    A product counts once per order.  The pairs of one order are as many as its distinct
    products allow; they are counted before they are shuffled.
    """
    held = transactions(orders.select("order_id"), items.select("order_id", "product_id")).distinct()
    baskets = held.groupBy("product_id").agg(F.count("*").alias("baskets"))
    a = held.withColumnRenamed("product_id", "product_a")
    b = held.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
              .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together")))
    everything = held.agg(F.count_distinct("order_id")).scalar()
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (pairs.join(baskets.toDF("product_a", "baskets_a"), "product_a")
                 .join(baskets.toDF("product_b", "baskets_b"), "product_b")
                 .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                         (F.col("baskets_together").cast("double") * everything / expected).alias("lift")))


def abandoned_carts(clickstream: DataFrame, orders: DataFrame, items: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """Products that people added to their cart after they last bought them, if ever.

    ``unit_price`` is what the product last sold for, to anyone; the highest price if
    several sales share that time.
    """
    keys = ["customer_unique_id", "product_id"]
    sales = transactions(orders.select("order_id", "customer_id", F.col(PURCHASE_TIME).alias("sold_at")),
                         items.select("order_id", "product_id", "price")).filter("sold_at IS NOT NULL")
    bought = (sales.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
                   .groupBy(*keys).agg(F.max("sold_at").alias("bought_at")))
    prices = (sales.filter("price IS NOT NULL").groupBy("product_id")
                   .agg(F.max(F.struct("sold_at", "price")).alias("sale"))
                   .select("product_id", F.col("sale.price").alias("unit_price")))
    adds = dedupe_events(clickstream.filter("event_type = 'add_to_cart' AND timestamp IS NOT NULL")
                                    .select("event_id", *keys, "timestamp"))
    left = (adds.join(bought, keys, "left").filter("bought_at IS NULL OR timestamp > bought_at")
                .groupBy(*keys).agg(F.count("*").alias("cart_adds"), F.max("timestamp").alias("last_added_at")))
    return left.join(prices, "product_id", "left").select(*keys, "cart_adds", "last_added_at", "unit_price")


def attribute_orders(orders: DataFrame, items: DataFrame, customers: DataFrame,
                     clickstream: DataFrame) -> DataFrame:
    """Credit each order to the session of its person's last event in the hour before it.

    An as-of join by equal keys: events are keyed by person and hour, and an order asks
    for its own hour and the one before.  Orders without such an event keep nulls.
    """
    people = customers.select("customer_id", "customer_unique_id").distinct()
    placed = wallclock_seconds(PURCHASE_TIME)
    asked = (orders.filter(F.col(PURCHASE_TIME).isNotNull())
                   .select("order_id", "customer_id", placed.alias("placed")).join(people, "customer_id")
                   .select("order_id", "customer_unique_id", "placed",
                           F.explode(F.array(F.floor(F.col("placed") / HOUR), F.floor(F.col("placed") / HOUR) - 1))
                            .alias("hour")))
    events = (clickstream.filter("timestamp IS NOT NULL")
                         .select("customer_unique_id", "event_id", "session_id", "device",
                                 wallclock_seconds("timestamp").alias("seen"))
                         .withColumn("hour", F.floor(F.col("seen") / HOUR)))
    before = F.col("placed") - F.col("seen")
    credited = (asked.join(events, ["customer_unique_id", "hour"]).withColumn("seconds_before", before)
                     .filter(F.col("seconds_before").between(0, HOUR)).groupBy("order_id")
                     .agg(F.min(F.struct("seconds_before", "event_id", "session_id", "device")).alias("event")))
    revenue = items.groupBy("order_id").agg(F.sum("price").cast("double").alias("revenue"))
    return (orders.select("order_id").join(credited, "order_id", "left").join(revenue, "order_id", "left")
                  .select("order_id", "event.session_id", "event.device", "event.seconds_before", "revenue"))
