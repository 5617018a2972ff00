"""What was known about each buyer on given days, and whether the buyer came back soon after.

The same columns, taken on an earlier day whose outcome is known, are what a model of repeat
purchases learns from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.features import PURCHASE_TIME, timestamp_literal

BUYER = "customer_unique_id"
AS_OF = "as_of"
BOUGHT_AGAIN = "bought_again"
#: Days since a visit for buyers who never visited.
NEVER = 10_000
#: Days that count as recent browsing.
RECENT_DAYS = 30

ORDER_FEATURES = ("orders", "order_days", "days_since_last_order", "days_since_first_order",
                  "lines", "spend", "freight")
CLICK_FEATURES = ("visits", "product_views", "cart_adds", "checkouts", "recent_product_views",
                  "recent_cart_adds", "recent_checkouts", "days_since_visit")


def buyer_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a purchase time and the person behind them, whatever their status.
    Repeated rows of either table count once."""
    people = customers.select("customer_id", BUYER).filter(F.col(BUYER).isNotNull()).distinct()
    bought = orders.select("order_id", "customer_id", PURCHASE_TIME).filter(F.col(PURCHASE_TIME).isNotNull()).distinct()
    return bought.join(people, "customer_id").select("order_id", BUYER, PURCHASE_TIME)


def _each_day(days: Sequence[dt.date], counts_on) -> Column:
    """One row for each of ``days`` on which a row counts."""
    return F.explode(F.filter(F.array(*map(timestamp_literal, days)), counts_on)).alias(AS_OF)


def _days_since(time: Column) -> Column:
    return F.datediff(AS_OF, time)


def order_history(purchases: DataFrame, items: DataFrame, days: Sequence[dt.date], horizon: int) -> DataFrame:
    """``ORDER_FEATURES`` of everybody with a purchase before each of ``days``, and whether
    another one followed within ``horizon`` days."""
    lines = (items.select("order_id", "order_item_id", "product_id", "price", "freight_value").distinct()
                  .groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("price").alias("spend"),
                                           F.sum("freight_value").alias("freight")))
    time = F.col(PURCHASE_TIME)
    rows = purchases.join(lines, "order_id", "left").select(
        "*", _each_day(days, lambda day: time < day + F.expr(f"INTERVAL {horizon} DAYS")))
    before = time < F.col(AS_OF)
    known = lambda column: F.when(before, F.col(column))
    total = lambda column: F.coalesce(F.sum(known(column)).cast("double"), F.lit(0.0)).alias(column)
    return rows.groupBy(BUYER, AS_OF).agg(
        F.count_distinct(known("order_id")).alias("orders"),
        F.count_distinct(F.to_date(known(PURCHASE_TIME))).alias("order_days"),
        F.max(known(PURCHASE_TIME)).alias("_last"), F.min(known(PURCHASE_TIME)).alias("_first"),
        total("lines"), total("spend"), total("freight"),
        F.max((~before).cast("int")).alias(BOUGHT_AGAIN),
    ).filter("orders > 0").select(
        BUYER, AS_OF, "orders", "order_days", _days_since(F.col("_last")).alias("days_since_last_order"),
        _days_since(F.col("_first")).alias("days_since_first_order"), "lines", "spend", "freight", BOUGHT_AGAIN)


def click_history(clicks: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """``CLICK_FEATURES`` per person from events that had happened, and landed, before each of ``days``."""
    time, landed = F.col("timestamp"), F.col("ingested_at")
    rows = (clicks.filter(F.col(BUYER).isNotNull())
                  .select("event_id", BUYER, "session_id", "event_type", "timestamp", "ingested_at").distinct()
                  .select("*", _each_day(days, lambda day: (time < day) & (landed < day))))
    kinds = {"product_views": "product_view", "cart_adds": "add_to_cart", "checkouts": "checkout_start"}
    is_kind = {name: F.col("event_type") == kind for name, kind in kinds.items()}
    recent = _days_since(time) <= RECENT_DAYS
    return rows.groupBy(BUYER, AS_OF).agg(
        F.count_distinct("session_id").alias("visits"),
        *[F.count_if(found).alias(name) for name, found in is_kind.items()],
        *[F.count_if(found & recent).alias(f"recent_{name}") for name, found in is_kind.items()],
        F.min(_days_since(time)).alias("days_since_visit"))


def buyer_history(orders: DataFrame, items: DataFrame, customers: DataFrame, clicks: DataFrame,
                  days: Sequence[dt.date], horizon: int) -> DataFrame:
    """One row per day of ``days`` and person with a purchase before it: what silver tables told
    about the person until then, and ``bought_again`` for the ``horizon`` days from then on.

    Every table is read once for all days.  Order status and the later milestones of an order are
    left out, since they may date from after the day.
    """
    history = order_history(buyer_purchases(orders, customers), items, days, horizon)
    missing = {c: NEVER if c == "days_since_visit" else 0 for c in CLICK_FEATURES}
    return history.join(click_history(clicks, days), [BUYER, AS_OF], "left").fillna(missing)
