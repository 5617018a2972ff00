"""Browsing sessions and late-landing events of the clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_wallclock
from cartwheel.operators.cleaning import dedupe_events, valid_product


def _is(event_type: str):
    return F.coalesce(F.col("event_type") == F.lit(event_type), F.lit(False))


def session_summary(clean_events: DataFrame) -> DataFrame:
    """One row per session: who, first and last event, size and funnel depth.

    Expects cleaned events (parsed times); repeated event ids count once.  Long crawler
    sessions are combined map-side before the shuffle on ``session_id``.
    """
    events = dedupe_events(clean_events)
    product = F.when(valid_product(), F.col("product_id"))
    return events.groupBy("session_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.sum(_is("product_view").cast("long")).alias("product_views"),
        F.sum(_is("add_to_cart").cast("long")).alias("cart_adds"),
        F.max(_is("checkout_start")).alias("reached_checkout"),
        F.count_distinct(product).alias("distinct_products"),
    )


def late_events(raw_events: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Events to set aside: unreadable event time ('bad_time') or landing more than
    ``max_delay_hours`` after it ('late'), one row per event id."""
    events = dedupe_events(raw_events).withColumn("_ts", parse_wallclock("timestamp"))
    delay = F.expr(f"INTERVAL {int(round(max_delay_hours * 3600))} SECONDS")
    reason = (F.when(F.col("_ts").isNull(), F.lit("bad_time"))
               .when(F.col("ingested_at") > F.col("_ts") + delay, F.lit("late")))
    lateness = F.when(reason == "late",
                      F.timestamp_diff("SECOND", F.col("_ts"), F.col("ingested_at")))
    return (events.select("event_id", reason.alias("reason"),
                          lateness.cast("bigint").alias("lateness_seconds"))
                  .filter(F.col("reason").isNotNull()))
