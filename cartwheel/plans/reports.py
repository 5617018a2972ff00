"""Retention and executive reports, sessions, late events and order samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import reports, scorecards
from cartwheel.operators.cleaning import clean_orders
from cartwheel.operators.sampling import sample_exact
from cartwheel.operators.sessions import late_events, session_summary as summarize_sessions
from cartwheel.plans import common
from cartwheel.plans.features import customer_360, customer_360_by_person


def lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons, mean and largest total spend per person."""
    return reports.lifetime_value(customer_360_by_person(spark, source_dir))


def whales(spark: SparkSession, source_dir: str, quantile: float = 0.9) -> DataFrame:
    """High spenders (exact 90th percentile and up) inactive for over 90 days."""
    return reports.whales(customer_360(spark, source_dir), quantile)


def whale_scatter(spark: SparkSession, source_dir: str, quantile: float = 0.9) -> DataFrame:
    """Spend and recency of every customer with the whale threshold and flag."""
    return reports.whale_scatter(customer_360(spark, source_dir), quantile)


def whales_approx(spark: SparkSession, source_dir: str, quantile: float = 0.9) -> DataFrame:
    """Whales with the spend threshold taken from a quantile sketch."""
    return reports.whales_approx(customer_360(spark, source_dir), quantile)


def spend_deciles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles of customer spend."""
    return reports.spend_deciles_approx(customer_360(spark, source_dir))


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons and spend per recency segment and buyer type."""
    return reports.risk_distribution(customer_360_by_person(spark, source_dir))


def call_list(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The top ``k`` whales by spend, ranked."""
    return reports.call_list(whales(spark, source_dir), k)


def one_time_buyer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buyers with exactly one order, per customer key and per person."""
    return reports.one_time_buyer_share(customer_360(spark, source_dir),
                                        customer_360_by_person(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per browsing session with its funnel depth."""
    return summarize_sessions(common.silver_clickstream(spark, source_dir))


def late_event_quarantine(spark: SparkSession, source_dir: str,
                          max_delay_hours: float = 24) -> DataFrame:
    """Events landing over ``max_delay_hours`` late or with an unreadable time, stored
    in their own table for separate handling."""
    lake = common.lakehouse(spark, source_dir)
    quarantined = late_events(common.raw(spark, source_dir, "clickstream"), max_delay_hours)
    lake.write_table(quarantined, common.SILVER, "clickstream_quarantine")
    return lake.read_table(spark, common.SILVER, "clickstream_quarantine")


def sample_orders_exact(spark: SparkSession, source_dir: str, n: int = 1000,
                        seed: int = 42) -> DataFrame:
    """Exactly min(n, all) orders, chosen by seeded hash, with parsed purchase times."""
    orders = clean_orders(common.raw(spark, source_dir, "store_orders"))
    return sample_exact(orders, ["order_id"], n, seed).select(
        "order_id", "customer_id", "order_purchase_timestamp")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """What share of each month's new buyers comes back in later months, and what they spend."""
    return scorecards.cohort_retention(common.silver_orders(spark, source_dir), common.silver_items(spark, source_dir),
                                       common.customers(spark, source_dir))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cancellations and lateness of every seller."""
    return scorecards.seller_scorecard(common.silver_orders(spark, source_dir), common.silver_items(spark, source_dir))
