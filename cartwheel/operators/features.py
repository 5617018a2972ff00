"""Customer features: recency, frequency and spend (RFM) with a churn label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.transactions import transactions

PURCHASE_TIME = "order_purchase_timestamp"

#: Days without a purchase after which a customer counts as churned.
INACTIVE_DAYS = 90

C360_COLUMNS = ("frequency", "total_monetary", "avg_basket_value", "last_purchase_date",
                "total_items_bought", "recency_days", "churn_risk_label")


def timestamp_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (folded to a constant, so comparisons push down)."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def latest_purchase(orders: DataFrame) -> DataFrame:
    """One row: the latest parsed purchase time over all orders (null if none parses)."""
    return orders.agg(F.max(PURCHASE_TIME).alias("latest_purchase"))


def purchase_anchor(orders: DataFrame) -> Column:
    """The latest purchase time as a scalar subquery, evaluated once per query; never
    the clock."""
    return latest_purchase(orders).scalar()


def rfm(tx: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per ``key``: distinct orders, exact spend, mean line price, last purchase and
    count of lines with a product.

    Spend is summed as exact decimal and turned into a double last; the mean is that
    sum over the number of priced lines.
    """
    spend = F.sum("price")
    agg = tx.groupBy(key).agg(
        F.count_distinct("order_id").alias("frequency"),
        spend.alias("_spend"),
        F.count("price").alias("_priced"),
        F.max(PURCHASE_TIME).alias("last_purchase_date"),
        F.count("product_id").alias("total_items_bought"),
    )
    total = F.col("_spend").cast("double")
    return agg.select(
        key, "frequency",
        total.alias("total_monetary"),
        F.try_divide(total, F.col("_priced")).alias("avg_basket_value"),
        "last_purchase_date", "total_items_bought",
    )


def with_recency(features: DataFrame, anchor: Column) -> DataFrame:
    """Calendar days from the last purchase date to the anchor's date."""
    return features.withColumn(
        "recency_days",
        F.datediff(F.to_date(anchor), F.to_date("last_purchase_date")).cast("int"))


def label_churn(features: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """1 when ``recency_days`` exceeds ``inactive_days``; 0 otherwise, including null."""
    return features.withColumn(
        "churn_risk_label",
        F.when(F.col("recency_days") > inactive_days, 1).otherwise(0).cast("int"))


def customer_360(orders: DataFrame, items: DataFrame, key: str = "customer_id",
                 customers: DataFrame | None = None,
                 as_of: str | dt.datetime | None = None,
                 inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """RFM features and churn label per ``key`` over silver orders and lines.

    ``key="customer_unique_id"`` (with ``customers``) groups by person.  With ``as_of``
    only purchases strictly before it count and the anchor is ``as_of`` itself;
    otherwise the anchor is the latest purchase over all orders.
    """
    tx = transactions(orders.select("order_id", "customer_id", PURCHASE_TIME),
                      items.select("order_id", "product_id", "price"))
    if key != "customer_id":
        if customers is None:
            raise ValueError(f"grouping by {key} needs the customers table")
        tx = tx.join(customers.select("customer_id", key), "customer_id")
    if as_of is not None:
        anchor = timestamp_literal(as_of)
        tx = tx.filter(F.col(PURCHASE_TIME) < anchor)
    else:
        anchor = purchase_anchor(orders)
    features = label_churn(with_recency(rfm(tx, key), anchor), inactive_days)
    return features.select(key, *C360_COLUMNS)
