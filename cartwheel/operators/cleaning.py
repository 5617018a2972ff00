"""Bronze to silver: typed columns, with no row dropped except invalid clickstream events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_money, parse_wallclock

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

#: Event types that are valid without a product.
PRODUCT_OPTIONAL_EVENTS = ("page_view", "checkout_start")

#: Text the clickstream uses for a missing product.
NAN_PRODUCT = "nan"


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse the five order time columns; other columns pass through unchanged."""
    return orders.withColumns({c: parse_wallclock(c) for c in ORDER_TIME_COLUMNS})


def clean_items(items: DataFrame) -> DataFrame:
    """Parse price and freight into exact money and the ship-by time into a timestamp."""
    return items.withColumns({
        "shipping_limit_date": parse_wallclock("shipping_limit_date"),
        "price": parse_money("price"),
        "freight_value": parse_money("freight_value"),
    })


def valid_product(product: Column | str = "product_id", nan_value: str = NAN_PRODUCT) -> Column:
    product = F.col(product) if isinstance(product, str) else product
    return product.isNotNull() & (product != F.lit(nan_value))


def keep_event(product_optional: Iterable[str] = PRODUCT_OPTIONAL_EVENTS) -> Column:
    """True for events worth keeping: a product-optional type, or a valid product.

    Comparisons are exact, and an event whose test is null (null type, no product) is
    not kept.
    """
    optional = F.col("event_type").isin(list(product_optional))
    return F.coalesce(optional | valid_product(), F.lit(False))


def clean_clickstream(events: DataFrame,
                      product_optional: Iterable[str] = PRODUCT_OPTIONAL_EVENTS) -> DataFrame:
    """Drop events that need a product but lack a valid one; parse the event time."""
    return (events.filter(keep_event(product_optional))
                  .withColumn("timestamp", parse_wallclock("timestamp")))


def dedupe_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep one row per event id.  Replayed deliveries are exact copies, so which copy
    survives does not matter."""
    return events.dropDuplicates([key])
