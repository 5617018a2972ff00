"""The weighted person-product interaction matrix."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import valid_product
from cartwheel.operators.transactions import PURCHASE_WEIGHT, purchase_events

#: Clickstream event weights; every other event type (null, 'purchase', other
#: spellings) weighs the default of 0.
EVENT_WEIGHTS = {"product_view": 1, "add_to_cart": 3}

MATRIX_KEYS = ("customer_unique_id", "product_id")


def event_weight(weights: Mapping[str, int] = EVENT_WEIGHTS, default: int = 0):
    expr = None
    for event_type, weight in weights.items():
        cond = F.col("event_type") == F.lit(event_type)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def score_events(events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS,
                 default: int = 0) -> DataFrame:
    """Person, product, type and weight of each clickstream event."""
    return events.select("customer_unique_id", "product_id", "event_type",
                         event_weight(weights, default).alias("score"))


def union_signals(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from one side becomes null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def interaction_strength(signals: DataFrame) -> DataFrame:
    """Sum of weights per (person, product); null is a group of its own.

    The sum is combined map-side before the shuffle, so a person with a huge share of
    events (a crawler) costs one partial row per partition, not one row per event.
    """
    return (signals.groupBy(*MATRIX_KEYS)
                   .agg(F.sum("score").cast("bigint").alias("interaction_strength")))


def interaction_matrix(clickstream: DataFrame, orders: DataFrame, items: DataFrame,
                       customers: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS,
                       purchase_weight: int = PURCHASE_WEIGHT) -> DataFrame:
    """Views, cart adds and purchased lines summed per person and product.

    Zero strengths, null products and 'nan' products are kept; see
    :func:`valid_interactions` for the rows a recommender can learn from.
    """
    events = score_events(clickstream, weights)
    purchases = purchase_events(orders, items, customers, purchase_weight)
    return interaction_strength(union_signals(events, purchases))


def valid_interactions(matrix: DataFrame, min_strength: int | None = None) -> DataFrame:
    """Rows with a known person and a known product that is not the 'nan' sentinel."""
    kept = matrix.filter(F.col("customer_unique_id").isNotNull() & valid_product())
    if min_strength is not None:
        kept = kept.filter(F.col("interaction_strength") >= min_strength)
    return kept
