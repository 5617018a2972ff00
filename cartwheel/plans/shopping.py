"""Cross-selling, cart recovery and order attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import shopping
from cartwheel.plans import common


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return shopping.bought_together(common.silver_orders(spark, source_dir), common.silver_items(spark, source_dir))


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in people's carts that they have not bought since, with a price."""
    return shopping.abandoned_carts(common.silver_clickstream(spark, source_dir),
                                    common.silver_orders(spark, source_dir),
                                    common.silver_items(spark, source_dir), common.customers(spark, source_dir))


def order_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """The browsing session that led to each order, and the order's revenue."""
    return shopping.attribute_orders(common.silver_orders(spark, source_dir),
                                     common.silver_items(spark, source_dir), common.customers(spark, source_dir),
                                     common.silver_clickstream(spark, source_dir))
