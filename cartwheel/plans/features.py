"""Gold features: customer_360 variants, the interaction matrix and its id maps."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import features as feats
from cartwheel.operators.interactions import interaction_matrix as matrix_of
from cartwheel.operators.interactions import valid_interactions as valid_of
from cartwheel.operators.ranking import index_ids
from cartwheel.operators.transactions import resolve_customer
from cartwheel.plans import common
from cartwheel.plans.silver import write_silver
from cartwheel.sources.raw import read_csv
from cartwheel.sources.tables import Lakehouse, write_csv, write_tables

#: Point in time used by :func:`customer_360_as_of` unless told otherwise.
AS_OF = "2018-06-01 00:00:00"


def purchase_anchor(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest parsed purchase time over all orders: the recency reference point."""
    return feats.latest_purchase(common.silver_orders(spark, source_dir))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM features and churn label per order-side customer key."""
    return feats.customer_360(common.silver_orders(spark, source_dir),
                              common.silver_items(spark, source_dir))


def customer_360_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """customer_360 keyed by person, so repeat buyers' customer ids count together."""
    return feats.customer_360(common.silver_orders(spark, source_dir),
                              common.silver_items(spark, source_dir),
                              key="customer_unique_id",
                              customers=common.customers(spark, source_dir))


def customer_360_as_of(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """customer_360 as it stood at ``as_of``, from purchases strictly before it."""
    return feats.customer_360(common.silver_orders(spark, source_dir),
                              common.silver_items(spark, source_dir), as_of=as_of)


def resolve_order_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind every order, or a stable stand-in when it has no customer row."""
    return resolve_customer(common.raw(spark, source_dir, "store_orders"),
                            common.customers(spark, source_dir))


def interaction_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views 1, cart adds 3 and purchased lines 5, summed per person and product."""
    return matrix_of(common.silver_clickstream(spark, source_dir),
                     common.silver_orders(spark, source_dir),
                     common.silver_items(spark, source_dir),
                     common.customers(spark, source_dir))


def valid_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matrix rows a recommender can learn from (known person and product)."""
    return valid_of(interaction_matrix(spark, source_dir))


def id_maps(valid: DataFrame) -> DataFrame:
    """Both id dictionaries as one table of (kind, key, idx); the two numberings are
    independent jobs and run concurrently over one cached copy of the valid rows."""
    valid = valid.cache()
    with ThreadPoolExecutor(max_workers=2) as pool:
        users_job = pool.submit(index_ids, valid, "customer_unique_id")
        items_job = pool.submit(index_ids, valid, "product_id")
        users, items = users_job.result(), items_job.result()
    valid.unpersist()
    users = users.select(F.lit("user").alias("kind"), F.col("customer_unique_id").alias("key"), "idx")
    items = items.select(F.lit("item").alias("kind"), F.col("product_id").alias("key"), "idx")
    return users.unionByName(items)


def interaction_id_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense ids for persons and products, most frequent first, with their keys."""
    return id_maps(valid_interactions(spark, source_dir))


def write_gold_features(spark: SparkSession, lake: Lakehouse,
                        silver: str = common.SILVER, gold: str = common.GOLD) -> DataFrame:
    """Build customer_360 and interaction_matrix from stored silver tables and store
    them in the gold layer, replacing earlier contents."""
    orders, items, people, clicks = (
        lake.read_table(spark, silver, t)
        for t in ("orders", "order_items", "customers", "clickstream"))
    outputs = {
        "customer_360": feats.customer_360(orders, items),
        "interaction_matrix": matrix_of(clicks, orders, items, people),
    }
    lake.ensure_layer(spark, gold)
    write_tables(lake, [(df, gold, table, None) for table, df in outputs.items()])
    rows = [(table, lake.read_table(spark, gold, table).count()) for table in outputs]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def build_gold_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver build followed by the gold feature build, which reads only silver tables."""
    lake = common.lakehouse(spark, source_dir)
    write_silver(spark, source_dir, lake)
    return write_gold_features(spark, lake)


def export_customer_360_csv(spark: SparkSession, source_dir: str,
                            path: str | None = None) -> DataFrame:
    """Export customer_360 as a CSV folder with a header and read it back typed."""
    target = path or f"{common.lakehouse(spark, source_dir).root}/exports/customer_360_csv"
    c360 = customer_360(spark, source_dir)
    write_csv(c360, target)
    return read_csv(spark, target, c360.schema)
