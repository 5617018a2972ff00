"""Bronze to silver: typed tables from the raw extracts, stored partitioned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import clean_clickstream, clean_items, clean_orders
from cartwheel.operators.quality import data_quality_report as quality_checks
from cartwheel.plans import common
from cartwheel.sources.tables import Lakehouse, write_tables

#: Silver table -> (raw table, cleaning step, partition column).
SILVER_TABLES = {
    "orders": ("store_orders", clean_orders, "order_status"),
    "order_items": ("order_items", clean_items, None),
    "customers": ("customers", lambda df: df, None),
    "clickstream": ("clickstream", clean_clickstream, "event_type"),
}


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order headers: five times parsed, every row kept."""
    return common.silver_orders(spark, source_dir)


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines: exact money and parsed ship-by time, every row kept."""
    return common.silver_items(spark, source_dir)


def silver_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean clickstream: parsed event time, events lacking a needed product dropped."""
    return common.silver_clickstream(spark, source_dir)


def data_quality_report(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Counts of dirty and dangling rows across the raw tables."""
    tables = [common.raw(spark, source_dir, t, fmt) for t in
              ("store_orders", "order_items", "customers", "products", "clickstream")]
    return quality_checks(*tables)


def write_silver(spark: SparkSession, source_dir: str, lake: Lakehouse,
                 layer: str = common.SILVER, fmt: str = "parquet") -> DataFrame:
    """Validate the raw tables, then clean and store the four silver tables.

    The quality report is stored first (``audit.data_quality``) so every silver build
    has a record of the dirt it started from.  Each table is replaced whole, so a
    rerun, or a rerun after a stop, leaves the same tables as one clean run.
    """
    lake.write_table(data_quality_report(spark, source_dir, fmt), common.AUDIT, "data_quality")
    lake.ensure_layer(spark, layer)
    sources = {t: common.raw(spark, source_dir, raw, fmt) for t, (raw, _, _) in SILVER_TABLES.items()}
    write_tables(lake, [(clean(sources[t]), layer, t, partition_col)
                        for t, (_, clean, partition_col) in SILVER_TABLES.items()])
    rows = [(t, sources[t].count(), lake.read_table(spark, layer, t).count()) for t in SILVER_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def build_silver(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean the four raw tables into stored silver tables; one row of counts each.

    ``fmt="csv"`` reads folders of CSV files with header lines (``store_orders.csv`` and so on).
    """
    return write_silver(spark, source_dir, common.lakehouse(spark, source_dir), fmt=fmt)


def csv_to_silver(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Store the silver tables from CSV extracts; as ``build_silver``, with the number of
    null cells in each stored table."""
    built, lake = build_silver(spark, csv_dir, fmt="csv"), common.lakehouse(spark, csv_dir)
    nulls = []
    for name in SILVER_TABLES:
        stored = lake.read_table(spark, common.SILVER, name)
        cells = sum(F.col(c).isNull().cast("long") for c in stored.columns)
        nulls.append(stored.agg(F.coalesce(F.sum(cells), F.lit(0)).alias("null_values"))
                           .select(F.lit(name).alias("table_name"), "null_values"))
    return built.join(reduce(DataFrame.unionByName, nulls), "table_name")
