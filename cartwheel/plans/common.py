"""Shared inputs of the jobs: raw tables, their silver forms and the storage root."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import clean_clickstream, clean_items, clean_orders
from cartwheel.operators.transactions import transactions
from cartwheel.session import source_root
from cartwheel.sources.raw import raw_path, read_raw
from cartwheel.sources.tables import Lakehouse

SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"


#: Tables from which models and stored tables are built.
INPUT_TABLES = ("store_orders", "order_items", "customers", "clickstream")


def raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, source_dir, table, fmt)


def input_version(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> str:
    """Digest of the raw tables' files: their paths, sizes and times of change."""
    found = []
    for table in INPUT_TABLES:
        # Lists the files; their content is not read, and one row per table reaches the driver.
        file = F.xxhash64("path", "length", "modified").cast("decimal(38,0)")
        found.append(list_files(spark, source_dir, table, fmt).agg(F.count("*"), F.sum(file)).first())
    return hashlib.md5("\n".join(map(str, found)).encode("utf-8")).hexdigest()


def list_files(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Path, length and modified (time of change) of a raw table's files."""
    files = spark.read.format("binaryFile").load(raw_path(source_dir, table, fmt))
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("length"),
                        F.col("_metadata.file_modification_time").alias("modified"))


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_orders(raw(spark, source_dir, "store_orders"))


def silver_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_items(raw(spark, source_dir, "order_items"))


def silver_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_clickstream(raw(spark, source_dir, "clickstream"))


def customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw(spark, source_dir, "customers")


def tx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders joined to silver order lines."""
    return transactions(silver_orders(spark, source_dir), silver_items(spark, source_dir))


def lakehouse(spark: SparkSession, source_dir: str) -> Lakehouse:
    return Lakehouse(source_root(spark, source_dir))
