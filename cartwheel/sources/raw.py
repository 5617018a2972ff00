"""Reading the raw landing tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, table: str,
             fmt: str = "parquet") -> DataFrame:
    """Read one raw table (``<source_dir>/<table>.<fmt>``) with its declared schema.

    ``fmt`` is ``parquet`` for columnar extracts or ``csv`` for text exports with a
    header line; any Hadoop-compatible URI works as ``source_dir``.
    """
    schema = RAW_SCHEMAS[table]
    path = raw_path(source_dir, table, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header line.  With a schema no inference pass is made; without one the
    types are inferred, which costs an extra scan of the files."""
    # Fields left empty are null and quoted empty ones are empty text, which Spark only tells
    # apart if null has a sign of its own; no text holds this one.
    reader = spark.read.options(header="true", escape='"', multiLine="true", nullValue="\0")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
