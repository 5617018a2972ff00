"""Streaming ingest into silver: restart-safe appends without loss or repeats.

Progress is kept in the query's checkpoint folder.  Replayed deliveries are exact copies,
landing time included, so a repeat can only have the landing date of the first delivery.
Each micro-batch is therefore compared with the stored events of its own landing dates:
exact for files in any order, however late, and without state that grows.  A batch that
is retried after a failure replaces what its first attempt stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartwheel.operators.cleaning import clean_clickstream, clean_orders
from cartwheel.schemas import CLICKSTREAM, STORE_ORDERS
from cartwheel.sources.tables import store_columns


def read_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """A file stream over a landing folder with a declared schema.

    ``file_glob`` restricts the stream to one table when several land in the same folder.
    The table may be one file or a folder of files.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{folder.rstrip('/')}/{_as_pattern(file_glob)}" if file_glob else folder)


def _as_pattern(name: str) -> str:
    """A pattern for just this name: streams read a single file only through a pattern."""
    return name if any(c in name for c in "*?[{") else f"{name[:-1]}[{name[-1]}]"


def append_to_files(df: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a file sink; with ``available_now`` it processes what has
    landed and stops."""
    writer = (df.writeStream.format(fmt).outputMode("append")
                .option("path", target).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


BATCH = "batch_id"
LANDED_ON = "landed_on"


def store_new_events(batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Append the batch's clean events that ``target`` doesn't hold yet; returns them as stored."""
    clean = _dated(clean_clickstream(batch).dropDuplicates(["event_id"])).withColumn(BATCH, F.lit(batch_id).cast("long"))
    stored = _stored(batch.sparkSession, target)
    days = clean.agg(F.min(LANDED_ON), F.max(LANDED_ON)).first()
    earlier = stored.filter((F.col(BATCH) != batch_id) & F.col(LANDED_ON).between(*map(F.lit, days)))
    write_batch(clean.join(earlier.select(LANDED_ON, "event_id"), [LANDED_ON, "event_id"], "left_anti"), target)
    return _stored(batch.sparkSession, target).filter(F.col(BATCH) == batch_id).drop(BATCH, LANDED_ON)


def _dated(events: DataFrame) -> DataFrame:
    return events.withColumn(LANDED_ON, F.to_date("ingested_at"))


def no_events(spark: SparkSession) -> DataFrame:
    """Clean events, none of them: the columns of a table that nothing has reached yet."""
    return clean_clickstream(spark.createDataFrame([], CLICKSTREAM))


def write_batch(rows: DataFrame, target: str) -> None:
    """Store rows under their ``batch_id``, replacing an earlier attempt of that batch."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(target))


def _stored(spark: SparkSession, target: str) -> DataFrame:
    store_columns(_dated(no_events(spark)), target, [BATCH])
    return spark.read.parquet(target)


def read_events(spark: SparkSession, target: str) -> DataFrame:
    """The silver clickstream that the stream has stored so far."""
    return _stored(spark, target).drop(BATCH, LANDED_ON)


def run_batches(stream: DataFrame, each, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hand every micro-batch and its number to ``each``."""
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingest_clickstream(spark: SparkSession, folder: str, target: str, checkpoint: str,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None,
                       file_glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream the raw clickstream into a silver table, one row per event id."""
    stream = read_stream(spark, folder, CLICKSTREAM, fmt, max_files_per_trigger, file_glob)
    return run_batches(stream, lambda batch, i: store_new_events(batch, i, target), checkpoint, available_now)


def ingest_orders(spark: SparkSession, folder: str, target: str, checkpoint: str,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None,
                  file_glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream raw order headers into silver orders with parsed times; no row dropped."""
    stream = read_stream(spark, folder, STORE_ORDERS, fmt, max_files_per_trigger, file_glob)
    return append_to_files(clean_orders(stream), target, checkpoint, available_now)
