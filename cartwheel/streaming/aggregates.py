"""Running aggregates over the clickstream read as a stream.

Each micro-batch first stores the events that are new (``ingest.store_new_events``), then the
sums of those alone, in that batch's own partition, so a batch retried after a failure
rewrites exactly its own rows.  No state is kept between batches; readers add up the sums.
:func:`compact_sums` stores the totals up to the newest batch as a snapshot, after which
reads combine the snapshot with newer batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cartwheel.operators.cleaning import clean_clickstream
from cartwheel.operators.interactions import event_weight
from cartwheel.operators.timeseries import hour_start
from cartwheel.schemas import CLICKSTREAM
from cartwheel.sources.tables import store_columns
from cartwheel.streaming.ingest import BATCH, no_events, read_stream, run_batches, store_new_events, write_batch


def _sum_each_batch(stream: DataFrame, sums, target: str, checkpoint: str,
                    available_now: bool) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        new = store_new_events(batch, batch_id, f"{target.rstrip('/')}_events")
        write_batch(sums(new).withColumn(BATCH, F.lit(batch_id).cast("long")), target)

    store_columns(sums(no_events(stream.sparkSession)), target, [BATCH])
    return run_batches(stream, each, checkpoint, available_now)


def _snapshots(target: str) -> str:
    return f"{target.rstrip('/')}_snapshots"


def current_sums(spark: SparkSession, target: str) -> DataFrame:
    """Stored sums still relevant: the newest snapshot (if any) plus later batches."""
    sums = spark.read.parquet(target).withColumn(BATCH, F.col(BATCH).cast("long"))
    try:
        snaps = spark.read.parquet(_snapshots(target))
    except AnalysisException:
        return sums
    upto = snaps.agg(F.max("upto")).first()[0]
    snapshot = snaps.filter(F.col("upto") == upto).drop("upto").withColumn(BATCH, F.col(BATCH).cast("long"))
    return snapshot.unionByName(sums.filter(F.col(BATCH) > upto))


def compact_sums(spark: SparkSession, target: str, keys: list[str]) -> int:
    """Store the totals of every group as a snapshot up to the newest batch and return
    that batch id.  Each snapshot goes to a folder of its own."""
    current = current_sums(spark, target)
    upto = current.agg(F.max(BATCH)).first()[0]
    totals = add_up(current, keys).withColumn(BATCH, F.lit(upto).cast("long"))
    totals.write.mode("overwrite").parquet(f"{_snapshots(target)}/upto={upto}")
    return upto


def add_up(sums: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in sums.columns if c not in keys and c != BATCH]
    return sums.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in values))


def interaction_sums(events: DataFrame) -> DataFrame:
    """Per person and product: summed event weights and number of events."""
    scored = events.withColumn("score", event_weight())
    return scored.groupBy("customer_unique_id", "product_id").agg(
        F.sum("score").cast("bigint").alias("interaction_strength"),
        F.count(F.lit(1)).alias("events"))


def stream_interaction_strength(spark: SparkSession, folder: str, target: str,
                                checkpoint: str, file_glob: str | None = None,
                                available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, folder, CLICKSTREAM, file_glob=file_glob)
    return _sum_each_batch(stream, interaction_sums, target, checkpoint, available_now)


def read_interaction_strength(spark: SparkSession, target: str) -> DataFrame:
    """Current running strength per (person, product) from the stored sums."""
    return add_up(current_sums(spark, target), ["customer_unique_id", "product_id"])


def hourly_visitor_groups(events: DataFrame) -> DataFrame:
    """Events per (event hour, type, person): the sums from which hourly event and
    distinct-visitor counts follow exactly."""
    timed = events.filter(F.col("timestamp").isNotNull())
    return timed.groupBy(hour_start("timestamp").alias("hour_start"),
                         "event_type", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("events"))


def roll_up_hours(groups: DataFrame) -> DataFrame:
    return groups.groupBy("hour_start", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("persons"))


def stream_hourly_event_counts(spark: SparkSession, folder: str, target: str,
                               checkpoint: str, file_glob: str | None = None,
                               available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, folder, CLICKSTREAM, file_glob=file_glob)
    return _sum_each_batch(stream, hourly_visitor_groups, target, checkpoint, available_now)


def read_hourly_event_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current hourly events and distinct visitors per event type."""
    groups = add_up(current_sums(spark, target),
                    ["hour_start", "event_type", "customer_unique_id"])
    return roll_up_hours(groups)


def _is_type(event_type: str):
    return F.coalesce(F.col("event_type") == F.lit(event_type), F.lit(False))


def session_windows(events: DataFrame, gap: str = "30 minutes",
                    watermark: str = "2 hours") -> DataFrame:
    """Visits as inactivity-gap session windows per person in event time.

    A visit is emitted once the watermark (latest event time minus ``watermark``) passes
    its end; events arriving later than that are left out, as watermarks intend.
    Watermarks need a zoned timestamp, so event time is read in the session time zone
    for windowing and the window bounds are returned as wall-clock times again.
    """
    clean = (clean_clickstream_stream_within(events, watermark)
             .filter(F.col("event_time").isNotNull()))
    return clean.groupBy("customer_unique_id", F.session_window("event_time", gap).alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(_is_type("product_view").cast("long")).alias("product_views"),
        F.sum(_is_type("add_to_cart").cast("long")).alias("cart_adds"),
        F.max(_is_type("checkout_start")).alias("reached_checkout"),
    ).select("customer_unique_id",
             F.col("w.start").cast("timestamp_ntz").alias("session_start"),
             F.col("w.end").cast("timestamp_ntz").alias("session_end"),
             "events", "product_views", "cart_adds",
             "reached_checkout")


def clean_clickstream_stream_within(events: DataFrame, watermark: str) -> DataFrame:
    """Silver cleaning with repeats dropped while they are within the watermark."""
    clean = (clean_clickstream(events)
             .withColumn("event_time", F.col("timestamp").cast("timestamp"))
             .withWatermark("event_time", watermark))
    return clean.dropDuplicatesWithinWatermark(["event_id"])


def stream_session_windows(spark: SparkSession, folder: str, target: str, checkpoint: str,
                           gap: str = "30 minutes", watermark: str = "2 hours",
                           file_glob: str | None = None,
                           available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, folder, CLICKSTREAM, file_glob=file_glob)
    writer = (session_windows(stream, gap, watermark).writeStream.format("parquet")
              .outputMode("append").option("path", target)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
