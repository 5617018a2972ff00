"""Streaming and incremental jobs over the raw clickstream and order headers.

Each job keeps its checkpoint and output under the source's storage root, in a folder
named after the job, so running it again resumes from kept progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import common
from cartwheel.streaming import aggregates, ingest
from cartwheel.streaming.incremental import ClickstreamMerge


def _locations(spark: SparkSession, source_dir: str, job: str) -> tuple[str, str]:
    root = f"{common.lakehouse(spark, source_dir).root}/streams/{job}"
    return f"{root}/table", f"{root}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _in_silver(spark: SparkSession, source_dir: str, name: str, target: str) -> DataFrame:
    """Name what a stream appends to in the silver layer and return it."""
    common.lakehouse(spark, source_dir).show(spark, common.SILVER, name, target, hidden=(ingest.BATCH, ingest.LANDED_ON))
    return spark.read.table(f"{common.SILVER}.{name}")


def clickstream_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the clickstream into silver, one row per delivered event id."""
    target, checkpoint = _locations(spark, source_dir, "clickstream_ingest")
    _run(ingest.ingest_clickstream(spark, source_dir, target, checkpoint,
                                   file_glob="clickstream.parquet"))
    return _in_silver(spark, source_dir, "clickstream_stream", target)


def orders_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order headers into silver orders with parsed times."""
    target, checkpoint = _locations(spark, source_dir, "orders_ingest")
    _run(ingest.ingest_orders(spark, source_dir, target, checkpoint,
                            file_glob="store_orders.parquet"))
    return _in_silver(spark, source_dir, "orders_stream", target)


def streaming_interaction_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running person-product event strength from the clickstream stream."""
    target, checkpoint = _locations(spark, source_dir, "interaction_strength")
    _run(aggregates.stream_interaction_strength(
        spark, source_dir, target, checkpoint,
        file_glob="clickstream.parquet"))
    return aggregates.read_interaction_strength(spark, target)


def streaming_hourly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly distinct events and visitors per event type from the stream."""
    target, checkpoint = _locations(spark, source_dir, "hourly_event_counts")
    _run(aggregates.stream_hourly_event_counts(
        spark, source_dir, target, checkpoint,
        file_glob="clickstream.parquet"))
    return aggregates.read_hourly_event_counts(spark, target)


def streaming_session_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits by 30-minute inactivity gaps, closed under a two-hour watermark."""
    target, checkpoint = _locations(spark, source_dir, "session_windows")
    _run(aggregates.stream_session_windows(
        spark, source_dir, target, checkpoint,
        file_glob="clickstream.parquet"))
    return spark.read.parquet(target)


def _merge_all(spark: SparkSession, source_dir: str, job: str, with_matrix: bool) -> ClickstreamMerge:
    merge = ClickstreamMerge(f"{common.lakehouse(spark, source_dir).root}/incremental/{job}")
    tables = {t: common.raw(spark, source_dir, t) for t in ("clickstream", "store_orders", "order_items", "customers")}
    files = {t: common.list_files(spark, source_dir, t) for t in tables}
    if with_matrix:
        merge.purchases.refresh(tables, files)
    merge.apply_files(tables["clickstream"], files["clickstream"], with_matrix)
    return merge


def incremental_clickstream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the clickstream's daily landing batches, merged into silver by event id.

    Every day is logged as its own batch; days not yet applied are caught up in one
    merge, and a later run applies only the days that landed since.
    """
    return _merge_all(spark, source_dir, "clickstream_merge", with_matrix=False).events(spark)


def interaction_matrix_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold matrix kept current by merging landed clicks and purchases into it."""
    return _merge_all(spark, source_dir, "matrix_merge", with_matrix=True).matrix(spark)
