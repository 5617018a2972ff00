"""Answering recommendation requests as they arrive, each exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.models.recommender import Recommender, serve_requests
from cartwheel.schemas import SCORE_REQUESTS
from cartwheel.streaming.ingest import BATCH, read_stream, run_batches

REPLIES = ("request_id long, status string, recommendations array<struct<product_id:string,score:float>>, "
           "message string, model_version int")


def read_replies(spark: SparkSession, target: str) -> DataFrame:
    """All replies given so far, with the number of their batch."""
    return spark.read.schema(f"{REPLIES}, {BATCH} long").parquet(target)


def answer_batch(batch: DataFrame, batch_id: int, target: str, version: int, rec: Recommender, k: int = 5) -> None:
    """Append replies to the batch's requests.  When a batch is retried after a failure,
    replies that its first attempt stored stay, whatever model gave them."""
    given = read_replies(batch.sparkSession, target).filter(F.col(BATCH) == batch_id)
    waiting = batch.join(given.select("request_id"), "request_id", "left_anti")
    replies = serve_requests(rec, waiting, k).select(
        "request_id", "status", "recommendations", "message",
        F.lit(version).alias("model_version"), F.lit(batch_id).cast("long").alias(BATCH))
    replies.write.mode("append").partitionBy(BATCH).parquet(target)


def answer_stream(spark: SparkSession, folder: str, target: str, checkpoint: str,
                  latest: Callable[[], tuple[int, Recommender]], k: int = 5, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Answer the requests that land in ``folder``.  Every batch asks ``latest`` for the
    newest model version, so a new one is taken up without a restart."""
    # Makes the folder, so that the first batch finds an empty table.
    spark.createDataFrame([], f"{REPLIES}, {BATCH} long").write.mode("append").partitionBy(BATCH).parquet(target)
    stream = read_stream(spark, folder, SCORE_REQUESTS, max_files_per_trigger=max_files_per_trigger, file_glob=file_glob)
    return run_batches(stream, lambda batch, i: answer_batch(batch, i, target, *latest(), k), checkpoint, available_now)
