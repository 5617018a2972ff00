"""Streams restart from kept progress without loss or repeats; merges rerun as no-ops."""

import datetime as dt
import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import clean_clickstream, clean_orders
from cartwheel.operators.interactions import interaction_matrix
from cartwheel.operators.transactions import purchase_events
from cartwheel.plans import common, features, streams
from cartwheel.streaming import aggregates, ingest
from cartwheel.streaming.incremental import ClickstreamMerge, landing_batches
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import source


def _land(raw, parts, replay=None):
    """Split ``raw`` into ``parts`` landing files by position, replayed rows in the last."""
    numbered = raw.withColumn("_i", F.row_number().over(Window.orderBy("ingested_at", "event_id")
                                                           if "event_id" in raw.columns
                                                           else Window.orderBy("order_id")) - 1)
    n = raw.count()
    bounds = [int(n * i / parts) for i in range(parts + 1)]
    files = [numbered.filter((F.col("_i") >= bounds[i]) & (F.col("_i") < bounds[i + 1])).drop("_i")
             for i in range(parts)]
    if replay is not None:
        files[-1] = files[-1].unionByName(replay)
    return files


def _write(df, folder, name):
    """Land one file: written aside, then copied whole into the watched folder."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{name}")
    (path,) = glob.glob(f"{folder}/staging-{name}/part-*.parquet")
    os.makedirs(f"{folder}/landing", exist_ok=True)
    shutil.copy(path, f"{folder}/landing/{name}.parquet")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_clickstream_ingest_restarts_without_loss_or_repeats(spark, scratch, order):
    """Also when the newest file lands first, as in a backfill."""
    raw = common.raw(spark, source("odd"), "clickstream")
    run = f"{scratch}/ingest-{uuid.uuid4().hex[:8]}"
    replay = raw.limit(25)  # replayed deliveries of early events, landing again later
    files = [_land(raw, 3, replay)[i] for i in order]
    target, checkpoint = f"{run}/silver", f"{run}/checkpoint"
    _write(files[0], run, "f0")
    _write(files[1], run, "f1")
    ingest.ingest_clickstream(spark, f"{run}/landing", target, checkpoint, max_files_per_trigger=1).awaitTermination()
    first = ingest.read_events(spark, target).count()
    _write(files[2], run, "f2")
    for _ in range(2):
        ingest.ingest_clickstream(spark, f"{run}/landing", target, checkpoint).awaitTermination()
    got = ingest.read_events(spark, target)
    want = clean_clickstream(raw).dropDuplicates(["event_id"])
    assert 0 < first < got.count()
    assert got.count() == got.select("event_id").distinct().count()
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)))


def test_orders_ingest_restarts(spark, scratch):
    raw = common.raw(spark, source("odd"), "store_orders")
    run = f"{scratch}/orders-{uuid.uuid4().hex[:8]}"
    files = _land(raw, 2)
    target, checkpoint = f"{run}/silver", f"{run}/checkpoint"
    _write(files[0], run, "f0")
    ingest.ingest_orders(spark, f"{run}/landing", target, checkpoint).awaitTermination()
    _write(files[1], run, "f1")
    ingest.ingest_orders(spark, f"{run}/landing", target, checkpoint).awaitTermination()
    got = spark.read.parquet(target)
    assert_same_rows(spark_rows(got), spark_rows(clean_orders(raw).select(*got.columns)))


def test_streaming_aggregates_restart(spark, scratch):
    raw = common.raw(spark, source("odd"), "clickstream")
    run = f"{scratch}/aggs-{uuid.uuid4().hex[:8]}"
    files = _land(raw, 2, raw.limit(40))
    _write(files[0], run, "f0")
    strength, hourly = f"{run}/strength", f"{run}/hourly"
    for i in range(2):
        aggregates.stream_interaction_strength(spark, f"{run}/landing", strength,
                                               f"{run}/ck-strength").awaitTermination()
        aggregates.stream_hourly_event_counts(spark, f"{run}/landing", hourly,
                                              f"{run}/ck-hourly").awaitTermination()
        if i == 0:
            # Compacting mid-stream changes what is read from, not what is read.
            aggregates.compact_sums(spark, strength, ["customer_unique_id", "product_id"])
            aggregates.compact_sums(spark, hourly, ["hour_start", "event_type",
                                                        "customer_unique_id"])
        _write(files[1], run, "f1")
    aggregates.stream_interaction_strength(spark, f"{run}/landing", strength,
                                           f"{run}/ck-strength").awaitTermination()
    aggregates.stream_hourly_event_counts(spark, f"{run}/landing", hourly,
                                          f"{run}/ck-hourly").awaitTermination()
    events = clean_clickstream(raw).dropDuplicates(["event_id"])
    weight = (F.when(F.col("event_type") == "product_view", 1)
               .when(F.col("event_type") == "add_to_cart", 3).otherwise(0))
    want = events.groupBy("customer_unique_id", "product_id").agg(
        F.sum(weight).cast("bigint").alias("interaction_strength"), F.count("*").alias("events"))
    assert_same_rows(spark_rows(aggregates.read_interaction_strength(spark, strength)),
                     spark_rows(want))
    want_h = (events.filter(F.col("timestamp").isNotNull())
              .groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour_start"),
                       "event_type")
              .agg(F.count("*").alias("events"), F.count_distinct("customer_unique_id").alias("persons")))
    assert_same_rows(spark_rows(aggregates.read_hourly_event_counts(spark, hourly)),
                     spark_rows(want_h))


def test_session_windows_close_under_the_watermark(spark, scratch):
    raw = common.raw(spark, source("odd"), "clickstream")
    run = f"{scratch}/sessions-{uuid.uuid4().hex[:8]}"
    files = _land(raw, 1)
    _write(files[0], run, "f0")
    aggregates.stream_session_windows(spark, f"{run}/landing", f"{run}/out",
                                      f"{run}/ck").awaitTermination()
    out = spark.read.parquet(f"{run}/out")
    assert out.count() > 0
    assert out.filter(F.col("session_end") <= F.col("session_start")).count() == 0
    total = out.agg(F.sum("events")).first()[0]
    assert total <= clean_clickstream(raw).dropDuplicates(["event_id"]).count()


def test_incremental_merge_is_idempotent(spark, scratch):
    base = source("odd")
    raw = common.raw(spark, base, "clickstream")
    merge = ClickstreamMerge(f"{scratch}/merge-{uuid.uuid4().hex[:8]}")
    orders, items = common.silver_orders(spark, base), common.silver_items(spark, base)
    people = common.customers(spark, base)
    merge.set_matrix_base(purchase_events(orders, items, people))
    assert merge.apply_all(raw, "quarter", with_matrix=True) > 0
    events_before = spark_rows(merge.events(spark))
    matrix_before = spark_rows(merge.matrix(spark))
    assert merge.apply_all(raw, "quarter", with_matrix=True) == 0
    # Forcing a batch through again (ignoring the log) still changes nothing.
    merge.apply(raw, landing_batches(raw, "quarter")[1:2], with_matrix=True)
    assert spark_rows(merge.events(spark)) == events_before
    assert spark_rows(merge.matrix(spark)) == matrix_before
    want = interaction_matrix(clean_clickstream(raw).dropDuplicates(["event_id"]), orders, items, people)
    assert_same_rows(matrix_before, spark_rows(want))


def test_session_windows_match_a_batch_sessionization(spark, scratch):
    raw = common.raw(spark, source("odd"), "clickstream")
    run = f"{scratch}/sessions-batch-{uuid.uuid4().hex[:8]}"
    _write(_land(raw, 1)[0], run, "f0")
    aggregates.stream_session_windows(spark, f"{run}/landing", f"{run}/out",
                                      f"{run}/ck").awaitTermination()
    got = spark.read.parquet(f"{run}/out")
    events = (clean_clickstream(raw).dropDuplicates(["event_id"])
              .filter(F.col("timestamp").isNotNull())
              .withColumn("event_time", F.col("timestamp").cast("timestamp")))
    # One landing file is one micro-batch: every event counts, and the closing batch
    # emits the sessions that end before the watermark (latest event time - 2 hours).
    watermark = events.agg(F.max("event_time")).first()[0] - dt.timedelta(hours=2)

    def is_type(t):
        return F.coalesce(F.col("event_type") == t, F.lit(False))

    batch = (events.groupBy("customer_unique_id", F.session_window("event_time", "30 minutes").alias("w"))
             .agg(F.count("*").alias("events"),
                  F.sum(is_type("product_view").cast("long")).alias("product_views"),
                  F.sum(is_type("add_to_cart").cast("long")).alias("cart_adds"),
                  F.max(is_type("checkout_start")).alias("reached_checkout"))
             .filter(F.col("w.end") <= F.lit(watermark))
             .select("customer_unique_id", F.col("w.start").cast("timestamp_ntz").alias("session_start"),
                     F.col("w.end").cast("timestamp_ntz").alias("session_end"), "events",
                     "product_views", "cart_adds", "reached_checkout"))
    assert_same_rows(spark_rows(got), spark_rows(batch))


def test_daily_runs_continue_a_backfill(spark, scratch):
    raw = common.raw(spark, source("odd"), "clickstream")
    day = F.to_date("ingested_at")
    days = sorted(r[0] for r in raw.select(day.alias("d")).distinct().collect())
    middle, tail = days[len(days) // 2], days[-4]
    merge = ClickstreamMerge(f"{scratch}/daily-{uuid.uuid4().hex[:8]}")
    first = merge.apply_all(raw.filter(day < F.lit(middle)))
    second = merge.apply_all(raw.filter(day < F.lit(tail)))
    last = merge.apply_all(raw)  # the remaining days
    assert first + second + last == len(days) and last == 4
    assert merge.apply_all(raw) == 0
    want = (clean_clickstream(raw).dropDuplicates(["event_id"])
            .withColumn("batch_date", F.to_date("ingested_at")))
    got = merge.events(spark)
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)))


def test_rest_of_a_partly_landed_day_is_merged(spark, scratch):
    raw = common.raw(spark, source("odd"), "clickstream")
    day = raw.groupBy(F.to_date("ingested_at").alias("d")).count().orderBy(F.col("count").desc()).first()["d"]
    upto = raw.filter(F.to_date("ingested_at") <= F.lit(day))
    noon = F.lit(f"{day} 12:00:00").cast("timestamp_ntz")
    merge = ClickstreamMerge(f"{scratch}/half-{uuid.uuid4().hex[:8]}")
    merge.apply_all(upto.filter(F.col("ingested_at") < noon))
    assert merge.apply_all(upto) == 1
    want = clean_clickstream(upto).select("event_id").distinct()
    assert spark_rows(merge.events(spark).select("event_id")) == spark_rows(want)


def test_stream_reads_tables_stored_as_folders(spark, scratch):
    raw = common.raw(spark, source("odd"), "store_orders")
    run = f"{scratch}/folder-{uuid.uuid4().hex[:8]}"
    raw.repartition(3).write.parquet(f"{run}/in/store_orders.parquet")
    ingest.ingest_orders(spark, f"{run}/in", f"{run}/out", f"{run}/ck", file_glob="store_orders.parquet").awaitTermination()
    assert spark.read.parquet(f"{run}/out").count() == raw.count()


def test_empty_clickstream_gives_empty_tables(spark, scratch):
    base = f"{scratch}/empty-{uuid.uuid4().hex[:8]}"
    for name in ("clickstream", "store_orders", "order_items", "customers"):
        common.raw(spark, source("odd"), name).limit(0 if name == "clickstream" else 50).write.parquet(f"{base}/{name}.parquet")
    for job in (streams.clickstream_stream_ingest, streams.streaming_interaction_strength, streams.streaming_hourly_event_counts,
                streams.incremental_clickstream_merge):
        assert job(spark, base).count() == 0, job
    silver = common.silver_clickstream(spark, base)
    assert streams.clickstream_stream_ingest(spark, base).dtypes == silver.dtypes
    assert streams.incremental_clickstream_merge(spark, base).dtypes == [*silver.dtypes, ("batch_date", "date")]
    assert streams.interaction_matrix_incremental(spark, base).count() == features.interaction_matrix(spark, base).count()


def test_streamed_silver_table_by_name(spark):
    found = streams.clickstream_stream_ingest(spark, source("odd"))
    assert spark_rows(spark.read.table("silver.clickstream_stream")) == spark_rows(found) != []


def test_matrix_takes_in_new_files_only(spark, scratch):
    base = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    tables = ("clickstream", "store_orders", "order_items", "customers")

    def land(part, *names):
        for i, name in enumerate(tables):
            raw = common.raw(spark, source("odd"), name)
            rows = raw.filter(F.pmod(F.xxhash64(raw.columns[0]), F.lit(4)) == (part + i) % 4)  # parts of an order land apart
            if name == "clickstream":  # few landing days
                rows = rows.filter("date_trunc('MONTH', ingested_at) = '2018-06-01'")
            if name in names:
                rows.write.mode("append").parquet(f"{base}/{name}.parquet")

    def check():
        events = common.silver_clickstream(spark, base).dropDuplicates(["event_id"])
        want = interaction_matrix(events, *(common.raw(spark, base, t) for t in tables[1:]))
        assert_same_rows(spark_rows(streams.interaction_matrix_incremental(spark, base)), spark_rows(want))

    merge = ClickstreamMerge(f"{common.lakehouse(spark, base).root}/incremental/matrix_merge")
    for part in range(2):
        land(part, *tables)
    check()
    land(2, "order_items", "clickstream")
    check()
    land(2, "store_orders", "customers")
    check()
    assert merge.purchases._runs(spark)[0] == 1 and len(merge.purchases._runs(spark)[1]) == 3
    raw, files = ({t: f(spark, base, t) for t in tables} for f in (common.raw, common.list_files))
    # Nothing new: no row of the raw tables is needed.
    broken = {t: raw[t].filter(F.raise_error(F.lit("read again")).isNull()) for t in tables}
    assert merge.apply_files(broken["clickstream"], files["clickstream"], True) == 0
    assert merge.purchases.refresh(broken, files) is False
    common.raw(spark, source("odd"), "store_orders").write.mode("overwrite").parquet(f"{base}/store_orders.parquet")
    check()
    assert merge.purchases._runs(spark)[0] == 2
