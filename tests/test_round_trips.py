"""Text survives storage exactly, and builds from different inputs keep apart."""

import uuid

import pytest

from cartwheel.functions.parsing import parse_wallclock
from cartwheel.functions.requests import parse_request
from cartwheel.plans import common, recommend, silver
from cartwheel.sources.raw import read_csv
from cartwheel.sources.tables import Lakehouse, write_csv
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import source

# Made-up values that careless writers change.
TEXTS = [" a", "b ", "", None, 'say "hi", ok', "two\nlines", "back\\slash"]


def test_csv_and_partitioned_tables_keep_text(spark, scratch):
    folder = f"{scratch}/texts-{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, t string")
    write_csv(df, f"{folder}/csv")
    assert_same_rows(spark_rows(read_csv(spark, f"{folder}/csv", df.schema)), spark_rows(df))
    lake = Lakehouse(folder)
    lake.write_table(df, "round_trip", "texts", partition_by="t")
    assert_same_rows(spark_rows(lake.read_table(spark, "round_trip", "texts")), spark_rows(df))


def test_sources_keep_their_own_tables(spark, scratch):
    lakes = [Lakehouse(f"{scratch}/lake-{i}-{uuid.uuid4().hex[:8]}") for i in range(2)]
    for i, lake in enumerate(lakes):
        lake.write_table(spark.range(i + 1), "round_trip", "numbers")
    assert [lake.read_table(spark, "round_trip", "numbers").count() for lake in lakes] == [1, 2]


def test_silver_from_csv_equals_silver_from_parquet(spark, scratch):
    folder = f"{scratch}/csv-{uuid.uuid4().hex[:8]}"
    for name in ("store_orders", "order_items", "customers", "products", "clickstream"):
        raw = common.raw(spark, source("odd"), name)
        write_csv(raw.select([raw[c].cast("string") for c in raw.columns]), f"{folder}/{name}.csv")
    counts = spark_rows(silver.build_silver(spark, folder, fmt="csv"))
    stored = common.lakehouse(spark, folder).read_table(spark, common.SILVER, "clickstream")
    want = silver.silver_clickstream(spark, source("odd"))
    assert_same_rows(spark_rows(stored.select(*want.columns)), spark_rows(want))
    assert counts == spark_rows(silver.build_silver(spark, source("odd")))


def test_requests_must_be_one_object(spark):
    # Made-up request bodies.
    bodies = {'{"user_id":"a"}': "ok", ' {"user_id":"a","x":{"y":[1]}}\n': "ok", '{"user_id":"a"} junk}': "malformed",
              '{"user_id":"a"} {"b":1}': "malformed", '{"user_id":"a"},{"b":1}': "malformed",
              '{"user_id":"a"}] junk': "malformed", "[]": "malformed", "": "malformed", '{"user_id":1}': "bad_user_id"}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r[0]: r[1] for r in df.select("body", parse_request("body")["parse_status"]).collect()}
    assert got == bodies


def test_time_with_line_break_is_rejected(spark):
    df = spark.createDataFrame([("2018-01-01 00:00:00",), ("2018-01-01 00:00:00\n",)], "t string")
    assert df.filter(parse_wallclock("t").isNull()).count() == 1


def test_serving_survives_a_refit(spark):
    replies = recommend.serve_recommendations(spark, source("odd"))
    before = replies.count()
    recommend.fit_and_save(spark, source("odd"), recommend.valid_interactions(spark, source("odd")))
    assert recommend.serve_recommendations(spark, source("odd")).count() == before
