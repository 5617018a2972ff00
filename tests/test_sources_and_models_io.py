"""Readers, writers and model persistence: exact round trips."""

import uuid
from pyspark.sql import functions as F
from cartwheel.models import recommender as rs
from cartwheel.operators.transactions import distinct_keys
from cartwheel.plans import  features, recommend
from cartwheel.schemas import STORE_ORDERS
from cartwheel.sources import Lakehouse, read_csv, sql_preview, write_csv
from tests.compare import spark_rows
from tests.conftest import source


def test_csv_round_trip_of_raw_text(spark, scratch):
    raw = spark.read.schema(STORE_ORDERS).parquet(f"{source('odd')}/store_orders.parquet")
    path = f"{scratch}/csv-{uuid.uuid4().hex[:8]}"
    write_csv(raw, path)
    back = read_csv(spark, path, STORE_ORDERS)
    assert spark_rows(back) == spark_rows(raw)
    inferred = read_csv(spark, path)
    assert inferred.count() == raw.count()


def test_catalog_tables_and_ad_hoc_sql(spark, scratch):
    lake = Lakehouse(f"{scratch}/lake-{uuid.uuid4().hex[:8]}")
    c360 = features.customer_360(spark, source("sf0.001"))
    lake.write_table(c360, "gold_check", "customer_360")
    preview = sql_preview(spark, "SELECT customer_id, total_monetary FROM gold_check.customer_360 "
                                 "ORDER BY total_monetary DESC, customer_id", limit=5).collect()
    want = c360.orderBy(F.desc("total_monetary"), "customer_id").limit(5).collect()
    assert [(r[0], r[1]) for r in preview] == [(r["customer_id"], r["total_monetary"]) for r in want]
    lake.write_table(c360, "gold_check", "customer_360_by_label", "churn_risk_label")
    back = lake.read_table(spark, "gold_check", "customer_360_by_label")
    assert back.columns[-1] == "churn_risk_label" and back.count() == c360.count()


def test_distinct_keys_keeps_null_as_a_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 2), ("b", None)], "k string, v int")
    assert distinct_keys(df, ["k"]).count() == 3
    assert distinct_keys(df, ["k", "v"]).count() == 3


def test_score_pairs_drops_untrained_pairs(spark):
    base = source("sf0.01")
    rec = recommend.recommender(spark, base)
    pairs = rec.interactions.select("customer_unique_id", "product_id")
    unknown = spark.createDataFrame([("nobody", "nothing")], "customer_unique_id string, product_id string")
    scored = rs.score_pairs(rec, pairs.unionByName(unknown))
    assert scored.filter(F.col("customer_unique_id") == "nobody").count() == 0
    assert scored.filter(F.isnan("prediction")).count() == 0
