"""Stored jobs rerun to the same tables and resume after a stop; plans stay JVM-side,
pushed down and pruned."""

import threading
import uuid

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.features import customer_360
from cartwheel.operators.timeseries import weekly_sales
from cartwheel.operators.transactions import transactions
from cartwheel.plans import common, features, recommend, refresh, reports, sales, silver
from cartwheel.plans.features import write_gold_features
from cartwheel.plans.silver import write_silver
from cartwheel.sources.tables import Lakehouse
from tests.compare import spark_rows
from tests.conftest import source

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lake(scratch) -> Lakehouse:
    return Lakehouse(f"{scratch}/lake-{uuid.uuid4().hex[:8]}")


def test_silver_and_gold_builds_rerun_to_the_same_tables(spark, scratch):
    base, lake = source("odd"), _lake(scratch)
    first = spark_rows(write_silver(spark, base, lake))
    snapshot = {t: spark_rows(lake.read_table(spark, "silver", t))
                for t in ("orders", "order_items", "customers", "clickstream")}
    assert spark_rows(write_silver(spark, base, lake)) == first
    for t, rows in snapshot.items():
        assert spark_rows(lake.read_table(spark, "silver", t)) == rows
    gold = spark_rows(write_gold_features(spark, lake))
    assert spark_rows(write_gold_features(spark, lake)) == gold
    stored = lake.read_table(spark, "gold", "customer_360")
    assert spark_rows(stored) == spark_rows(features.customer_360(spark, base).select(*stored.columns))
    assert all("/order_status=" in f for f in lake.read_table(spark, "silver", "orders").inputFiles())
    for name in ("silver_orders", "silver_order_items", "silver_clickstream"):
        want = getattr(silver, name)(spark, base)
        found = spark.read.table(f"silver.{name.removeprefix('silver_')}")
        assert sorted(found.dtypes) == sorted(want.dtypes)
        assert spark_rows(found.select(*want.columns)) == spark_rows(want)


def test_a_rewrite_leaves_earlier_readers_alone(spark, scratch):
    lake = _lake(scratch)
    lake.write_table(spark.range(5).withColumn("k", F.lit("a")), "gold_check", "rewritten", "k")
    before = lake.read_table(spark, "gold_check", "rewritten")
    lake.write_table(before.filter("id > 2"), "gold_check", "rewritten", "k")  # reads what it replaces
    assert before.count() == 5 and spark.read.table("gold_check.rewritten").count() == 2
    lake.write_table(before.filter("false"), "gold_check", "rewritten", "k")
    assert before.count() == 5
    assert spark_rows(lake.read_table(spark, "gold_check", "rewritten")) == []
    assert lake.read_table(spark, "gold_check", "rewritten").columns == ["id", "k"]


def test_refresh_resumes_after_a_stop(spark, scratch):
    base, lake = source("sf0.01"), _lake(scratch)
    fingerprint = common.input_version(spark, base)
    for step in refresh.STEPS[:2]:  # the run stopped after the gold features
        refresh._run_step(spark, base, lake, step)
        refresh._mark_done(spark, lake, fingerprint, step)
    out = {r["table_name"]: r for r in refresh.run_chain(spark, base, lake).collect()}
    assert len(out) == 9
    assert refresh.completed_steps(spark, lake, fingerprint) == set(refresh.STEPS)
    assert out["customer_360"]["rows_written"] == features.customer_360(spark, base).count()
    assert out["clickstream"]["rows_written"] == silver.silver_clickstream(spark, base).count()
    assert out["product_recommendations"]["rows_written"] > 0
    again = {r["table_name"]: r["rows_written"] for r in refresh.run_chain(spark, base, lake).collect()}
    assert again == {k: v["rows_written"] for k, v in out.items()}
    log = spark.read.parquet(f"{lake.root}/refresh_log").count()
    assert log == len(refresh.STEPS)


def test_filters_and_columns_reach_the_scan(spark, scratch):
    base, lake = source("sf0.01"), _lake(scratch)
    write_silver(spark, base, lake)
    orders = lake.read_table(spark, "silver", "orders")
    items = lake.read_table(spark, "silver", "order_items")
    plan = _plan(weekly_sales(transactions(orders, items)))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), LessThan(order_purchase_timestamp" in plan
    c360 = _plan(customer_360(orders, items))
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_purchase_timestamp" in c360
    assert "order_approved_at" not in c360


def test_jobs_stay_in_the_jvm_and_avoid_cartesian_products(spark):
    base = source("sf0.001")
    plans = [features.customer_360(spark, base), features.interaction_matrix(spark, base),
             sales.weekly_revenue_spine(spark, base), sales.forecast_ahead_features(spark, base),
             reports.session_summary(spark, base), recommend.parse_score_requests(spark, base),
             silver.data_quality_report(spark, base), sales.revenue_trend_weekly_approx(spark, base)]
    for df in plans:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_anchor_is_a_scalar_subquery(spark):
    plan = _plan(features.customer_360(spark, source("sf0.001")))
    assert "Subquery" in plan


def test_results_survive_repartitioning(spark):
    base = source("odd")
    orders, items = common.silver_orders(spark, base), common.silver_items(spark, base)
    a = spark_rows(customer_360(orders, items))
    b = spark_rows(customer_360(orders.repartition(17), items.repartition(3)))
    assert a == b
