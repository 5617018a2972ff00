"""Merging order changes: any order of arrival, repeats, parts left alone, readers and stops."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from cartwheel.sources.versions import published_inputs
from cartwheel.streaming import order_changes
from cartwheel.streaming.order_changes import OrderTable

COLUMNS = "order_id string, order_status string, note string, changed_in date"
JAN, FEB, MAR = (dt.date(2020, m, 1) for m in (1, 2, 3))
UNDATED = [("u", "canceled", None, None)]
DELIVERIES = {
    "undated": UNDATED * 2,
    "jan": [("a", "created", "1", JAN), ("b", "created", "1", JAN), ("c", "delivered", "1", JAN), (None, "", "1", JAN)],
    "feb": [("a", "shipped", "2", FEB), ("d", None, "2", FEB), ("d", None, "2", FEB)],
    "mar": [("a", "delivered", "3", MAR), ("b", "odd / status=1", "3", MAR)],
}
FINAL = {("u", "canceled", None, None, 1), ("a", "delivered", "3", MAR, 3), ("b", "odd / status=1", "3", MAR, 2),
         ("c", "delivered", "1", JAN, 1), (None, "", "1", JAN, 1), ("d", None, "2", FEB, 1)}


def delivery(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def new_table(spark, scratch, name):
    return OrderTable(f"{scratch}/order-changes/{name}", delivery(spark, UNDATED).schema)


def parts_of(table, spark):
    return set(table._parts(spark, published_inputs(spark, table._versions)))


def found(table, spark):
    rows = [tuple(r) for r in table.orders(spark).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("order", [("undated", "jan", "feb", "mar"), ("mar", "jan", "undated", "feb")])
def test_newest_state_wins_and_repeats_change_nothing(spark, scratch, order):
    table = new_table(spark, scratch, "-".join(order))
    assert found(table, spark) == set()
    for turn, name in itertools.chain(enumerate(order), enumerate(reversed(order), 4)):
        table.merge(delivery(spark, DELIVERIES[name]), f"{turn}")
        if turn >= 3:
            assert found(table, spark) == FINAL


def test_an_empty_first_delivery_leaves_an_empty_table(spark, scratch):
    table = new_table(spark, scratch, "empty")
    table.merge(delivery(spark, []), "none")
    assert found(table, spark) == set()
    table.merge(delivery(spark, DELIVERIES["undated"]), "undated")
    assert found(table, spark) == {("u", "canceled", None, None, 1)}


def test_parts_without_changes_stay_and_earlier_frames_still_work(spark, scratch):
    table = new_table(spark, scratch, "parts")
    table.merge(delivery(spark, DELIVERIES["jan"]), "jan")
    before, parts = table.orders(spark), parts_of(table, spark)
    table.merge(delivery(spark, DELIVERIES["feb"]), "feb")
    kept = parts & parts_of(table, spark)
    assert {p.partition("/")[2] for p in kept} == {"delivered", ""} and len(parts - kept) == 1
    assert {r["order_id"] for r in before.collect()} == {"a", "b", "c", None}
    assert before.filter("order_id = 'a'").first()["order_status"] == "created"


def test_a_stopped_merge_leaves_no_trace_and_can_be_repeated(spark, scratch, monkeypatch):
    table = new_table(spark, scratch, "stopped")
    table.merge(delivery(spark, DELIVERIES["jan"]), "jan")
    before = found(table, spark)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(order_changes, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(delivery(spark, DELIVERIES["feb"]), "feb")
    assert found(table, spark) == before
    table.merge(delivery(spark, DELIVERIES["feb"]), "feb")
    assert {r[0]: r[4] for r in found(table, spark)} == {"a": 2, "b": 1, "c": 1, "d": 1, None: 1}
    table.merge(delivery(spark, DELIVERIES["mar"]), "feb")  # a delivery of that name has been merged
    assert not table.orders(spark).filter(F.col("changed_in") == MAR).count()
