"""Repeat purchases: buyers and outcomes against SQL, and a forecast that can't look ahead."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.models.repeats import fit_repeats, score_repeats
from cartwheel.operators.repeats import BUYER, CLICK_FEATURES, ORDER_FEATURES, buyer_history
from cartwheel.plans import common, repeats
from cartwheel.sources.versions import published_folder
from tests.conftest import duck, source

DAY = dt.date(2018, 5, 22)

BUYERS_SQL = """
WITH bought AS (
    SELECT customer_unique_id AS person, try_cast(order_purchase_timestamp AS TIMESTAMP) AS t
    FROM store_orders JOIN customers USING (customer_id)
    WHERE regexp_full_match(order_purchase_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      AND customer_unique_id IS NOT NULL)
SELECT person, max((t >= TIMESTAMP '2018-05-22' AND t < TIMESTAMP '2018-08-20')::INT)
FROM bought GROUP BY person HAVING min(t) < TIMESTAMP '2018-05-22'
"""


def silver(spark, base):
    return [common.silver_orders(spark, base), common.silver_items(spark, base), common.customers(spark, base),
            common.silver_clickstream(spark, base)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyers_and_outcomes_match_sql(spark, folder):
    base = source(folder)
    rows = repeats.repeat_purchase_predictions(spark, base).collect()
    assert {(r[BUYER], r["bought_again"]) for r in rows} == set(duck(base).sql(BUYERS_SQL).fetchall())
    assert len({r[BUYER] for r in rows}) == len(rows)
    assert all(0 <= r["repeat_probability"] <= 1 for r in rows)
    root = common.lakehouse(spark, base).root
    assert published_folder(spark, f"{root}/models/repeat_purchase", common.input_version(spark, base))
    assert spark.read.table("gold.repeat_purchase_evaluation").first()["buyers"] == len(rows)


def test_later_rows_and_status_change_no_feature(spark):
    orders, items, people, clicks = silver(spark, source("sf0.01"))
    day = F.lit(DAY).cast("timestamp_ntz")
    later = F.col("order_purchase_timestamp") >= day
    past = [orders.filter(~later).withColumn("order_status", F.lit("created")),
            items.join(orders.filter(later), "order_id", "left_anti"), people,
            clicks.filter((F.col("timestamp") < day) & (F.col("ingested_at") < day))]
    features = [BUYER, "as_of", *ORDER_FEATURES, *CLICK_FEATURES]
    days = [DAY - dt.timedelta(days=90), DAY]
    seen, alone = ({tuple(r) for r in buyer_history(*tables, days, 90).select(features).collect()}
                   for tables in ((orders, items, people, clicks), past))
    assert seen == alone


def test_features_of_made_up_buyers(spark):
    # Made up for the test: one buyer with a repeated line, a late click and an order after the day.
    at = lambda text: dt.datetime.fromisoformat(text)
    orders = spark.createDataFrame(
        [("o1", "c1", at("2018-05-01 10:00:00")), ("o2", "c2", at("2018-05-21 23:59:59")),
         ("o3", "c1", at("2018-05-22 00:00:00")), ("o4", "c3", at("2018-08-20 00:00:00")), ("o5", "c3", None)],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([("o1", 1, "p", 10.0, 1.0), ("o1", 1, "p", 10.0, 1.0), ("o3", 1, "p", 99.0, 9.0)],
                                  "order_id string, order_item_id int, product_id string, price double, freight_value double")
    people = spark.createDataFrame([("c1", "ann"), ("c1", "ann"), ("c2", "ann"), ("c3", "bob")], f"customer_id string, {BUYER} string")
    clicks = spark.createDataFrame(
        [("e1", "ann", "s1", "add_to_cart", at("2018-05-20 08:00:00"), at("2018-05-20 08:01:00")),
         ("e1", "ann", "s1", "add_to_cart", at("2018-05-20 08:00:00"), at("2018-05-20 08:01:00")),
         ("e2", "ann", "s2", "product_view", at("2018-05-21 08:00:00"), at("2018-05-23 08:00:00"))],
        f"event_id string, {BUYER} string, session_id string, event_type string, timestamp timestamp_ntz, ingested_at timestamp_ntz")
    (row,) = buyer_history(orders, items, people, clicks, [DAY], 90).collect()
    want = {BUYER: "ann", "orders": 2, "order_days": 2, "days_since_last_order": 1, "days_since_first_order": 21, "lines": 1,
            "spend": 10, "freight": 1, "visits": 1, "cart_adds": 1, "recent_cart_adds": 1, "product_views": 0,
            "checkouts": 0, "days_since_visit": 2, "bought_again": 1}
    assert {c: row[c] for c in want} == want


def made_up_history(spark, rows, again):
    """Buyers invented for the test, whose cart adds are their number modulo 10."""
    numbers = {c: F.lit(1) for c in (*ORDER_FEATURES, *CLICK_FEATURES)} | {"recent_cart_adds": F.col("id") % 10}
    return spark.range(rows).select(F.col("id").cast("string").alias(BUYER), *[v.alias(c) for c, v in numbers.items()],
                                    again.cast("int").alias("bought_again"))


def test_learns_who_comes_back(spark):
    known = made_up_history(spark, 400, F.col("id") % 10 >= 7)
    for r in score_repeats(fit_repeats(known), known).collect():
        assert (r["repeat_probability"] > 0.5) == bool(r["bought_again"])


def test_nobody_to_learn_from_and_nobody_who_came_back(spark):
    none, nobody = made_up_history(spark, 0, F.lit(0)), made_up_history(spark, 30, F.lit(0))
    assert fit_repeats(none) is None
    assert {r["repeat_probability"] for r in score_repeats(None, nobody).collect()} == {None}
    assert all(0 <= r["repeat_probability"] < 0.5 for r in score_repeats(fit_repeats(nobody), nobody).collect())
