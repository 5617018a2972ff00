"""Expected results on the hand-made marketplace in tests/golden.py."""

import datetime as dt
from cartwheel.operators.features import customer_360
from cartwheel.operators.interactions import interaction_matrix, valid_interactions
from cartwheel.operators.ranking import index_ids
from cartwheel.operators.sampling import split_by_time
from cartwheel.operators.timeseries import weekly_sales
from cartwheel.operators.transactions import transactions
from tests.golden import silver_tables


def test_clickstream_cleaning_drops_only_invalid(spark):
    kept = {r["event_id"] for r in silver_tables(spark)["clickstream"].collect()}
    assert kept == {"e01", "e02", "e03", "e04", "e07", "e08", "e09", "e11"}


def test_customer_360(spark):
    s = silver_tables(spark)
    rows = {r["customer_id"]: r for r in customer_360(s["orders"], s["items"]).collect()}
    want = {  # frequency, spend, mean line price, items, recency, label
        "c1": (1, 120.0, 60.0, 2, 606, 1), "c2": (1, 100.0, 100.0, 1, 245, 1),
        "c3": (1, 150.5, 150.5, 1, 91, 1), "c4": (1, 20.25, 20.25, 1, 90, 0),
        "c5": (1, 30.0, 30.0, 1, 10, 0), "c7": (1, 10.0, 10.0, 1, 87, 0),
    }
    assert set(rows) == set(want)
    for key, (freq, spend, avg, n, rec, label) in want.items():
        r = rows[key]
        assert (r["frequency"], r["total_monetary"], r["avg_basket_value"],
                r["total_items_bought"], r["recency_days"], r["churn_risk_label"]) == \
               (freq, spend, avg, n, rec, label), key


def test_interaction_matrix(spark):
    s = silver_tables(spark)
    m = interaction_matrix(s["clickstream"], s["orders"], s["items"], s["customers"])
    got = {(r[0], r[1]): r[2] for r in m.collect()}
    assert got == {("u1", "p1"): 14, ("u1", "p2"): 5, ("u1", None): 0, ("u2", "p2"): 5,
                   ("u2", "p3"): 0, ("u3", "nan"): 0, ("u3", "p3"): 5, ("u4", "p1"): 5,
                   ("u4", "p2"): 0, ("u9", "p2"): 1}
    assert valid_interactions(m).count() == 8


def test_id_maps(spark):
    s = silver_tables(spark)
    valid = valid_interactions(
        interaction_matrix(s["clickstream"], s["orders"], s["items"], s["customers"]))
    users = {r[0]: r[1] for r in index_ids(valid, "customer_unique_id").collect()}
    items = {r[0]: r[1] for r in index_ids(valid, "product_id").collect()}
    assert users == {"u1": 0, "u2": 1, "u4": 2, "u3": 3, "u9": 4}
    assert items == {"p2": 0, "p1": 1, "p3": 2}


def test_weekly_sales_and_time_split(spark):
    s = silver_tables(spark)
    weeks = split_by_time(weekly_sales(transactions(s["orders"], s["items"]), "2018-08-20 00:00:00"),
                          "week_start_date", "2018-06-01")
    got = {(r["year"], r["week_of_year"]): (r["total_sales"], r["total_orders"],
                                            r["week_start_date"], r["side"])
           for r in weeks.collect()}
    assert got == {(2017, 52): (220.0, 3, dt.date(2017, 1, 1), "train"),
                   (2018, 22): (170.75, 2, dt.date(2018, 5, 31), "train"),
                   (2018, 23): (10.0, 1, dt.date(2018, 6, 4), "test")}
