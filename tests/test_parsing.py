"""Strict parsing of text times, money and request bodies, on hand-made odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_money, parse_wallclock
from cartwheel.functions.requests import parse_request


def test_wallclock_accepts_only_exact_real_times(spark):
    # Made-up times for the test, including deliberately malformed ones.
    cases = [
        ("2017-01-01 10:00:00", dt.datetime(2017, 1, 1, 10)),
        ("2016-02-29 23:59:59", dt.datetime(2016, 2, 29, 23, 59, 59)),
        ("2017-02-30 10:00:00", None),
        ("2017-01-01 24:00:00", None),
        (" 2017-01-01 10:00:00", None),
        ("2017-01-01", None),
        ("2017-01-01T10:00:00", None),
        ("2017-01-01 10:00:00.5", None),
        ("0000-00-00 00:00:00", None),
        ("00/00/0000 00:00", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want timestamp_ntz")
    got = df.select("want", parse_wallclock("s").alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got), got
    assert df.select(parse_wallclock("s")).schema[0].dataType.typeName() == "timestamp_ntz"


def test_money_is_exact_and_strict(spark):
    # Made-up amounts for the test, including deliberately malformed ones.
    cases = [("129.90", Decimal("129.90")), ("0.00", Decimal("0.00")), ("-5", Decimal("-5.00")),
             (" 12.5 ", Decimal("12.50")), ("7.1", Decimal("7.10")),
             ("", None), ("NaN", None), ("12,50", None), ("1.299,90", None),
             ("R$ 45.00", None), ("-", None), ("1.234", None), ("+3.00", None), (".50", None),
             (None, None)]
    df = spark.createDataFrame(cases, "s string, want decimal(18,2)")
    got = df.select("s", "want", parse_money("s").alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got), got


def test_money_sums_exactly(spark):
    # 58.9 + 239.9 drifts in 32-bit floats; exact decimals do not.
    df = spark.createDataFrame([("58.90",), ("239.90",)], "s string")
    assert df.agg(F.sum(parse_money("s"))).first()[0] == Decimal("298.80")


def test_request_bodies(spark):
    # Made-up request bodies for the test, covering each failure reason.
    cases = [
        ('{"user_id": "abc"}', "ok", "abc"),
        ('  {"user_id" :\n "Ab C"}  ', "ok", "Ab C"),
        ('{"user_id": "x", "context": "' + "lorem " * 800 + '"}', "ok", "x"),
        ('{"user_id": 319}', "bad_user_id", None),
        ('{"user_id": null}', "bad_user_id", None),
        ('{"user_id": ["a"]}', "bad_user_id", None),
        ('{"customer": "abc"}', "missing_user_id", None),
        ('{"user_id": ', "malformed", None),
        ("", "malformed", None),
        ("null", "malformed", None),
        ("user_id=abc", "malformed", None),
        ("[1, 2]", "malformed", None),
        ('{"user_id": "a"} trailing', "malformed", None),
        (None, "null_body", None),
        # Other members may be repeated, nested deeply or large.
        ('{"a": 1, "a": 2, "user_id": "x"}', "ok", "x"),
        ('{"a": ' + "[" * 1200 + "]" * 1200 + ', "user_id": "deep"}', "ok", "deep"),
        ('{"a": "' + "x" * 17_000_000 + '", "user_id": "large"}', "ok", "large"),
        ('{"a": ' + "7" * 2000 + ', "user_id": "long"}', "ok", "long"),
        ('{"user_id": "a"}, "b": {"c": 1}', "malformed", None),
        ('{"a": tru, "user_id": "x"}', "malformed", None),
        ('{"USER_ID": "a"}', "missing_user_id", None),
    ]
    df = spark.createDataFrame(cases, "body string, status string, key string")
    got = df.select("status", "key", parse_request("body").alias("p")).collect()
    for r in got:
        assert (r["p"]["parse_status"], r["p"]["user_key"]) == (r["status"], r["key"]), r
