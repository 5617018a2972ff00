"""Units per product category: the grid against a plain count, and a back-test that can't look ahead."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cartwheel.operators.stock import CATEGORY, category_units, unit_features
from cartwheel.plans import common, demand
from cartwheel.sources.versions import published_folder
from tests.compare import spark_rows
from tests.conftest import duck, source

UNITS_SQL = """
WITH lines AS (
    SELECT product_category_name AS category, date_trunc('week', try_cast(order_purchase_timestamp AS TIMESTAMP))::DATE AS week
    FROM store_orders JOIN order_items USING (order_id) LEFT JOIN products USING (product_id)
    WHERE regexp_full_match(order_purchase_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      AND try_cast(order_purchase_timestamp AS TIMESTAMP) < TIMESTAMP '2018-08-20'),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM lines)
SELECT c.category, w.week, count(l.week)
FROM (SELECT DISTINCT category FROM lines) c CROSS JOIN weeks w
LEFT JOIN lines l ON l.week = w.week AND l.category IS NOT DISTINCT FROM c.category
GROUP BY ALL
"""


def rows_of(spark, folder):
    base = source(folder)
    return unit_features(category_units(common.tx(spark, base), common.raw(spark, base, "products")))


def test_weekly_units_match_reference_sql(spark):
    for folder in ("sf0.01", "odd"):
        got = {(r[CATEGORY], r["week_start"]): r["units"] for r in rows_of(spark, folder).filter("ahead <= 0").collect()}
        assert got == {(c, w): n for c, w, n in duck(source(folder)).sql(UNITS_SQL).fetchall()}


def test_features_are_known_four_weeks_ahead(spark):
    rows = rows_of(spark, "sf0.01").collect()
    units = {(r[CATEGORY], r["week_start"]): r["units"] for r in rows}
    ago = lambda r, weeks: units.get((r[CATEGORY], r["week_start"] - dt.timedelta(weeks=weeks))) or 0
    for r in rows:
        assert r["units_known"] == ago(r, 4) and r["units_before"] == ago(r, 5)
        assert math.isclose(r["month_mean"], sum(ago(r, i) for i in range(4, 8)) / 4)
        assert math.isclose(r["quarter_mean"], sum(ago(r, i) for i in range(4, 17)) / 13)


def test_forecast_has_eight_weeks_per_category_and_a_saved_model(spark):
    base = source("odd")
    found = demand.category_stock_forecast(spark, base)
    rows = found.collect()
    categories = {r[CATEGORY] for r in rows}
    last = max(r["week_start"] for r in rows if r["phase"] == "backtest")
    want = {(c, last + dt.timedelta(weeks=w), "future" if w > 0 else "backtest") for c in categories for w in range(-3, 5)}
    assert {(r[CATEGORY], r["week_start"], r["phase"]) for r in rows} == want and len(rows) == len(want)
    assert all((r["units"] is None) == (r["phase"] == "future") for r in rows)
    assert all(math.isfinite(r["predicted_units"]) and r["predicted_units"] >= 0 for r in rows)
    assert published_folder(spark, f"{common.lakehouse(spark, base).root}/models/stock", common.input_version(spark, base))


def test_backtest_ignores_the_weeks_it_predicts(spark, scratch):
    rows = rows_of(spark, "odd")
    last = (F.col("ahead") > -4) & (F.col("ahead") <= 0)
    # Made-up sales of the last four weeks, in the rows and in what future weeks know.
    other = rows.withColumn("units", F.when(last, F.col("units") * 50 + 7).otherwise(F.col("units"))).withColumn(
        "units_known", F.when(F.col("ahead") > 0, F.lit(999)).otherwise(F.col("units_known")))
    backtests = [spark_rows(demand.stock_forecast(spark, r, f"{scratch}/stock-{i}").filter("phase = 'backtest'").drop("units"))
                 for i, r in enumerate((rows, other))]
    assert backtests[0] == backtests[1]


def test_planted_seasons_are_foreseen(spark, scratch):
    # Made-up series: one category sells ten times as much as the other, in growing numbers.
    first = dt.date(2016, 1, 4)
    weeks = [first + dt.timedelta(weeks=w) for w in range(100)]
    series = spark.createDataFrame([(name, {w: size * (20 + i // 5) for i, w in enumerate(weeks)}, weeks[0], weeks[-1])
                                    for name, size in (("big", 10), ("small", 1))],
                                   f"{CATEGORY} string, weeks map<date,bigint>, first date, last date")
    found = demand.stock_forecast(spark, unit_features(series), f"{scratch}/stock-planted").filter("phase = 'backtest'").collect()
    assert all(abs(r["predicted_units"] - r["units"]) < 0.2 * r["units"] for r in found)


def test_no_sales_give_no_forecast(spark, scratch):
    base = source("odd")
    none = category_units(common.tx(spark, base).filter("false"), common.raw(spark, base, "products"))
    assert demand.stock_forecast(spark, unit_features(none), f"{scratch}/stock-none").count() == 0
