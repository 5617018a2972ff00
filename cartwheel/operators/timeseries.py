"""Revenue over time: weekly sales for the forecaster, trends and complete periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.features import PURCHASE_TIME, purchase_anchor, timestamp_literal

#: Purchases from this time on form an unreliable, incomplete tail.
SALES_CUTOFF = "2018-08-20 00:00:00"


def _money(c: Column) -> Column:
    return c.cast("double")


def orders_before(tx: DataFrame, cutoff: str = SALES_CUTOFF,
                  col: str = PURCHASE_TIME) -> DataFrame:
    """Rows whose time is strictly before ``cutoff`` (null times drop out)."""
    return tx.filter(F.col(col) < timestamp_literal(cutoff))


def week_monday(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``, by date arithmetic alone, so no
    session time zone is involved (``dayofweek`` is 1 for Sunday .. 7 for Saturday)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour as a wall-clock time (no session time zone)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def weekly_sales(tx: DataFrame, cutoff: str = SALES_CUTOFF, iso_year: bool = False) -> DataFrame:
    """Per (year, ISO week): revenue, line count and earliest sale date, before ``cutoff``.

    By default ``year`` is the calendar year, so early-January days of ISO week 52/53
    share a group with late December of the same year.  ``iso_year=True`` keys on the
    ISO week-based year, making every group one Monday-to-Sunday week.
    """
    day = F.to_date(PURCHASE_TIME)
    year = F.extract(F.lit("YEAROFWEEK"), day) if iso_year else F.year(day)
    return (orders_before(tx, cutoff)
            .groupBy(year.cast("int").alias("year"),
                     F.weekofyear(day).cast("int").alias("week_of_year"))
            .agg(_money(F.sum("price")).alias("total_sales"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.min(day).alias("week_start_date")))


def revenue_by(tx: DataFrame, period: Column, name: str) -> DataFrame:
    """Revenue, distinct orders and lines per period, over rows with a purchase time."""
    return (tx.filter(F.col(PURCHASE_TIME).isNotNull())
              .groupBy(period.alias(name))
              .agg(_money(F.sum("price")).alias("revenue"),
                   F.count_distinct("order_id").alias("orders"),
                   F.count(F.lit(1)).alias("lines")))


def revenue_trend(tx: DataFrame, grain: str = "week") -> DataFrame:
    """Revenue with true order counts per purchase day (``grain='day'``) or per
    Monday-starting week (``grain='week'``), over the whole history."""
    if grain == "day":
        return revenue_by(tx, F.to_date(PURCHASE_TIME), "sale_date")
    if grain == "week":
        return revenue_by(tx, week_monday(PURCHASE_TIME), "week_start")
    raise ValueError(f"unknown grain {grain!r}")


def revenue_trend_approx(tx: DataFrame, precision: int = 14) -> DataFrame:
    """Weekly revenue with sketch-based distinct order counts.

    Each week keeps a HyperLogLog sketch of at most ``2 ** precision`` registers instead of
    shuffling its distinct order ids.  Such sketches count a few thousand ids exactly.
    """
    orders = F.hll_sketch_estimate(F.hll_sketch_agg("order_id", precision))
    return (tx.filter(F.col(PURCHASE_TIME).isNotNull())
              .groupBy(week_monday(PURCHASE_TIME).alias("week_start"))
              .agg(_money(F.sum("price")).alias("revenue"), F.count(F.lit(1)).alias("lines"),
                   orders.alias("orders_approx")))


def weekly_revenue_spine(tx: DataFrame, cutoff: str = SALES_CUTOFF) -> DataFrame:
    """Gap-free weekly revenue keyed by Monday, empty weeks as zeros, before ``cutoff``.

    The spine spans the calendar between the first and last week with sales, so its
    size depends on the time range only, never on the number of rows.
    """
    # The weekly aggregate (one row per calendar week) feeds both the bounds and the
    # join; caching it keeps the optimizer from re-deriving the bounds from the raw
    # transactions, which would scan the fact tables twice.
    weekly = (orders_before(tx, cutoff)
              .groupBy(week_monday(PURCHASE_TIME).alias("week_start"))
              .agg(F.sum("price").alias("_revenue"),
                   F.count_distinct("order_id").alias("_orders"),
                   F.count(F.lit(1)).alias("_lines"))
              .cache())
    spine = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 WEEK"))).alias("week_start"))
    return (spine.join(weekly, "week_start", "left")
                 .select("week_start",
                         _money(F.coalesce(F.col("_revenue"), F.lit(0))).alias("revenue"),
                         F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
                         F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines")))


def forecast_ahead_features(spine: DataFrame, horizon: int = 4) -> DataFrame:
    """Rows for every spine week plus the ``horizon`` Mondays after it, each with the
    revenue and line count of the week ``horizon`` weeks earlier.

    The lag is an equi-join on the shifted week, not a window, so no step needs all
    weeks in one task.
    """
    future = spine.agg(F.max("week_start").alias("hi")).select(
        F.explode(F.sequence(F.date_add("hi", 7), F.date_add("hi", 7 * horizon),
                             F.expr("INTERVAL 1 WEEK"))).alias("week_start"))
    rows = spine.select("week_start", F.col("revenue").alias("target_revenue")).unionByName(
        future.withColumn("target_revenue", F.lit(None).cast("double")))
    lagged = spine.select(F.date_add("week_start", 7 * horizon).alias("week_start"),
                          F.col("revenue").alias("revenue_lag"),
                          F.col("lines").alias("lines_lag"))
    return (rows.join(lagged, "week_start", "left")
                .select("week_start", "target_revenue",
                        F.weekofyear("week_start").cast("int").alias("week_of_year"),
                        "revenue_lag", "lines_lag"))


def order_value_trend(tx: DataFrame, orders: DataFrame) -> DataFrame:
    """Average order value per complete month: revenue over distinct orders."""
    months = complete_periods(tx, orders)
    return months.select("month_start", "revenue", "orders",
                         F.try_divide(F.col("revenue"), F.col("orders")).alias("average_order_value"))


def complete_periods(tx: DataFrame, orders: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per calendar month, keeping the last month only if the data reaches its
    final day (the month of anchor + 1 day is dropped)."""
    if grain != "month":
        raise ValueError("only monthly periods are supported")
    anchor_day = F.to_date(purchase_anchor(orders))
    first_open = F.trunc(F.date_add(anchor_day, 1), "month").cast("timestamp_ntz")
    kept = tx.filter(F.col(PURCHASE_TIME) < first_open)
    return (kept.groupBy(F.trunc(F.to_date(PURCHASE_TIME), "month").alias("month_start"))
                .agg(_money(F.sum("price")).alias("revenue"),
                     F.count_distinct("order_id").alias("orders"),
                     F.count(F.lit(1)).alias("lines")))
