"""Revenue jobs: weekly sales for the forecaster, trends, complete months, order value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import reports, timeseries as ts
from cartwheel.operators.sampling import split_by_time
from cartwheel.plans import common

#: Weeks whose first sale falls before this date train the weekly model.
TIME_BOUNDARY = "2018-06-01"


def weekly_sales(spark: SparkSession, source_dir: str, cutoff: str = ts.SALES_CUTOFF) -> DataFrame:
    """Revenue and line counts per (calendar year, ISO week) before the cutoff."""
    return ts.weekly_sales(common.tx(spark, source_dir), cutoff)


def weekly_sales_iso(spark: SparkSession, source_dir: str,
                     cutoff: str = ts.SALES_CUTOFF) -> DataFrame:
    """Weekly sales keyed by ISO week-based year, so no group mixes January and December."""
    return ts.weekly_sales(common.tx(spark, source_dir), cutoff, iso_year=True)


def split_weeks_by_time(spark: SparkSession, source_dir: str,
                        boundary: str = TIME_BOUNDARY) -> DataFrame:
    """Weekly sales keys with 'train' before the boundary and 'test' from it on."""
    return split_by_time(weekly_sales(spark, source_dir), "week_start_date", boundary).select(
        "year", "week_of_year", "week_start_date", "side")


def weekly_revenue_spine(spark: SparkSession, source_dir: str,
                         cutoff: str = ts.SALES_CUTOFF) -> DataFrame:
    """Gap-free Monday-keyed weekly revenue before the cutoff, empty weeks included."""
    return ts.weekly_revenue_spine(common.tx(spark, source_dir), cutoff)


def forecast_ahead_features(spark: SparkSession, source_dir: str, horizon: int = 4) -> DataFrame:
    """Lagged features for forecasting ``horizon`` weeks ahead, plus the future weeks."""
    return ts.forecast_ahead_features(weekly_revenue_spine(spark, source_dir), horizon)


def revenue_trend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct orders and lines per purchase day."""
    return ts.revenue_trend(common.tx(spark, source_dir), "day")


def revenue_trend_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct orders and lines per Monday-starting week."""
    return ts.revenue_trend(common.tx(spark, source_dir), "week")


def revenue_trend_weekly_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue with sketch-based distinct order counts."""
    return ts.revenue_trend_approx(common.tx(spark, source_dir))


def complete_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue over complete months only."""
    return ts.complete_periods(common.tx(spark, source_dir),
                               common.silver_orders(spark, source_dir))


def order_value_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value per complete month, for tracking order value over time."""
    return ts.order_value_trend(common.tx(spark, source_dir), common.silver_orders(spark, source_dir))


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue over distinct orders, over all transactions."""
    return reports.average_order_value(common.tx(spark, source_dir))
