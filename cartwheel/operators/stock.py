"""Weekly units sold per product category, as many short series over one calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.features import PURCHASE_TIME
from cartwheel.operators.timeseries import SALES_CUTOFF, orders_before, week_monday

CATEGORY = "product_category_name"
#: What is known of a category ``horizon`` weeks before the week it describes.
UNIT_FEATURES = ("week_of_year", "units_known", "units_before", "month_mean", "quarter_mean", "all_known")


def category_units(tx: DataFrame, products: DataFrame, cutoff: str = SALES_CUTOFF) -> DataFrame:
    """Per category: ``weeks``, a map from Monday to units sold, and ``first`` and ``last``, the
    first and last Monday with sales of any category.

    Units are order lines, repeated ones included.  Lines of unknown products and of products
    without a category are one group, null.  Lines are counted per product first, so a
    bestseller is a few rows when it meets the catalogue.  A map has one entry per calendar week.
    """
    sold = (orders_before(tx, cutoff).groupBy("product_id", week_monday(PURCHASE_TIME).alias("week_start"))
                                     .agg(F.count("*").alias("units")))
    catalogue = products.groupBy("product_id").agg(F.min(CATEGORY).alias(CATEGORY))
    weekly = sold.join(catalogue, "product_id", "left").groupBy(CATEGORY, "week_start").agg(F.sum("units").alias("units"))
    series = weekly.groupBy(CATEGORY).agg(F.map_from_entries(F.collect_list(F.struct("week_start", "units"))).alias("weeks"),
                                          F.min("week_start").alias("_first"), F.max("week_start").alias("_last"))
    # One row per category.
    series = series.cache()
    return series.select(CATEGORY, "weeks", series.agg(F.min("_first")).scalar().alias("first"),
                         series.agg(F.max("_last")).scalar().alias("last"))


def unit_features(series: DataFrame, horizon: int = 4) -> DataFrame:
    """One row per category and week, from the first week to ``horizon`` weeks after the last.

    ``units`` is 0 in weeks without sales and null in future ones.  ``UNIT_FEATURES`` look at
    weeks at least ``horizon`` before the row's own, so a week can be described that far ahead.
    ``ahead`` counts weeks after the last one: 0 for the last, 1 for the first future one.
    """
    def sold(weeks_ago: int) -> Column:
        return F.coalesce(F.element_at("weeks", F.date_sub("week_start", 7 * weeks_ago)), F.lit(0))

    def mean(weeks: int) -> Column:
        return sum(sold(horizon + i) for i in range(weeks)) / weeks

    grid = series.withColumn("week_start", F.explode(F.sequence(
        "first", F.date_add("last", 7 * horizon), F.expr("INTERVAL 7 DAYS"))))
    rows = grid.select(
        CATEGORY, "week_start", F.floor(F.datediff("week_start", "last") / 7).cast("int").alias("ahead"),
        F.when(F.col("week_start") <= F.col("last"), sold(0)).cast("long").alias("units"),
        F.weekofyear("week_start").alias("week_of_year"), sold(horizon).alias("units_known"),
        sold(horizon + 1).alias("units_before"), mean(4).alias("month_mean"), mean(13).alias("quarter_mean"))
    everything = rows.groupBy("week_start").agg(F.sum("units_known").alias("all_known"))
    return rows.join(everything, "week_start")
