"""How cohorts of buyers come back, and how sellers keep their promises."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.features import PURCHASE_TIME, purchase_anchor


def cohort_retention(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers by the month of their first purchase, and what they do in every later month.

    One row per cohort and month up to that of the latest purchase, months without purchases
    included.  Orders count whatever their status; revenue is the sum of their lines' prices.
    Orders are summed per person and month first, so a buyer with very many orders is a few rows.
    """
    people = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("person"))
    spend = items.groupBy("order_id").agg(F.sum("price").alias("spend"))
    monthly = (orders.filter(F.col(PURCHASE_TIME).isNotNull()).join(people, "customer_id").join(spend, "order_id", "left")
                     .groupBy("person", F.trunc(F.to_date(PURCHASE_TIME), "month").alias("month"))
                     .agg(F.sum("spend").alias("spend")))
    first = F.min("month").over(Window.partitionBy("person"))
    # One row per pair of months.
    active = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month")
                     .agg(F.count("*").alias("active_persons"), F.sum("spend").alias("revenue"))).cache()
    last = F.trunc(F.to_date(purchase_anchor(orders)), "month")
    months = (active.filter("month = cohort_month")
                    .select("cohort_month", F.col("active_persons").alias("cohort_size"), last.alias("last"))
                    .select("cohort_month", "cohort_size", F.explode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    since = F.months_between("month", "cohort_month").cast("int")
    persons = F.coalesce("active_persons", F.lit(0))
    return (months.join(active, ["cohort_month", "month"], "left")
                  .select("cohort_month", since.alias("months_since"), "cohort_size", persons.cast("long").alias("active_persons"),
                          (persons / F.col("cohort_size")).alias("retention"),
                          F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue")))


def seller_scorecard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sales, cancellations and lateness per seller; an order counts once for each of its sellers.

    A handover is late if the carrier got the order after the earliest ship-by time of the
    seller's lines, a delivery if it came on a later date than promised.  A missing time is
    never late.
    """
    sold = items.groupBy("seller_id", "order_id").agg(F.sum("price").alias("spend"), F.min("shipping_limit_date").alias("ship_by"))
    bought, carrier, delivered, promised = map(F.col, (
        PURCHASE_TIME, "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"))
    return (sold.join(orders, "order_id").groupBy("seller_id").agg(
        F.count("*").alias("orders"), F.sum("spend").cast("double").alias("revenue"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled"),
        F.count_if(carrier > F.col("ship_by")).alias("late_handovers"),
        F.count(delivered).alias("delivered"),
        F.count_if(F.to_date(delivered) > F.to_date(promised)).alias("late_deliveries"),
        (F.avg(F.timestamp_diff("SECOND", bought, delivered)) / 86400).alias("delivery_days")))
