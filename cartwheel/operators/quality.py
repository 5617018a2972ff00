"""Counts of dirty and dangling rows in the raw tables, in one pass per table.

Every raw table is scanned once and turned into tagged key rows ``(kind, key, left,
right)``: for a dangling check, the checked table contributes ``left`` rows and the
referenced table ``right`` rows under the same ``kind``; for a repeat check the key is
the whole row (or the event id); a flag check uses an empty key.  One grouping by
``(kind, key)``, combined map-side, then settles all checks at once: a key is
dangling when one side has rows and the other none, and repeats are rows beyond the
first per key.  A key holding a large share of the rows (a crawler account, a
best-selling product) costs one partial row per partition, never a join task of its
own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_money, parse_wallclock
from cartwheel.operators.cleaning import keep_event, valid_product

#: check -> (raw table, kind of key row, measure over that kind)
CHECKS = {
    "orders_bad_purchase_time": ("store_orders", "orders_bad_purchase_time", "flagged"),
    "orders_without_lines": ("store_orders", "order", "left_only"),
    "orders_without_customer": ("store_orders", "customer", "left_only"),
    "lines_without_order": ("order_items", "order", "right_only"),
    "lines_repeated": ("order_items", "line_row", "repeats"),
    "lines_bad_price": ("order_items", "lines_bad_price", "flagged"),
    "customers_repeated": ("customers", "customer_row", "repeats"),
    "clickstream_dropped": ("clickstream", "clickstream_dropped", "flagged"),
    "clickstream_repeated_event": ("clickstream", "event", "repeats"),
    "clickstream_unknown_person": ("clickstream", "person", "left_only"),
    "clickstream_bad_time": ("clickstream", "clickstream_bad_time", "flagged"),
    "clickstream_unknown_product": ("clickstream", "product", "left_only"),
}


def _as_long(value: Column | int) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast("long")


def _key(kind: str, key: Column, left: Column | int = 0, right: Column | int = 0) -> Column:
    return F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"),
                    _as_long(left).alias("left"), _as_long(right).alias("right"))


def _flag(kind: str, condition: Column) -> Column:
    return _key(kind, F.lit(""), F.when(condition, 1).otherwise(0))


def _whole_row(df: DataFrame) -> Column:
    """Exact text key of a whole row (equal rows, nulls included, give equal text)."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def _emit(df: DataFrame, *keys: Column) -> DataFrame:
    return df.select(F.explode(F.array(*keys)).alias("k")).select("k.*")


def key_rows(orders: DataFrame, items: DataFrame, customers: DataFrame,
             products: DataFrame, clickstream: DataFrame) -> DataFrame:
    """The tagged key rows of all five tables (null keys dropped: they match nothing)."""
    parts = [
        _emit(orders, _key("order", F.col("order_id"), left=1),
              _key("customer", F.col("customer_id"), left=1),
              _flag("orders_bad_purchase_time", parse_wallclock("order_purchase_timestamp").isNull())),
        _emit(items, _key("order", F.col("order_id"), right=1),
              _key("line_row", _whole_row(items), left=1),
              _flag("lines_bad_price", parse_money("price").isNull())),
        _emit(customers, _key("customer", F.col("customer_id"), right=1),
              _key("person", F.col("customer_unique_id"), right=1),
              _key("customer_row", _whole_row(customers), left=1)),
        _emit(products, _key("product", F.col("product_id"), right=1)),
        _emit(clickstream, _key("person", F.col("customer_unique_id"), left=1),
              _key("product", F.when(valid_product(), F.col("product_id")), left=1),
              _key("event", F.col("event_id"), left=1),
              _flag("clickstream_dropped", ~keep_event()),
              _flag("clickstream_bad_time", parse_wallclock("timestamp").isNull())),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.filter(F.col("key").isNotNull())


def data_quality_report(orders: DataFrame, items: DataFrame, customers: DataFrame,
                        products: DataFrame, clickstream: DataFrame) -> DataFrame:
    """One row per check over the raw (unparsed) tables; comparisons are exact."""
    per_key = (key_rows(orders, items, customers, products, clickstream)
               .groupBy("kind", "key")
               .agg(F.sum("left").alias("l"), F.sum("right").alias("r")))
    l, r = F.col("l"), F.col("r")
    per_kind = per_key.groupBy("kind").agg(
        F.sum(F.when(r == 0, l)).alias("left_only"),
        F.sum(F.when(l == 0, r)).alias("right_only"),
        F.sum(F.when(l > 0, l - 1)).alias("repeats"),
        F.sum(l).alias("flagged"))
    wide = per_kind.agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(measure))), F.lit(0))
         .cast("bigint").alias(check)
        for check, (_, kind, measure) in CHECKS.items()])
    long = wide.unpivot([], list(CHECKS), "check", "rows")
    table = F.lit(None).cast("string")
    for check, (raw_table, _, _) in CHECKS.items():
        table = F.when(F.col("check") == check, F.lit(raw_table)).otherwise(table)
    return long.select("check", table.alias("table_name"), "rows")
