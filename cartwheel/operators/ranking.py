"""Distributed global numbering, dense id dictionaries and ranked top-k lists.

A ``row_number()`` over an unpartitioned window moves every row into one task.  Instead
:func:`global_index` range-partitions and sorts the rows, materialises that layout with
a reliable checkpoint, counts each partition and adds the partition's offset to the
row's position inside it.  Only one row per partition reaches the offset table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_index(df: DataFrame, order_by: Sequence[Column], index_col: str = "idx",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col`` = 0, 1, 2, ... following ``order_by``, which must be a total order.

    The sorted layout is checkpointed so every later use sees the same numbering even
    if executors are lost and partitions are recomputed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout = (df.repartitionByRange(n, *order_by)
                .sortWithinPartitions(*order_by)
                .checkpoint(eager=True))
    mid = F.monotonically_increasing_id()
    tagged = layout.withColumn("_mid", mid).select(
        "*",
        F.shiftright("_mid", _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
    ).drop("_mid")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
                     .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                             .alias("_offset")))
    # One row per partition: the broadcast side is bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(index_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
                  .drop("_part", "_pos", "_offset"))


def index_ids(df: DataFrame, col: str, index_col: str = "idx") -> DataFrame:
    """Dense 32-bit ids for the non-null values of ``col``: most frequent first, ties in
    ascending code-point order.  Returns ``(col, index_col)``."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    numbered = global_index(counts, [F.col("_n").desc(), F.col(col).asc()], "_idx")
    limit = F.lit(2 ** 31 - 1)
    checked = F.when(F.col("_idx") <= limit, F.col("_idx").cast("int")).otherwise(
        F.raise_error(F.lit(f"too many distinct {col} values for 32-bit ids")).cast("int"))
    return numbered.select(col, checked.alias(index_col))


def ranked_top(df: DataFrame, k: int, order_by: Sequence[Column],
               rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order_by`` (a total order) with ranks 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so the rank window only ever sees ``k`` rows.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
