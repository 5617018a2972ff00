"""Orders kept current from deliveries of changed states, without rewriting the whole table.

A delivery holds orders as they stood at the end of a period (``changed_in``).  The table is a
set of parts, one for each merge and order status.  A merge writes the changed orders, together
with what else was in the parts that held their earlier states, as new parts.  Closed orders
rarely change, so mostly the small parts of open orders are written again.

Which parts make up the table is published last, in one step: readers see a delivery whole or
not at all, a stopped merge leaves nothing behind that counts, and frames read before a merge
stay valid.  Parts that no longer count stay until the storage's retention rule removes them.
One merge at a time may run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType

from cartwheel.sources.tables import EXACT_PREFIX
from cartwheel.sources.versions import announce, publish, published_inputs

KEY, STATUS, CHANGED_IN = "order_id", "order_status", "changed_in"
#: Periods of all states of an order that have arrived, so that repeats are recognised.
ARRIVED = "arrived"
#: Folder level above the statuses, one value for each merge.
MERGE = "merge"
_PART = "_part"


def newest_states(states: DataFrame) -> DataFrame:
    """One row per order: its state of the latest period (none counts as earliest), and the
    periods of all its states.  Of several states of one period, the greatest row counts."""
    rest = [c for c in states.columns if c not in (KEY, CHANGED_IN, ARRIVED)]
    newest = states.groupBy(KEY).agg(
        F.max(F.struct(CHANGED_IN, *rest)).alias("_newest"),
        F.array_distinct(F.flatten(F.collect_set(ARRIVED))).alias(ARRIVED))
    return newest.select(KEY, *[F.col(f"_newest.{c}").alias(c) for c in (*rest, CHANGED_IN)], ARRIVED)


@dataclass(frozen=True)
class OrderTable:
    """The merged orders below ``root``, which must be shared storage on a cluster.

    ``columns`` are those of a delivery: ``order_id``, ``order_status``, ``changed_in`` (a date)
    and any others.  A missing ``order_id`` is a key like any other.
    """

    root: str
    columns: StructType

    @property
    def _files(self) -> str:
        return f"{self.root}/files"

    @property
    def _versions(self) -> str:
        return f"{self.root}/parts"

    def _parts(self, spark: SparkSession, merged: dict[str, str]) -> list[str]:
        """Names of the parts that make up the table: at most one per merge and status."""
        return [r[_PART] for r in spark.read.parquet([*merged.values()][-1]).collect()] if merged else []

    def _read(self, spark: SparkSession, merges: Iterable[str], parts: list[str] | None = None) -> DataFrame:
        """Stored rows of these merges with the name of their part; of some parts, if given."""
        stored = StructType([*self.columns]).add(ARRIVED, ArrayType(DateType()))
        folders = sorted(f"{self._files}/{MERGE}={m}" for m in set(merges))
        if not folders:
            return spark.createDataFrame([], stored).withColumn(_PART, F.lit(None).cast("string"))
        schema = StructType([*stored]).add(EXACT_PREFIX + STATUS, "string").add(MERGE, "string")
        rows = spark.read.schema(schema).option("basePath", self._files).parquet(*folders)
        part = F.concat_ws("/", MERGE, STATUS)  # folder names only: other parts aren't opened
        if parts is not None:
            rows = rows.filter(part.isin(parts))
        # Folder names can't tell empty text from null, so the files hold the status too.
        return (rows.withColumn(_PART, part).withColumn(STATUS, F.col(EXACT_PREFIX + STATUS))
                    .select(*stored.names, _PART))

    def _read_parts(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        return self._read(spark, (p.split("/")[0] for p in parts), parts)

    def merge(self, delivery: DataFrame, name: str) -> None:
        """Take in the states of a delivery that are new, unless one of this ``name`` was merged.

        A state is known by its order and period, so repeats change nothing, and earlier states
        that arrive late are only counted.
        """
        spark = delivery.sparkSession
        merged = published_inputs(spark, self._versions)
        if name in merged:
            return
        merge, parts = f"m{uuid.uuid4().hex}", self._parts(spark, merged)
        arriving = newest_states(delivery.select(*self.columns.names).withColumn(ARRIVED, F.array(CHANGED_IN)))
        stored = self._read_parts(spark, parts).select(F.col(KEY).alias("_key"), F.col(ARRIVED).alias("_known"), _PART)
        unseen = F.col("_known").isNull() | (F.size(F.array_except(ARRIVED, "_known")) > 0)
        (arriving.join(stored, F.col(KEY).eqNullSafe(F.col("_key")), "left").filter(unseen)
                 .drop("_key", "_known").write.parquet(f"{self.root}/changes/{merge}"))
        changes = spark.read.parquet(f"{self.root}/changes/{merge}")
        touched = {r[_PART] for r in changes.select(_PART).distinct().collect()}
        if merged and not touched:
            announce(spark, self._versions, [*merged.values()][-1], name)
            return
        earlier = self._read_parts(spark, [p for p in parts if p in touched])
        current = newest_states(earlier.unionByName(changes).drop(_PART))
        (current.withColumn(EXACT_PREFIX + STATUS, F.col(STATUS)).hint("rebalance", STATUS)
                .write.partitionBy(STATUS).parquet(f"{self._files}/{MERGE}={merge}"))
        written = self._read(spark, [merge]).select(_PART).distinct().collect()
        parts = [p for p in parts if p not in touched] + [r[_PART] for r in written]
        listed = spark.range(0, 1, 1, 1).select(F.explode(F.lit(parts).cast("array<string>")).alias(_PART))
        publish(spark, self._versions, listed.write.parquet, name)

    def orders(self, spark: SparkSession) -> DataFrame:
        """The newest state of every order, and of how many periods ``states`` have arrived."""
        rows = self._read_parts(spark, self._parts(spark, published_inputs(spark, self._versions)))
        return rows.select(*self.columns.names, F.size(ARRIVED).cast("bigint").alias("states"))
