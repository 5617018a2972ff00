"""Batch-at-a-time merges: daily clickstream landings into silver and the gold matrix.

Without a transactional table format, a merge by key is expressed as an insert-only
write into the batch's own date partitions:

* rows of a batch are cleaned, reduced to one per ``event_id`` (its earliest landing)
  and anti-joined with the event ids stored for *earlier* dates (partition pruning
  keeps that scan to what precedes the batch);
* the result replaces exactly the batch's date partitions (dynamic partition
  overwrite), so applying a batch again writes the same files and changes nothing;
* a small log records the batches applied with their raw row counts, so reruns skip them,
  and a day of which more has landed since is merged again, whole;
* pending days next to each other are caught up in a single merge, which the
  earliest-landing rule makes identical to applying them day by day.

The gold matrix is kept the same way: sums of purchases plus one delta partition of
summed event weights per landing date; its current state is the per-pair sum.

Both remember the raw files they have seen.  A run without new files reads no old rows, and
one with new files looks only at the landing dates in those.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cartwheel.operators.cleaning import clean_clickstream
from cartwheel.operators.interactions import MATRIX_KEYS, event_weight, interaction_strength
from cartwheel.operators.transactions import purchase_events
from cartwheel.sources.tables import store_columns
from cartwheel.streaming.ingest import no_events

BATCH_DATE = "batch_date"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet table is stored at ``path`` (resolving its schema runs no job)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _write_partitions(df: DataFrame, path: str) -> None:
    """Replace only the date partitions present in ``df``.

    The rebalance hint lets adaptive execution cluster rows by date while splitting
    large dates over several tasks, so a multi-day backfill writes a few files per date
    instead of one per task and date.
    """
    (df.hint("rebalance", BATCH_DATE).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_DATE).parquet(path))


FILE = ["path", "length", "modified"]


def _in_files(paths: list[str]) -> Column:
    """Whether a row comes from one of these files; scans skip all others."""
    return F.col("_metadata.file_path").isin(paths)


def _unlike(files: DataFrame, others: DataFrame) -> list[str]:
    """Paths of ``files`` that ``others`` doesn't list, or lists with another length or time."""
    return [r["path"] for r in files.join(others.select(FILE), FILE, "left_anti").select("path").distinct().collect()]


@dataclass(frozen=True)
class PurchaseSums:
    """Purchase weights per person and product, added up as raw files arrive.

    A run stores its sums and the list of its files in a folder of its own; one appended row
    then makes it count.  ``generation`` grows when everything is summed anew.
    """

    root: str

    def _runs(self, spark: SparkSession) -> tuple[int, list[str]]:
        """The newest generation and the folders of its runs."""
        path = f"{self.root}/runs"
        rows = spark.read.parquet(path).collect() if _exists(spark, path) else []
        newest = max((r["generation"] for r in rows), default=0)
        return newest, [r["folder"] for r in rows if r["generation"] == newest]

    def _store(self, purchases: DataFrame, files: DataFrame | None, generation: int) -> None:
        spark, folder = purchases.sparkSession, f"{self.root}/run-{uuid.uuid4().hex}"
        interaction_strength(purchases).write.parquet(f"{folder}/sums")
        if files is not None:
            files.write.parquet(f"{folder}/files")
        spark.createDataFrame([(generation, folder)], "generation long, folder string") \
             .coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def replace(self, purchases: DataFrame, files: DataFrame | None = None) -> None:
        """Start again from these purchase signals."""
        self._store(purchases, files, self._runs(purchases.sparkSession)[0] + 1)

    def refresh(self, tables: dict[str, DataFrame], files: dict[str, DataFrame]) -> bool:
        """Take in what has changed in the raw tables; False if nothing has.

        New files add the purchases that need at least one of their rows.  If a file has gone
        or changed, everything is summed anew.
        """
        names = ("store_orders", "order_items", "customers")
        spark = tables["store_orders"].sparkSession
        listed = files[names[0]].union(files[names[1]]).union(files[names[2]])
        generation, runs = self._runs(spark)
        logs = [f"{r}/files" for r in runs if _exists(spark, f"{r}/files")]
        known = spark.read.parquet(*logs) if logs else None
        if known is None or _unlike(known, listed):
            self.replace(purchase_events(*(tables[n] for n in names)), listed)
            return True
        new = _unlike(listed, known)
        if not new:
            return False
        (orders, items, people), fresh = (tables[n] for n in names), _in_files(new)
        added = (purchase_events(orders.filter(fresh), items, people)
                 .union(purchase_events(orders.filter(~fresh), items.filter(fresh), people))
                 .union(purchase_events(orders.filter(~fresh), items.filter(~fresh), people.filter(fresh))))
        self._store(added, listed.filter(F.col("path").isin(new)), generation)
        return True

    def current(self, spark: SparkSession) -> DataFrame:
        """Sums of all runs, a pair once per run."""
        return spark.read.parquet(*(f"{r}/sums" for r in self._runs(spark)[1]))


@dataclass(frozen=True)
class ClickstreamMerge:
    """Silver clickstream kept current by merging landing batches by ``event_id``.

    ``root`` holds the merged table (``events``), the matrix deltas (``matrix``) and
    the log of applied batches (``log``).
    """

    root: str

    @property
    def events_path(self) -> str:
        return f"{self.root}/events"

    @property
    def matrix_path(self) -> str:
        return f"{self.root}/matrix"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def files_path(self) -> str:
        return f"{self.root}/files"

    @property
    def purchases(self) -> PurchaseSums:
        return PurchaseSums(f"{self.matrix_path}/purchases")

    def applied(self, spark: SparkSession) -> set[tuple]:
        """(first_date, last_date, raw rows) of every batch as it was applied."""
        if not _exists(spark, self.log_path):
            return set()
        return {tuple(r) for r in spark.read.parquet(self.log_path)
                                      .select("first_date", "last_date", "raw_rows").collect()}

    def merge(self, batch: DataFrame, first_date, has_target: bool) -> None:
        """Insert the batch's events whose id is not stored for an earlier date.

        Within the batch each event keeps its earliest landing (a partial aggregate with
        ``min_by``), so a batch spanning several days inserts exactly what applying
        those days one after another would.
        """
        spark = batch.sparkSession
        landed = clean_clickstream(batch).withColumn(BATCH_DATE, F.to_date("ingested_at"))
        cols = [c for c in landed.columns if c != "event_id"]
        clean = (landed.groupBy("event_id")
                 .agg(F.min_by(F.struct(*cols), "ingested_at").alias("_first"))
                 .select("event_id", *[F.col(f"_first.{c}").alias(c) for c in cols]))
        if has_target:
            earlier = (spark.read.parquet(self.events_path)
                       .filter(F.col(BATCH_DATE) < F.lit(first_date)).select("event_id"))
            clean = clean.join(earlier, "event_id", "left_anti")
        _write_partitions(clean, self.events_path)

    def inserted(self, spark: SparkSession, first_date, last_date) -> DataFrame:
        """Rows stored by the batch covering ``first_date`` .. ``last_date``."""
        day = F.col(BATCH_DATE)
        return spark.read.parquet(self.events_path).filter(
            (day >= F.lit(first_date)) & (day <= F.lit(last_date)))

    def update_matrix(self, inserted: DataFrame) -> None:
        """Add the inserted events' weights to the gold matrix as per-date deltas."""
        scored = inserted.select(*MATRIX_KEYS, BATCH_DATE, event_weight().alias("score"))
        delta = scored.groupBy(*MATRIX_KEYS, BATCH_DATE).agg(
            F.sum("score").cast("bigint").alias("interaction_strength"))
        _write_partitions(delta, f"{self.matrix_path}/events")

    def set_matrix_base(self, purchases: DataFrame) -> None:
        """Store the purchase part of the matrix (weighted purchase signals)."""
        self.purchases.replace(purchases)

    def apply(self, raw_events: DataFrame, batches: list[tuple], with_matrix: bool = False) -> None:
        """Merge batches that follow each other, whole, and log each one."""
        spark = raw_events.sparkSession
        first, last = batches[0][0], batches[-1][1]
        self.merge(batch_rows(raw_events, first, last), first, _exists(spark, self.events_path))
        if with_matrix:
            self.update_matrix(self.inserted(spark, first, last))
        spark.createDataFrame(batches, "first_date date, last_date date, raw_rows long") \
             .coalesce(1).write.mode("append").parquet(self.log_path)

    def apply_all(self, raw_events: DataFrame, grain: str = "day", with_matrix: bool = False) -> int:
        """Apply every landing batch of ``raw_events`` that is not logged with its present
        number of rows; returns how many were applied."""
        done = self.applied(raw_events.sparkSession)
        runs: list[list[tuple]] = []
        previous_pending = False
        for batch in landing_batches(raw_events, grain):
            pending = batch not in done
            if pending and previous_pending:
                runs[-1].append(batch)
            elif pending:
                runs.append([batch])
            previous_pending = pending
        for run in runs:
            self.apply(raw_events, run, with_matrix)
        return sum(map(len, runs))

    def apply_files(self, raw_events: DataFrame, files: DataFrame, with_matrix: bool = False) -> int:
        """Apply the landing days that files not seen before touch; returns how many changed."""
        spark = raw_events.sparkSession
        new = _unlike(files, spark.read.parquet(self.files_path)) if _exists(spark, self.files_path) else None
        if new == []:
            return 0
        day = F.to_date("ingested_at")
        landed = raw_events if new is None else raw_events.filter(_in_files(new))
        first, last = landed.agg(F.min(day), F.max(day)).first()
        changed = self.apply_all(batch_rows(raw_events, first, last), "day", with_matrix) if first else 0
        (files if new is None else files.filter(F.col("path").isin(new))).write.mode("append").parquet(self.files_path)
        return changed

    def events(self, spark: SparkSession) -> DataFrame:
        store_columns(no_events(spark), self.events_path, [BATCH_DATE])
        return spark.read.parquet(self.events_path).withColumn(BATCH_DATE, F.col(BATCH_DATE).cast("date"))

    def matrix(self, spark: SparkSession) -> DataFrame:
        """Current matrix: purchases plus every applied delta, summed per pair."""
        union = self.purchases.current(spark)
        if _exists(spark, f"{self.matrix_path}/events"):
            deltas = spark.read.parquet(f"{self.matrix_path}/events").drop(BATCH_DATE)
            union = union.unionByName(deltas)
        return union.groupBy(*MATRIX_KEYS).agg(
            F.sum("interaction_strength").cast("bigint").alias("interaction_strength"))


def landing_batches(raw_events: DataFrame, grain: str = "month") -> list[tuple]:
    """Consecutive landing-date ranges covering the raw events, oldest first, with their rows.

    Every range holds whole landing days; ``grain`` ('day', 'week' or 'month') sets how
    many days a backfill applies at a time.  Only one row per range reaches the driver.
    """
    day = F.to_date("ingested_at")
    period = day if grain == "day" else F.date_trunc(grain, day).cast("date")
    ranges = (raw_events.groupBy(period.alias("p"))
              .agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.count("*").alias("raw_rows"))
              .orderBy("p").collect())
    return [(r["first_date"], r["last_date"], r["raw_rows"]) for r in ranges]


def batch_rows(raw_events: DataFrame, first_date, last_date) -> DataFrame:
    """Rows that landed from ``first_date`` to ``last_date``; the bounds reach the scan."""
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (first_date, last_date + dt.timedelta(days=1)))
    return raw_events.filter((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
