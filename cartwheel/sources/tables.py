"""Catalog tables of the silver and gold layers, stored under one root folder.

Each write goes to a new folder below ``<root>/<layer>/<table>``.  Only when it is complete
does the catalog's ``<layer>.<table>``, a view, turn to it, so a rewrite never takes files away
from somebody who reads the table.  Later sessions find the newest version by path.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.versions import publish, published_folder

#: Marks the copies, inside the files, of text columns by which a table is partitioned.
EXACT_PREFIX = "exact_"
#: Folder value of nulls in a partitioned table.
NO_ROWS = "__HIVE_DEFAULT_PARTITION__"



def store_columns(df: DataFrame, folder: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Make a partitioned table readable while it has no rows: an empty file, in the partition
    of nulls unless that exists, holds the columns of ``df``."""
    null_partition = "/".join([folder, *(f"{c}={NO_ROWS}" for c in partition_by)])
    df.limit(0).drop(*partition_by).write.format(fmt).mode("ignore").save(null_partition)


@dataclass(frozen=True)
class Lakehouse:
    """Where a build keeps its tables.  ``root`` must be shared storage on a cluster."""

    root: str
    fmt: str = "parquet"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def ensure_layer(self, spark: SparkSession, layer: str) -> None:
        """Create the layer's namespace if it is missing."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")

    def write_table(self, df: DataFrame, layer: str, table: str,
                    partition_by: str | list[str] | None = None) -> None:
        """Replace the table's rows and columns with ``df`` (optionally partitioned)."""
        spark, cols = df.sparkSession, [partition_by] if isinstance(partition_by, str) else list(partition_by or [])

        def save(folder: str) -> None:
            if not cols:
                df.write.format(self.fmt).save(folder)
                return
            # Folder names can't tell empty text from null, so the files hold such columns too.
            exact = df.withColumns({EXACT_PREFIX + c: F.col(c) for c in cols if dict(df.dtypes)[c] == "string"})
            # Cluster rows by partition value (large values split over several tasks)
            # so each partition folder gets a few files rather than one per task.
            exact.hint("rebalance", *cols).write.format(self.fmt).partitionBy(*cols).save(folder)
            store_columns(exact, folder, cols, self.fmt)

        self.show(spark, layer, table, publish(spark, self.path(layer, table), save))

    def show(self, spark: SparkSession, layer: str, table: str, folder: str, hidden: Sequence[str] = ()) -> None:
        """Let the catalog's ``layer.table`` read the files in ``folder``, less ``hidden`` columns."""
        self.ensure_layer(spark, layer)
        found = spark.read.format(self.fmt).load(folder).columns
        exact = [c.removeprefix(EXACT_PREFIX) for c in found if c.startswith(EXACT_PREFIX)]
        plain = [c for c in found if not c.startswith(EXACT_PREFIX) and c not in (*exact, *hidden)]
        columns = [f"`{c}`" for c in plain] + [f"`{EXACT_PREFIX}{c}` AS `{c}`" for c in exact]
        spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{table}` AS SELECT {', '.join(columns)} FROM {self.fmt}.`{folder}`")

    def _shows(self, spark: SparkSession, layer: str, table: str, folder: str) -> bool:
        """Whether the catalog's view of this name reads ``folder``, not another version or source."""
        if not spark.catalog.tableExists(f"{layer}.{table}"):
            return False
        text = spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{table}`").filter("col_name = 'View Text'").first()
        return text is not None and text["data_type"].endswith(f"`{folder}`")

    def read_table(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """The newest version of a stored table by its catalog name, which is set first if this
        session doesn't know it yet or has another source's table there."""
        folder = published_folder(spark, self.path(layer, table))
        if folder is None:
            raise ValueError(f"{layer}.{table} has not been stored below {self.root}")
        self.ensure_layer(spark, layer)
        if not self._shows(spark, layer, table, folder):
            self.show(spark, layer, table, folder)
        return spark.read.table(f"{layer}.{table}")


def write_tables(lake: Lakehouse, tables: list[tuple], max_parallel: int = 4) -> None:
    """Write independent tables concurrently: ``(df, layer, table, partition_by)`` each.

    Each write is its own Spark job, submitted from its own thread, so the scheduler
    can run one job's final stage while another's first stage still has work.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        for future in [pool.submit(lake.write_table, *spec) for spec in tables]:
            future.result()


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header, replacing the folder.

    Nulls become empty fields, times ``yyyy-MM-dd HH:mm:ss`` and doubles their shortest
    round-tripping text.  ``sources.raw.read_csv`` gives text back exactly: outer spaces,
    quotes, line breaks and the difference between empty and null.
    """
    (df.write.mode("overwrite")
       .options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
       .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
       .csv(path))


def sql_preview(spark: SparkSession, query: str, limit: int | None = None) -> DataFrame:
    """Run ad hoc SQL over stored tables; ``limit`` adds a preview cap."""
    df = spark.sql(query)
    return df.limit(limit) if limit is not None else df
