"""Replacing stored tables and models without disturbing whoever reads them.

Every version is saved in a folder of its own and published by one appended row afterwards,
so a reader finds a whole version or the one before it.  Earlier folders stay; remove them by
a retention rule of the storage once nobody reads them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG = "folder string, input_version string, saved_at long"


def publish(spark: SparkSession, path: str, save: Callable[[str], None], input_version: str = "") -> str:
    """Let ``save`` write to a new folder below ``path``, then make that the newest version.
    ``input_version`` notes what it was made from.  Returns the folder."""
    saved_at = time.time_ns()
    folder = f"{path}/version-{saved_at}-{uuid.uuid4().hex[:8]}"
    save(folder)
    announce(spark, path, folder, input_version, saved_at)
    return folder


def announce(spark: SparkSession, path: str, folder: str, input_version: str = "", saved_at: int | None = None) -> None:
    """Make a folder the newest version below ``path``; it may have been that before."""
    saved_at = time.time_ns() if saved_at is None else saved_at
    row = {"folder": folder, "input_version": input_version, "saved_at": saved_at}
    (spark.range(0, 1, 1, 1).select(*[F.lit(v).alias(c) for c, v in row.items()])
          .write.mode("append").parquet(f"{path}/published"))


def published_folder(spark: SparkSession, path: str, input_version: str | None = None) -> str | None:
    """Folder of the newest published version, if asked of those made from that input."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{path}/published")
    except AnalysisException:
        return None
    if input_version is not None:
        log = log.filter(F.col("input_version") == input_version)
    return log.agg(F.max_by("folder", "saved_at")).first()[0]


def published_inputs(spark: SparkSession, path: str) -> dict[str, str]:
    """Folders of all published versions by what they were made from, oldest first."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{path}/published").collect()
    except AnalysisException:
        return {}
    return {r["input_version"]: r["folder"] for r in sorted(log, key=lambda r: r["saved_at"])}
