"""Session settings and shared storage locations.

Jobs never pick a machine-local folder: durable state (tables, models, stream
checkpoints, lineage checkpoints) lives under locations the cluster already shares,
read from the session's own settings.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Setting that overrides where this library stores its tables, models and stream state.
STORAGE_ROOT_KEY = "cartwheel.storage.root"

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove reliable checkpoint files once the DataFrames using them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  shuffle_partitions: int | None = None,
                  settings: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(settings or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def run_setting(spark: SparkSession, key: str, default: int) -> int:
    """A whole number that a run may set as ``cartwheel.<key>``, for jobs that have no such argument."""
    return int(_setting(spark, f"cartwheel.{key}") or default)


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """Root folder for this library's tables, models and stream state.

    Uses ``cartwheel.storage.root`` when set, else a folder inside the SQL warehouse,
    which a cluster keeps on shared storage.
    """
    root = _setting(spark, STORAGE_ROOT_KEY)
    return (root or f"{warehouse_dir(spark)}/cartwheel").rstrip("/")


def source_root(spark: SparkSession, source_dir: str) -> str:
    """Storage root dedicated to one folder of raw tables, so builds from different
    inputs never share state."""
    name = os.path.basename(source_dir.rstrip("/")) or "source"
    digest = hashlib.md5(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{storage_root(spark)}/{name}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it writes to.

    Uses the folder the cluster names in ``spark.checkpoint.dir``; only when that is
    unset does it fall back to a folder inside the shared SQL warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = _setting(spark, "spark.checkpoint.dir") or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()
