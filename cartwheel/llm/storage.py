"""Intermediate tables and binary files on storage that all executors share.

Everything goes below the session's checkpoint folder, each call to a new folder, so a
task that is run again after a lost executor never meets half-written files: only the
files that finished tasks report are read later.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet in use, below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet on shared storage and read it from there.

    Cuts lineage: later jobs reread the table instead of computing it again, also after
    executors are lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str):
    """The file system and inner path of a URI or absolute path, for use inside tasks."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def new_file(folder: str, suffix: str) -> str:
    """A name no other task or attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def one_task_per_row(files: DataFrame) -> DataFrame:
    """Deal rows that name large files to a task each; adaptive execution would judge them by
    their own size and read all files in one task."""
    return files.repartition(max(1, files.count()))
