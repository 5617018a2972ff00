"""Numbered model versions with a lasting history of their parameters and scores.

A model is saved in a folder of its own first.  One appended file then adds its entries to
the history and names that folder, so a version exists whole or not at all: a run that
stops midway leaves the previous version the latest.  One training run at a time may
register models.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

HISTORY = ("model_name string, version int, kind string, entry string, value double, "
           "folder string, input_version string")


@dataclass(frozen=True)
class Registration:
    """A saved model: its folder, and what its history keeps."""

    folder: str
    params: dict[str, float] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)


@dataclass(frozen=True)
class ModelRegistry:
    """``root`` must be shared storage on a cluster."""

    root: str

    def new_folder(self, model_name: str) -> str:
        return f"{self.root}/{model_name}/{uuid.uuid4().hex}"

    def history(self, spark: SparkSession) -> DataFrame:
        """All entries of all versions."""
        try:
            return spark.read.schema(HISTORY).parquet(f"{self.root}/history")
        except AnalysisException:  # nothing registered yet
            return spark.createDataFrame([], HISTORY)

    def latest(self, spark: SparkSession, model_name: str, input_version: str | None = None) -> tuple[int, str] | None:
        """Number and folder of the newest version, if asked of those fitted on that input."""
        found = self.history(spark).filter(F.col("model_name") == model_name)
        if input_version is not None:
            found = found.filter(F.col("input_version") == input_version)
        newest = found.agg(F.max(F.struct("version", "folder")).alias("v")).first()["v"]
        return None if newest is None else (newest["version"], newest["folder"])

    def register(self, spark: SparkSession, models: dict[str, Registration], input_version: str) -> DataFrame:
        """Publish saved models, each as the version after its latest; returns their entries."""
        rows = []
        for name, made in models.items():
            version = (self.latest(spark, name) or (0, ""))[0] + 1
            entries = ([("param", k, v) for k, v in made.params.items()]
                       + [("metric", k, v) for k, v in made.metrics.items()])
            rows += [(name, version, kind, entry, None if value is None else float(value), made.folder, input_version)
                     for kind, entry, value in entries]
        run = spark.createDataFrame(rows, HISTORY)
        run.coalesce(1).write.mode("append").parquet(f"{self.root}/history")
        return run.select("model_name", "version", "kind", "entry", "value")
