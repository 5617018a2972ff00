"""Gradient-boosted regressors of weekly revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features of the weekly back-test model (the same week's line count included).
BACKTEST_FEATURES = ("week_of_year", "total_orders")

#: Features of the ahead-forecast model, all known ``horizon`` weeks in advance.
AHEAD_FEATURES = ("week_of_year", "revenue_lag", "lines_lag")


def fit_regressor(train: DataFrame, features: Sequence[str], label: str,
                  max_iter: int = 50, max_depth: int = 5, step: float = 0.1,
                  bins: int = 32, seed: int = 42, partitions: int | None = 1) -> PipelineModel:
    """Fit ``label`` on ``features`` over training rows with a label and no null feature.

    Weekly series have one row per calendar week, so their size is set by the time span
    and never by data volume; by default they are fitted from a single partition, which
    spares boosting one task per partition for each of its many small jobs.  Pass
    ``partitions=None`` to keep the input's partitioning.
    """
    kept = train.filter(F.col(label).isNotNull())
    if partitions:
        kept = kept.coalesce(partitions)
    for c in features:
        kept = kept.filter(F.col(c).isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        GBTRegressor(labelCol=label, featuresCol="features", maxIter=max_iter,
                     maxDepth=max_depth, stepSize=step, maxBins=bins, seed=seed),
    ])
    return pipeline.fit(kept)


def predict(model: PipelineModel, rows: DataFrame, output: str = "prediction") -> DataFrame:
    out = model.transform(rows).drop("features")
    return out.withColumnRenamed("prediction", output) if output != "prediction" else out
