"""Gradient-boosted chance that a buyer orders again soon."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.models.boosting import boosting_rows
from cartwheel.operators.repeats import BOUGHT_AGAIN, BUYER, CLICK_FEATURES, ORDER_FEATURES

PROBABILITY = "repeat_probability"


def fit_repeats(history: DataFrame, max_iter: int = 20, max_depth: int = 5, seed: int = 42) -> PipelineModel | None:
    """Fit on buyers whose ``bought_again`` is known; None without any."""
    if history.isEmpty():
        return None
    rows = boosting_rows(history).withColumn(BOUGHT_AGAIN, F.col(BOUGHT_AGAIN).cast("double")).sortWithinPartitions(BUYER)
    return Pipeline(stages=[
        VectorAssembler(inputCols=[*ORDER_FEATURES, *CLICK_FEATURES], outputCol="features"),
        GBTClassifier(labelCol=BOUGHT_AGAIN, maxIter=max_iter, maxDepth=max_depth, seed=seed),
    ]).fit(rows)


def score_repeats(model: PipelineModel | None, history: DataFrame) -> DataFrame:
    """Each buyer's chance to order again, null without a model, next to what happened."""
    if model is None:
        scored, chance = history, F.lit(None).cast("double")
    else:
        scored, chance = model.transform(history), vector_to_array("probability")[1]
    return scored.select(BUYER, chance.alias(PROBABILITY), BOUGHT_AGAIN)
