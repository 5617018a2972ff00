"""Registering all models as numbered versions, and serving from the newest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from cartwheel.models import recommender as rs
from cartwheel.models.registry import ModelRegistry, Registration
from cartwheel.plans import common, demand, recommend
from cartwheel.streaming.replies import answer_stream, read_replies


def model_registry(spark: SparkSession, source_dir: str) -> ModelRegistry:
    return ModelRegistry(f"{common.lakehouse(spark, source_dir).root}/registry")
