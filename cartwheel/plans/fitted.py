"""Models fitted once per session and input, shared by the jobs that use them.

A recommender, for instance, serves product_recommendations, its evaluation, the
exclude-seen variant and request serving; fitting it once keeps those consistent.  When
the raw tables change, the next job fits afresh.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import RLock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans.common import input_version

T = TypeVar("T")

#: By session, source and name: the version of the input and what was fitted on it.
_FITTED: dict[tuple[int, str, str], tuple[str, object]] = {}
_LOCK = RLock()


def shared(spark: SparkSession, source_dir: str, name: str, build: Callable[[], T]) -> T:
    key, version = (id(spark), source_dir.rstrip("/"), name), input_version(spark, source_dir)
    with _LOCK:
        if key in _FITTED and _FITTED[key][0] != version:
            _release(_FITTED.pop(key)[1])
        if key not in _FITTED:
            _FITTED[key] = version, build()
        return _FITTED[key][1]


def _release(value) -> None:
    """Unpersist the cached inputs a shared fit holds (DataFrames, directly or inside
    tuples and dataclasses)."""
    parts = value if isinstance(value, tuple) else (value,)
    for part in parts:
        if isinstance(part, DataFrame):
            part.unpersist()
        for attr in ("interactions",):
            held = getattr(part, attr, None)
            if isinstance(held, DataFrame):
                held.unpersist()


def forget_all() -> None:
    """Drop every shared model and release its cached inputs, so the next job fits
    afresh."""
    with _LOCK:
        for _, value in _FITTED.values():
            _release(value)
        _FITTED.clear()
