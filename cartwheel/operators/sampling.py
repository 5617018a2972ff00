"""Reproducible splits and samples keyed on a seeded hash, independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.hashing import seeded_bucket
from cartwheel.operators.ranking import global_index


def split_side(keys: Sequence[str], train_fraction: float = 0.8, seed: int = 42) -> Column:
    """'train' when the key's seeded bucket mod 100 is below ``100 * train_fraction``."""
    cut = int(round(train_fraction * 100))
    bucket = seeded_bucket(seed, *keys)
    return F.when(F.pmod(bucket, F.lit(100)) < cut, F.lit("train")).otherwise(F.lit("test"))


def split_random(df: DataFrame, keys: Sequence[str], train_fraction: float = 0.8,
                 seed: int = 42, side_col: str = "side") -> DataFrame:
    """Tag each row with its side of a reproducible 80/20 split (a column, not two
    frames, so both sides come from one scan)."""
    return df.withColumn(side_col, split_side(keys, train_fraction, seed))


def split_by_time(df: DataFrame, col: str, boundary: str, side_col: str = "side") -> DataFrame:
    """'train' for rows whose ``col`` is before ``boundary``, else 'test'."""
    before = F.col(col) < F.lit(boundary).cast(df.schema[col].dataType)
    return df.withColumn(side_col, F.when(before, F.lit("train")).otherwise(F.lit("test")))


def sample_exact(df: DataFrame, keys: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the smallest seeded hashes,
    ties by key.  The same rows come out however the input is partitioned, and no task
    holds the whole sample."""
    numbered = global_index(df.withColumn("_h", seeded_bucket(seed, *keys)),
                            [F.col("_h").asc()] + [F.col(k).asc() for k in keys], "_i")
    return numbered.filter(F.col("_i") < n).drop("_h", "_i")
