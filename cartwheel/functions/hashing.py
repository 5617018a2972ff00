"""Seeded hashes used for reproducible splits and samples.

A row's side depends only on its key, never on partitioning or row order, unlike
``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_bucket(seed: int, *keys: Column | str) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:' + keys joined by ':')."""
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, key in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(key) if isinstance(key, str) else key)
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def stand_in_id(key: Column | str) -> Column:
    """Stable 32-hex-digit stand-in identifier derived from a key (its MD5 digest)."""
    return F.md5(F.col(key) if isinstance(key, str) else key)
