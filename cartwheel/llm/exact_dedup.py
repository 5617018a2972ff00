"""Exact deduplication by progressive refinement, with SQL functions only.

Texts can only be equal if their lengths are, and then only if their beginnings are.
Lengths and hashes of short prefixes are narrow columns; only rows that share both with
another row are compared by the hash of the whole text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored

PREFIX_CHARS = 64


def fold_ascii(text: Column) -> Column:
    """The form in which texts are compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the compared form in UTF-8."""
    return F.sha2(fold_ascii(text), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", every_digest: bool = False) -> DataFrame:
    """One row per document: id, keep_id (largest id among equal texts), group_size, kept.

    Null counts as an empty text, and all empty texts are equal.  Of rows that repeat an
    id within a group, all with the largest id are kept, since ids name documents.  Rows
    with a null id are kept only where the whole group has none.  Extra columns are
    ignored.  An empty table gives an empty result.

    ``every_digest`` adds ``digest``, the text's SHA-256, which otherwise only texts that may
    have an equal need.

    One large group of copies costs one partial row per task when counted; the counts come
    back through joins, which adaptive execution splits where a key is hot.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = stored(docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).alias("length"),
        F.xxhash64(fold_ascii(F.substring(text, 1, PREFIX_CHARS))).alias("prefix")), "dedup-keys")
    by_prefix = keys.groupBy("length", "prefix").agg(F.count("*").alias("n")).filter("n > 1")
    alike = stored(keys.join(by_prefix.select("length", "prefix"), ["length", "prefix"], "left_semi")
                       .select(F.col("id").alias("alike_id")).distinct(), "dedup-alike")
    same_id = F.col("id").eqNullSafe(F.col("alike_id"))

    full = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digest = text_digest(F.col("text")).alias("digest")
    if every_digest:
        rows = stored(full.select("id", digest), "dedup-digests")
        hashed, single = rows.join(alike, same_id, "left_semi"), rows.join(alike, same_id, "left_anti")
    else:
        hashed = stored(full.join(alike, same_id, "left_semi").select("id", digest), "dedup-digests")
        single = keys.join(alike, same_id, "left_anti").select("id", F.lit(None).cast("string").alias("digest"))
    groups = hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    found = (hashed.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
                   .union(single.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"))
                   .withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id"))))
    return found.select("id", "keep_id", "group_size", "kept", *["digest"] * every_digest)
