"""The operators of this subpackage applied to a folder of tables.

Every job takes ``(spark, source_dir)``, reads its tables whole and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import (decontamination, exact_dedup, language_id, mixing, secret_scan, simhash, source_divergence,
                           token_blocks, toxicity, warc)
from cartwheel.llm.storage import stored

#: Words per shingle and most differing bits of linked fingerprints.
NEAR_SHINGLE, NEAR_RADIUS = 3, 3
TOXIC_FROM = 0.7


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, 3, ... for the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place - 1) % 3 + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, none more than twice."""
    docs = table(spark, source_dir, "documents")
    return (mixing.plan_mix(docs, source_weights(docs), budget_share=1.5, repeats=2)
                  .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, source_dir, "documents"), NEAR_SHINGLE, NEAR_RADIUS)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id", F.col("links").alias("equal_fingerprints"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that give away benchmark items, with the items and how much of each they hold."""
    docs = table(spark, source_dir, "documents")
    return (decontamination.with_leaks(docs, table(spark, source_dir, "benchmark"))
                           .filter(F.size("leaks") > 0).select("doc_id", F.explode("leaks").alias("leak"))
                           .select("doc_id", "leak.item_id", "leak.share"))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials and other long tokens in the documents, each with its chance to be a secret.

    Learns from a third of the documents, where credentials' names tell which values are secrets.
    """
    docs = table(spark, source_dir, "documents")
    dictionary = stored(secret_scan.corpus_dictionary(docs), "dictionary")
    candidates = stored(secret_scan.find_candidates(docs), "secret-candidates")
    model = secret_scan.fit_secrets(secret_scan.label_by_name(candidates.filter(fold("id", 3) == 0)), dictionary)
    return secret_scan.judge(model, candidates, dictionary).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    labels = table(spark, source_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.fit_toxicity(docs, docs.filter(~held_out).join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language_id.fit_languages(docs.filter(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.accepted")


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and describe what they hold.

    A revisit has the size and digest of the response it refers to.
    """
    pages = table(spark, source_dir, "pages")
    paths = warc.write_archives(pages, "page_id", "url", "html")
    records = warc.reassemble(warc.read_archives(paths), with_payload=False)
    page = lambda column: F.regexp_extract(column, r"(-?\d+)$", 1).cast("long")
    # Read once for both sides of the join below.
    found = stored(records.select(page("record_id").alias("page_id"), "warc_type", page("refers_to").alias("refers_to"),
                                  "payload_bytes", "payload_digest", "declared_digest", "complete"), "warc-records")
    sizes = (found.filter("warc_type = 'response'")
                  .select(F.col("payload_digest").alias("declared_digest"), F.col("payload_bytes").alias("bytes")))
    return (found.join(sizes, "declared_digest", "left")
                 .select("page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"),
                         F.coalesce("payload_digest", "declared_digest").alias("payload_digest"),
                         F.col("warc_type").alias("record_type"), "refers_to", "complete"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates of every document, and the digest by which its text is known."""
    found = exact_dedup.exact_duplicates(table(spark, source_dir, "documents"), every_digest=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token shards and describe each one from the files."""
    manifest = token_blocks.write_token_shards(table(spark, source_dir, "documents"), tokenizer_file())
    return token_blocks.read_token_shards(manifest)


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return source_divergence.audit_sources(table(spark, source_dir, "documents"), min_docs=30, top_terms=50)
