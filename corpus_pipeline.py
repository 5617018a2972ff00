"""A training corpus from raw documents: the stages in order, each stored before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, jobs, language_id, mixing, simhash, token_blocks
from cartwheel.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    model = language_id.fit_languages(docs)
    found = language_id.with_language(docs, model, result_col="_language")
    return found.filter("_language.accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, jobs.NEAR_SHINGLE, jobs.NEAR_RADIUS)
    copies = groups.filter("id != component_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away benchmark items."""
    found = decontamination.with_leaks(docs, jobs.table(spark, sf_dir, "benchmark"), result_col="_leaks")
    return found.filter(F.size("_leaks") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents taken twice appear twice."""
    return mixing.take_mix(docs, jobs.source_weights(docs), budget_share=1.5, repeats=2)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token shards; returns the place of each document in them."""
    return token_blocks.read_token_shards(token_blocks.write_token_shards(docs, jobs.tokenizer_file()))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
