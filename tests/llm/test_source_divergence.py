"""The source audit against reference SQL.  All texts are made up."""

import random

import duckdb
import pytest

from cartwheel.llm import source_divergence
from cartwheel.llm.source_divergence_sql import SOURCE_DIVERGENCE_SQL
from tests.conftest import source
from tests.compare import assert_same_rows, duck_rows, spark_rows

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def compare(spark, docs, con):
    found = source_divergence.audit_sources(docs)
    assert found.columns == COLUMNS
    got = spark_rows(found)
    assert_same_rows(got, duck_rows(con, SOURCE_DIVERGENCE_SQL, COLUMNS))
    return got


@pytest.mark.parametrize("tile", [7, 1 << 10])
def test_odd_texts_match_reference_sql(spark, monkeypatch, tile):
    monkeypatch.setattr(source_divergence, "TILE", tile)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 100)
    rng = random.Random(1)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)] + ["É", "é", "naïve", "B2B", "日本", "x y"]
    rows = [(i, " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 90))),
             rng.choice(["aa", "aa", "bb", None]), rng.choice(["s1", "s1", "s1", "s2", "s3", None]), 7) for i in range(400)]
    rows += [(900, None, "aa", "silent", 7), (901, "", "cc", "s1", 7), (902, "few words", "cc", "s2", 7), (903, "WA " * 5000, "aa", "s2", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert compare(spark, docs, con)
    assert source_divergence.audit_sources(docs.filter("false")).count() == 0


def test_whole_table_matches_reference_sql(spark):
    path = f"{source('sf0.01')}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    assert compare(spark, spark.read.parquet(path), con)
