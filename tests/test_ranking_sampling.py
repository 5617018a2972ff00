"""Distributed numbering, splits and samples against brute-force versions."""

import hashlib
import random

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from cartwheel.operators.ranking import global_index, index_ids
from cartwheel.operators.sampling import sample_exact, split_random


def test_global_index_is_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"k{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(13)
    got = global_index(df, [F.col("v").desc(), F.col("k").asc()], "i", num_partitions=5)
    got = sorted((r["i"], r["v"], r["k"]) for r in got.collect())
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [g[0] for g in got] == list(range(len(rows)))
    assert [(g[1], g[2]) for g in got] == want


def test_global_index_of_empty_input(spark):
    df = spark.createDataFrame([], "v int")
    assert global_index(df, [F.col("v")]).count() == 0


def test_index_ids_matches_string_indexer(spark):
    rng = random.Random(3)
    # Ties in frequency are common here; nulls are skipped.
    keys = [rng.choice(["a", "b", "B", "c", "é", "z", None]) for _ in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    ours = {r["k"]: r["idx"] for r in index_ids(df, "k").collect()}
    model = StringIndexer(inputCol="k", outputCol="i", handleInvalid="skip").fit(df)
    theirs = {label: i for i, label in enumerate(model.labels)}
    assert ours == theirs


def _bucket(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def test_split_matches_md5_rule_and_ignores_partitioning(spark):
    keys = [f"cust-{i}" for i in range(3000)] + ["ü-unicode", "with:colon"]
    df = spark.createDataFrame([(k,) for k in keys], "customer_id string")
    a = {r[0]: r[1] for r in split_random(df.repartition(7), ["customer_id"]).collect()}
    b = {r[0]: r[1] for r in split_random(df.coalesce(1), ["customer_id"]).collect()}
    assert a == b
    assert a == {k: "train" if _bucket(42, k) % 100 < 80 else "test" for k in keys}


def test_sample_exact(spark):
    keys = [f"order-{i}" for i in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys], "order_id string").repartition(9)
    want = sorted(keys, key=lambda k: (_bucket(42, k), k))
    small = [r[0] for r in sample_exact(df, ["order_id"], 100).collect()]
    assert sorted(small) == sorted(want[:100])
    large = [r[0] for r in sample_exact(df, ["order_id"], 1200).collect()]
    assert sorted(large) == sorted(want[:1200])
    assert sample_exact(df, ["order_id"], 10**6).count() == len(keys)
