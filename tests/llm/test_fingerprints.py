"""Merkle trees of documents against the same trees built in Python.  All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cartwheel.llm import fingerprints

md5 = lambda s: hashlib.md5(s.encode()).hexdigest()


def paragraphs(text):
    return re.findall(fingerprints.PARAGRAPH, text or "")


def root(text):
    sections, open_section = [], []
    for p in map(md5, paragraphs(text)):
        open_section.append(p)
        if p.endswith(fingerprints.SECTION_END):
            sections.append(open_section)
            open_section = []
    if open_section or not sections:
        sections.append(open_section)
    return hashlib.sha256(" ".join(md5(" ".join(s)) for s in sections).encode()).hexdigest()


def compare(spark, pairs):
    trees = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", *(fingerprints.merkle_tree(F.col(c)).alias(f"{c}_tree") for c in "ab"))
    a, b = F.col("a_tree"), F.col("b_tree")
    return trees.select("a", "b", a["root"].alias("a_root"), b["root"].alias("b_root"), fingerprints.likeness(a, b).alias("near"),
                        fingerprints.first_change(a, b).alias("change")).collect()


def sentence(rng):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 8))) for _ in range(rng.randint(1, 25))) + rng.choice([".", "!\n", "\n\n", " "])


def test_trees_and_likeness_match_a_plain_version(spark):
    rng = random.Random(3)
    base = ["".join(sentence(rng) for _ in range(n)) for n in (1, 2, 5, 40, 300)]
    edits = [(t, t[:len(t) // 2] + "NEW WORDS HERE. " + t[len(t) // 2:]) for t in base]
    odd = [None, "", " ", "\n\n\n", "x" * 5000, "日本語。\nテスト", "a\r\nb", "word " * 40_000]
    pairs = [*edits, *zip(base, reversed(base)), *((t, base[3]) for t in odd), *zip(odd, odd), (None, "")]
    for r in compare(spark, pairs):
        assert (r["a_root"], r["b_root"]) == (root(r["a"]), root(r["b"]))
        p, q = paragraphs(r["a"]), paragraphs(r["b"])
        assert "".join(p) == (r["a"] or "")
        if p == q:
            assert (r["near"], r["change"]) == (1.0, None)
            continue
        same = next((i for i, (x, y) in enumerate(zip(p, q)) if x != y), min(len(p), len(q)))
        assert r["change"] == same
        exact = 1 - len(set(p) ^ set(q)) / max(1, len(set(p)) + len(set(q)))
        assert 0 <= r["near"] <= 1 and abs(r["near"] - exact) < 0.1


def test_an_edit_keeps_texts_close_and_others_apart(spark):
    rng = random.Random(4)
    texts = ["".join(sentence(rng) for _ in range(60)) for _ in range(20)]
    edited = [(t, t[:-len(t) // 3] + u[:len(t) // 3]) for t, u in zip(texts, texts[1:])]
    assert all(r["near"] > 0.5 for r in compare(spark, edited))
    assert all(r["near"] < 0.1 for r in compare(spark, list(zip(texts, texts[1:]))))
    assert compare(spark, []) == []
