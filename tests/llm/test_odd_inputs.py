"""Repeated and null ids, clashing columns and tables without rows or findings.

All texts, links and credentials here are made up for the tests.
"""

import hashlib
import random
import string

from pyspark.sql import functions as F

from cartwheel.llm import decontamination, exact_dedup, jobs, language_id, mixing, secret_scan, toxicity, url_filter, warc


def prose(rng, n):
    return " ".join("".join(rng.choices("aeiou" + "tnsr" * 2, k=rng.randint(2, 9))) for _ in range(n))


def test_mix_keeps_columns_of_any_name(spark):
    names = ["doc_id", "text", "source", "end_pass", "end_place", "_copy", "_source", "row", "weight", "target"]
    rows = [(i % 30 if i else None, f"w{i} " * 20, "s" if i % 3 else None, *[i] * 7) for i in range(60)]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} {'string' if n in ('text', 'source') else 'long'}" for n in names))
    taken = mixing.take_mix(docs, jobs.source_weights(docs))
    assert taken.columns == names and taken.exceptAll(docs.union(docs)).count() == 0
    plan = mixing.plan_mix(docs, jobs.source_weights(docs))
    assert plan.count() == docs.count() and taken.count() == plan.agg(F.sum("copies")).first()[0]


def test_exact_duplicates_of_repeated_and_null_ids(spark):
    rows = [(1, "Aa"), (1, "aa"), (1, "other"), (2, "AA"), (None, "aa"), (None, "alone"), (None, "x"), (None, "x"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1))
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").lower(), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = exact_dedup.exact_duplicates(docs, every_digest=True)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()), key=str) == sorted((w[:4] for w in want), key=str)


def test_archives_of_repeated_and_null_keys(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (None, "lost")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("http://x.example/")).withColumn("sha1", F.lit(0))
    found = warc.reassemble(warc.read_archives(warc.write_archives(pages, "page_id", "url", "html"))).collect()
    kinds = {r["record_id"]: (r["warc_type"], r["refers_to"], r["payload"]) for r in found}
    kept = max("bc", key=lambda t: hashlib.sha1(t.encode()).hexdigest()).encode()
    assert len(found) == 3 and kinds == {"urn:capture:1": ("revisit", "urn:capture:2", None), "urn:capture:2": ("response", None, b"a"),
                                         "urn:capture:3": ("response", None, kept)}
    for r in found:  # digests as a plain reader computes them
        if r["payload"] is not None:
            assert r["payload_digest"] == r["declared_digest"] == warc.base32_sha1(bytes(r["payload"]))


def test_captures_match_a_scan_of_all_entries(spark):
    rng = random.Random(2)
    hosts = ["a.example", "b.a.example", "c.example", "x.c.example"]
    time = lambda: f"2023-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d} 10:00:00"
    entries = [(rng.choice(hosts), rng.choice(["block", "allow", "remove", "typo", None]), time()) for _ in range(40)]
    captures = [(rng.choice([None, *range(20)]), f"http://{rng.choice(hosts)}/p", rng.choice([time(), time(), None])) for _ in range(200)]

    def kept(url, at):
        labels = url.split("/")[2].split(".")
        for i in range(len(labels)):
            past = [(t, -url_filter.ACTIONS.index(a), a) for d, a, t in entries
                    if d == ".".join(labels[i:]) and a in url_filter.ACTIONS and at and t <= at]
            if past and max(past)[2] != "remove":
                return max(past)[2] != "block"
        return True

    entry_rows = spark.createDataFrame(entries, "domain string, action string, at string")
    capture_rows = spark.createDataFrame(captures, "page_id long, url string, at string")
    found = url_filter.filter_captures(capture_rows.withColumn("fetched_at", F.to_timestamp("at")).withColumn("host", F.lit("clash")),
                                       entry_rows.withColumn("listed_at", F.to_timestamp("at")))
    assert sorted((str(r["id"]), r["kept"]) for r in found.collect()) == sorted((str(i), kept(u, at)) for i, u, at in captures)


def scan(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    candidates = secret_scan.find_candidates(docs)
    dictionary = secret_scan.corpus_dictionary(docs)
    return secret_scan.judge(secret_scan.fit_secrets(secret_scan.label_by_name(candidates), dictionary), candidates, dictionary)


def test_secrets_without_a_name_are_found(spark):
    rng = random.Random(9)
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(30, 44)))
    link = lambda: "/".join(prose(rng, 6).split())
    rows = [(i, f'{prose(rng, 20)} api_key = "{key()}" {prose(rng, 9)} {link()} {prose(rng, 9)}', "web") for i in range(150)]
    planted = {1000 + i: key() for i in range(60)}
    harmless = {2000 + i: key() for i in range(60)}
    rows += [(i, f"{prose(rng, 9)} {k} {prose(rng, 9)} {link()}", "web") for i, k in planted.items()]
    rows += [(i, f"{prose(rng, 9)} checksum {k} {prose(rng, 9)}", "web") for i, k in harmless.items()]
    flagged = {(r["id"], r["value_sha256"]) for r in scan(spark, rows).filter("is_secret").collect()}
    of = lambda keys: {(i, hashlib.sha256(k.encode()).hexdigest()) for i, k in keys.items()}
    assert len(of(planted) & flagged) >= 0.9 * len(planted)
    assert len(of(harmless) & flagged) <= 0.1 * len(harmless)
    assert len([f for f in flagged - of(planted) - of(harmless) if f[0] >= 1000]) <= 3  # links


def test_scan_without_secrets_or_candidates(spark):
    assert scan(spark, []).count() == 0
    assert scan(spark, [(1, "short words only", None), (None, None, None), (1, "", "x")]).count() == 0
    found = scan(spark, [(1, "plain " + "w" * 30, "x")] * 2)  # nothing tells what a secret looks like
    assert [r["is_secret"] for r in found.collect()] == [False, False]


def test_results_replace_columns_and_repeated_rows_are_alike(spark):
    rng = random.Random(1)
    text = prose(rng, 40)
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, "a"), (2, None, None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    found = language_id.with_language(docs, model, result_col="lang").collect()
    assert [r["lang"]["lang"] for r in found] == ["a", "a", "a", "und"]
    benchmark = spark.createDataFrame([(7, text), (7, text), (8, None)], "item_id long, text string")
    leaks = decontamination.with_leaks(docs, benchmark, result_col="lang").collect()
    assert [{x["item_id"] for x in r["lang"]} for r in leaks] == [{7}, {7}, {7}, set()]
    labelled = docs.withColumn("toxic", F.lit(0))
    scores = docs.select(toxicity.toxicity(toxicity.fit_toxicity(docs, labelled), F.col("text")).alias("lang")).collect()
    assert len({r["lang"] for r in scores[:3]}) == 1 and all(0 <= r["lang"] < 0.5 for r in scores)


def test_few_long_texts_fill_a_language_dictionary(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(prose(rng, 20_000), "a"), ("kurz", "b")], "text string, lang string")
    sizes = {k: len(v) for k, v in language_id.fit_languages(docs).dictionaries.items()}
    assert sizes == {"a": language_id.DICTIONARY_BYTES, "b": 5}
