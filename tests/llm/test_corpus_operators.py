"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, links, labels and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cartwheel.llm import (components, decontamination, exact_dedup, jobs, language_id, mixing, secret_scan, simhash,
                           token_blocks, toxicity, url_filter, warc)

SYLLABLES = {"aa": "the and ing of ent ion er th".split(), "bb": "der die ung sch ich keit en zu".split()}


def sentence(rng, n, kind="aa"):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(5, 120)) for _ in range(150)]
    texts += [texts[0]] * 12 + [texts[1].upper(), texts[1] + " x", None, "", "  ", "é", "word " * 30_000, texts[2].replace(" ", "\n")]
    rows = [(i, t, "s%d" % (i % 4) if i % 7 else None, "extra") for i, t in enumerate(texts)]
    # Columns named like those that operators use inside.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5).cache()


def empty(docs):
    return docs.filter("doc_id < 0")


def reference_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs):
    got = {r["id"]: (r["fingerprint"] & (2**64 - 1), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {r["doc_id"]: reference_fingerprint(r["text"]) for r in docs.collect()}
    assert {k: v[0] for k, v in got.items()} == prints
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[a] > label[b]:
                    label[a], changed = label[b], True
    assert {k: v[1] for k, v in got.items()} == label
    assert simhash.near_duplicates(empty(docs)).count() == 0


def test_links_of_a_dense_cluster_keep_it_together(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 64)
    rng = np.random.default_rng(1)
    near = {int(a | b << 8) for a in range(64) for b in range(8)}  # chains of single-bit steps
    far = {int(x) for x in rng.integers(1 << 40, 1 << 62, 300)}
    rows = [(p, i) for i, p in enumerate(sorted(near | far))]
    found = components.connected_components(simhash.links_within(spark.createDataFrame(rows, "fingerprint long, id long"), 3))
    assert {r["id"]: r["component"] for r in found.collect()} == {i: 0 for p, i in rows if p in near}


def test_exact_duplicates(docs):
    got = {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    groups = {}
    for r in docs.collect():
        groups.setdefault((r["text"] or "").encode().lower(), []).append(r["doc_id"])
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    digest = {r[0]: r[1] for r in docs.select("doc_id", exact_dedup.text_digest(F.col("text"))).collect()}
    assert digest == {i: hashlib.sha256(t).hexdigest() for t, g in groups.items() for i in g}
    assert exact_dedup.exact_duplicates(empty(docs)).count() == 0


def test_mix_meets_its_targets(docs):
    even = docs.filter("length(text) < 5000")
    weights = jobs.source_weights(even)
    plan = mixing.plan_mix(even, weights).cache()
    sizes = {r["doc_id"]: len((r["text"] or "").split()) for r in even.collect()}
    assert {r["id"]: r["size"] for r in plan.collect()} == sizes
    per_source = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                            F.first("source_size").alias("size"), F.max("size").alias("longest")).collect()
    assert abs(sum(r["target"] for r in per_source) - 1.5 * sum(sizes.values())) < 1e-6
    for r in per_source:
        assert abs(r["taken"] - r["target"]) <= 2 * r["longest"] and r["target"] <= 2 * r["size"] + 1e-6
    again = mixing.plan_mix(even.repartition(3), weights)
    assert again.exceptAll(plan).count() == 0
    taken = mixing.take_mix(even, weights)
    assert taken.columns == even.columns
    assert {r[0]: r[1] for r in taken.groupBy("doc_id").count().collect()} == {r["id"]: r["copies"] for r in plan.collect() if r["copies"]}
    assert mixing.plan_mix(empty(docs), weights).count() == 0


def test_token_shards_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    start, want = 0, []
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_blocks.read_token_shards(token_blocks.write_token_shards(docs, jobs.tokenizer_file()))
    assert sorted(map(tuple, got.collect())) == want
    assert token_blocks.read_token_shards(token_blocks.write_token_shards(empty(docs), jobs.tokenizer_file())).count() == 0


def test_cached_encoding_equals_plain_encoding():
    from tokenizers import Tokenizer

    texts = ["", " ", "a  b", " \n\n x", "a\u00a0b \x1c c", "x <|endoftext|> y", "<|endoftext|>", "\t\tif x:\n    return  1  ", "Ġ ĠĠ a",
             "日本 語\u3000\u3000テ", "don't  we'll 'tis", "Größe, élan; ñ.\nNew", "a.b,c !? ...\n\n\nend", "x²y ½"]
    texts += [f"a {t.content} b{t.content}" for t in Tokenizer.from_file(jobs.tokenizer_file()).get_added_tokens_decoder().values()]
    encoder = token_blocks.WordCachedEncoder(jobs.tokenizer_file())
    plain = [Tokenizer.from_file(jobs.tokenizer_file()).encode(t, add_special_tokens=False).ids for t in texts]
    assert [list(map(int, ids)) for ids in encoder.encode(texts)] == plain


def test_language_by_compression(spark):
    rng = random.Random(2)
    rows = [(sentence(rng, 60, kind), kind) for kind in SYLLABLES for _ in range(120)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(sentence(rng, 80, kind), kind) for kind in SYLLABLES for _ in range(40)]
    tests += [(None, "und"), ("", "und"), ("123 -- 4", "und")]
    found = language_id.with_language(spark.createDataFrame(tests, "text string, lang string"), model)
    right = [(r["language"]["lang"] == r["lang"]) for r in found.collect()]
    assert sum(right) >= len(tests) - 2 and all(right[-3:])


def test_leaks_are_found_and_clean_text_is_not(spark):
    rng = random.Random(3)
    items = [sentence(rng, rng.randint(12, 50)) for _ in range(20)]
    around = lambda t: f"{sentence(rng, 50)} {t} {sentence(rng, 50)}"
    changed = items[1].split()
    changed[4] = "swapped"
    rows = [(0, around(items[0])), (1, around(" ".join(changed))), (2, around("")), (3, None), (4, ""), (5, items[2].upper())]
    rows += [(10 + i, sentence(rng, 100)) for i in range(200)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.with_leaks(documents, benchmark).filter("size(leaks) > 0").collect()
    assert {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found} == {0: [0], 1: [1], 5: [2]}
    assert decontamination.with_leaks(documents, benchmark.filter("false")).filter("size(leaks) > 0").count() == 0


def verbatim_leaks(spark, items, texts):
    """Ids of the items found in each text."""
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.with_leaks(documents, benchmark).collect()
    return {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in found}


def test_leaks_of_a_large_benchmark_are_found(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(6000)]
    items = [" ".join(rng.choices(words, k=rng.randint(15, 40))) for _ in range(1200)]
    texts = [" ".join([*rng.choices(words, k=40), items[i], *rng.choices(words, k=40)]) for i in range(100)]
    assert verbatim_leaks(spark, items, texts) == {i: {i} for i in range(100)}


@pytest.mark.parametrize("n_items", [40, 2000])
def test_items_with_every_fourth_word_replaced_are_found(spark, n_items):
    rng = random.Random(14)
    words = [f"w{i}" for i in range(5000)]
    text = lambda n: rng.choices(words, weights=range(len(words), 0, -1), k=n)
    items = [text(rng.randint(15, 50)) for _ in range(n_items)]
    changed = [[f"new{i}" if i % 4 == 3 else w for i, w in enumerate(item)] for item in items[:40]]
    texts = [" ".join([*text(45), *c, *text(40)]) for c in changed] + [" ".join(text(150)) for _ in range(200)]
    found = verbatim_leaks(spark, map(" ".join, items), texts)
    assert sum(i in found[i] for i in range(40)) >= 36
    assert not any(found[i] for i in range(40, 240))  # clean texts


def test_leaks_of_long_items_are_found(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=400)) for _ in range(20)]
    texts = [" ".join([*rng.choices(words, k=45), item, *rng.choices(words, k=40)]) for item in items]
    assert verbatim_leaks(spark, items, texts) == {i: {i} for i in range(20)}


def test_leaks_after_a_partial_quote_are_found(spark):
    rng = random.Random(13)
    words = [f"w{i}" for i in range(3000)]
    items = [rng.choices(words, k=40) for _ in range(20)]
    # The quote is closer to the item's first passage than the whole copy, which no passage starts with.
    texts = [" ".join([*item[:24], *rng.choices(words, k=100), *item, *rng.choices(words, k=40)]) for item in items]
    assert verbatim_leaks(spark, map(" ".join, items), texts) == {i: {i} for i in range(20)}


def test_short_questions_need_all_words_and_their_answer(spark):
    benchmark = spark.createDataFrame([(0, "Who wrote Gronk Hall?", "Ada Blim"), (1, "Capital of Zubria?", None)],
                                      "item_id long, text string, answer string")
    texts = ["x y who wrote Gronk Hall? It was Ada Blim.", "who wrote Gronk Hall? Nobody knows", "who wrote the hall, Ada Blim",
             "the capital city of Zubria", "of Zubria, the capital"]
    found = decontamination.with_leaks(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), benchmark,
                                       answer_col="answer").collect()
    assert {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found} == {0: [0], 1: [], 2: [], 3: [1], 4: []}


def test_common_subsequence_matches_the_table_method():
    rng = random.Random(4)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_subsequence(a, b) == table[-1][-1]


def test_toxicity_on_held_out_and_disguised_words(spark):
    rng = random.Random(6)
    insults = ["gronkfool", "blatherskite"]

    def text(toxic, word=None):
        words = sentence(rng, 60).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), word or rng.choice(insults))
        return " ".join(words)

    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit_toxicity(labelled, labelled)
    tests = [(text(True), 1), (text(False), 0), (text(True, "gr0nkf00l"), 1), (text(True, "gronkfooool"), 1), (None, 0), ("", 0)]
    scores = spark.createDataFrame(tests, "text string, toxic int").select("toxic", toxicity.toxicity(model, F.col("text")).alias("p")).collect()
    assert [int(r["p"] >= 0.7) for r in scores] == [r["toxic"] for r in scores]


def speller(text):
    s = toxicity._SYMBOL_OF[np.frombuffer(f"  {text}  ".encode(), np.uint8)]
    return toxicity.Speller.from_counts(np.bincount((s[:-2] * 28 + s[1:-1]) * 28 + s[2:], minlength=28 ** 3))


def test_words_late_in_spaced_out_and_stretched_text_are_restored():
    restore = speller("the and of a gronkfool blatherskite gronkass " * 50).restore
    read = lambda text: toxicity.restored_words(text, restore)
    for before in ("a", "theandof" * 8):
        assert any(w.startswith("gronkfoo") for w in read(" ".join(before + "gronkfool")))
    assert read("gr" + "o" * 50 + "nkfool") == ["gronkfool"]


def test_symbols_at_the_end_and_between_spaces_are_letters():
    restore = speller("the and of a gronkfool blatherskite gronkass " * 50).restore
    assert toxicity.restored_words("gronka$$, gronka$$! gronkfool! (the)", restore) == ["gronkass", "gronkass", "gronkfool", "the"]
    assert "gronkass" in toxicity.restored_words("g r 0 n k a $ $", restore)
    assert "blatherskite" in toxicity.restored_words("b l @ t h e r s k ! t e !", restore)


def test_letter_like_signs_inside_words_are_letters():
    restore = speller("the and of an idiot gronkass is an ass and so are idiots " * 50).restore
    read = lambda text: toxicity.restored_words(text, restore)
    assert read("1d10t @$$ (1d10t$)") == ["idiot", "ass", "idiots"]
    assert read("in 2018 for $100") == ["in", "2018", "for", "100"]
    joined = read("the" * 20 + "1d10t")  # no token is too long
    assert len(joined) == 1 and joined[0].endswith("idiot")


def test_archives_give_pages_back(spark):
    rng = random.Random(7)
    pages = [(i, f"http://h{i}.example/ a", sentence(rng, n)) for i, n in enumerate([1, 10, 20_000, 5, 9_000])]
    pages += [(5, None, pages[2][2]), (6, "http://x.example/", None), (7, "http://y.example/", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(df, "page_id", "url", "html")).cache()
    assert records.filter("warc_type = 'continuation'").count() > 3
    found = {r["record_id"].rsplit(":", 1)[1]: r for r in warc.reassemble(records).collect()}
    assert {k: r["refers_to"] for k, r in found.items() if r["warc_type"] == "revisit"} == {"2": "urn:capture:5", "6": "urn:capture:7"}
    for i, _, html in pages:
        if found[str(i)]["warc_type"] == "response":
            assert found[str(i)]["payload"].decode() == (html or "") and found[str(i)]["complete"]
    torn = warc.reassemble(records.filter("segment != 2")).filter("NOT complete")
    assert {r["record_id"] for r in torn.collect()} == {"urn:capture:4", "urn:capture:5"}
    assert warc.reassemble(warc.read_archives(warc.write_archives(df.filter("false"), "page_id", "url", "html"))).count() == 0


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.sql("""SELECT * FROM VALUES ('example.com', 'block', TIMESTAMP'2023-02-01'), ('example.com', 'remove', TIMESTAMP'2023-06-01'),
        ('good.example.com', 'allow', TIMESTAMP'2023-03-01'), ('good.example.com', 'allow', TIMESTAMP'2023-03-01'),
        (NULL, 'block', TIMESTAMP'2023-01-01') AS t(domain, action, listed_at)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://a.example.com/x', TIMESTAMP'2023-01-31'), (2, 'http://a.example.com/x', TIMESTAMP'2023-02-01'),
        (3, 'http://u@GOOD.example.com:80/', TIMESTAMP'2023-02-20'), (4, 'http://good.example.com/', TIMESTAMP'2023-05-01'),
        (5, 'http://a.example.com/', TIMESTAMP'2023-06-01'), (6, 'no url', TIMESTAMP'2023-03-01'), (7, NULL, NULL),
        (8, 'http://notexample.com', TIMESTAMP'2023-03-01') AS t(page_id, url, fetched_at)""")
    got = {r["id"]: r["kept"] for r in url_filter.filter_captures(captures, entries).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: True, 6: True, 7: True, 8: True}
    assert url_filter.filter_captures(captures.filter("false"), entries).count() == 0


def test_secrets_are_told_from_checksums(spark):
    rng = random.Random(8)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    words = lambda: sentence(rng, 20)
    rows = [(i, f'{words()} {name} = "{code()}" {words()}', "src", name == "api_token")
            for i, name in enumerate(["api_token", "checksum"] * 60)] + [(900, None, None, False), (901, "", "src", False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, secret boolean")
    dictionary = secret_scan.corpus_dictionary(df)
    found = secret_scan.find_candidates(df)
    label = found.join(df.select(F.col("doc_id").alias("id"), F.col("secret").cast("int").alias("label")), "id")
    model = secret_scan.fit_secrets(label.filter("id < 60"), dictionary)
    judged = secret_scan.judge(model, found.filter("id >= 60"), dictionary).collect()
    assert {r["id"]: r["is_secret"] for r in judged} == {r[0]: r[3] for r in rows if 60 <= r[0] < 900}


def test_neighbouring_and_short_secrets_are_candidates(spark):
    a, b = "9f3A" * 10, "Zx81" * 10  # made up, like the passwords below
    texts = [f"{a} {b}", f"aws_access_key_id={a}\naws_secret_access_key={b}", "password = 'hunter2!' and more", "the word = short", f"{a} example"]
    df = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {(r["id"], r["value"]): (r["before"], "=" in r["sign"], r["after"]) for r in secret_scan.find_candidates(df).collect()}
    assert {(0, a), (0, b)} <= got.keys()
    assert got[1, a][:2] == ("aws_access_key_id", True) and got[1, b][:2] == ("aws_secret_access_key", True)
    assert got[2, "hunter2!"] == ("password", True, "and") and got[4, a] == ("", False, "example")
    assert not [k for k in got if k[0] == 3]


def test_pipeline_stages_keep_the_columns(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near_duplicates", "decontamination", "mix", "tokens"]
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
