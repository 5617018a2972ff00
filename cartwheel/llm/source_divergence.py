"""How far the sources of a language differ in their words.

Every source has smoothed word frequencies over the common terms of its language.  The
distance of two sources is the sum of the differences over all of these terms.  Comparing
term by term would read each term once per pair of sources; most terms share a few counts:

1. The terms of a language are numbered, the most frequent first, so neighbours have
   similar counts.
2. For each source and each count that occurs, a bitset holds the terms with that count,
   64 terms to a word.  Terms that the source lacks are the complement of its other bitsets.
3. Intersecting two sources' bitsets and counting bits tells how many terms have this count
   in one and that count in the other; the difference is computed once for all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored
from cartwheel.operators.ranking import global_index

#: Frequencies are parts of this many, and each term counts this many times more than found.
SCALE, SMOOTHING = 1_000_000_000, 5
#: Counted terms that a task holds before it hands them on.
HELD_TERMS = 400_000
#: Bitsets on each side of one vectorised comparison.
TILE = 1 << 10

# A-Z in lower case; everything else of ASCII but letters separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) summed over many documents.  A group's row without a term
    shows that it exists."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def taken():
        for (lang, source), (n, docs) in counts.items():
            terms = list(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(n) + 1)), pa.array([source] * (len(n) + 1)),
                 pa.array([*terms, None], pa.binary()).cast(pa.string()), pa.array([*n.values(), 0], pa.int64()),
                 pa.array([*map(docs.__getitem__, terms), 0], pa.int64())], ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for i in range(0, batch.num_rows, 200):
            groups: dict[tuple, list[list[bytes]]] = {}
            for r in batch.slice(i, 200).to_pylist():
                groups.setdefault((r["lang"], r["source"]), []).append(r["text"].encode().translate(_TERM_BYTES).split())
            for group, texts in groups.items():
                n, docs = counts.setdefault(group, (Counter(), Counter()))
                n.update(chain.from_iterable(texts))
                docs.update(chain.from_iterable(map(set, texts)))
            if sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
                yield from taken()
    yield from taken()


def term_counts(docs: DataFrame, min_docs: int = 30, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """``(lang, source, term, n)`` for terms in at least ``min_docs`` documents of their
    language, and all groups ``(lang, source)``.  Nulls count as empty strings."""
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_col, lang_col, source_col))
    found = (docs.select(lang.alias("lang"), source.alias("source"), text.alias("text"))
                 .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long"))
    # Dealt by term, so that adding up sources and then languages needs no other shuffle.
    counted = (found.repartition("lang", "term").groupBy("lang", "term", "source")
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = stored(counted.withColumn("docs", in_lang).filter(F.col("term").isNull() | (F.col("docs") >= min_docs))
                         .select("lang", "source", "term", "n"), "term-counts")
    return kept.filter("term IS NOT NULL"), kept.filter("term IS NULL").select("lang", "source")


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed frequency of a term that occurs ``n`` times, as a whole number; exact."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _bitsets(counts: DataFrame) -> DataFrame:
    """``(lang, word, source, share, bits)``: the terms of each source with one share, by word of 64."""
    order = [F.col("lang").asc(), F.col("total").desc(), F.col("term").asc()]
    numbered = global_index(counts.groupBy("lang", "term").agg(F.sum("n").alias("total")), order, "at").drop("total")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
    return (counts.join(numbered, ["lang", "term"])
                  .groupBy("lang", F.floor(F.col("at") / 64).alias("word"), "source", "share").agg(F.bit_or(bit).alias("bits")))


def _word_distances(groups: np.ndarray, shares: np.ndarray, bits: np.ndarray, absent: np.ndarray, total: np.ndarray) -> None:
    """Add to ``total[i, j]`` the distance of groups i and j over the terms of one word.

    ``absent`` has each group's share of a term that it lacks.
    """
    every = np.bitwise_or.reduce(bits)
    present = np.zeros(len(absent), np.uint64)
    np.bitwise_or.at(present, groups, bits)
    groups = np.concatenate([groups, np.arange(len(absent))])
    shares = np.concatenate([shares, absent])
    bits = np.concatenate([bits, every & ~present])
    order = np.flatnonzero(bits)[np.argsort(groups[bits != 0], kind="stable")]
    groups, shares, bits = groups[order], shares[order], bits[order]
    for i in range(0, len(bits), TILE):
        a = slice(i, i + TILE)
        ga, at_a = np.unique(groups[a], return_index=True)
        for j in range(0, len(bits), TILE):
            b = slice(j, j + TILE)
            gb, at_b = np.unique(groups[b], return_index=True)
            cells = np.bitwise_count(bits[a, None] & bits[None, b]) * np.abs(shares[a, None] - shares[None, b])
            total[np.ix_(ga, gb)] += np.add.reduceat(np.add.reduceat(cells, at_a, axis=0), at_b, axis=1)


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, other, value)`` for every two sources of a language: the sum over its
    terms of the differences of their shares.

    ``counts(lang, source, term, n, share)`` has the terms that occur, ``groups(lang, source,
    absent)`` all groups with their share of a term that they lack.  The groups go to every
    task; the result has their number squared.
    """
    names: dict[str, list] = {}
    for r in groups.orderBy("lang", "source").collect():
        names.setdefault(r["lang"], []).append((r["source"], r["absent"]))
    number = {lang: {source: i for i, (source, _) in enumerate(rows)} for lang, rows in names.items()}
    absent = {lang: np.array([a for _, a in rows], np.int64) for lang, rows in names.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        waiting: list[pa.RecordBatch] = []

        def add():
            rows = pa.Table.from_batches(waiting)
            lang = rows["lang"][0].as_py()
            if lang not in totals:
                totals[lang] = np.zeros((len(absent[lang]),) * 2, np.int64)
            group = np.array([number[lang][s] for s in rows["source"].to_pylist()], np.int64)
            _word_distances(group, rows["share"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), absent[lang], totals[lang])
            waiting.clear()

        for batch in batches:
            lang, word = batch["lang"].to_pylist(), batch["word"].to_numpy()
            starts = [i for i in range(len(lang)) if not i or lang[i] != lang[i - 1] or word[i] != word[i - 1]]
            for i, end in zip(starts, [*starts[1:], len(lang)]):
                if waiting and (waiting[0]["lang"][0].as_py(), waiting[0]["word"][0].as_py()) != (lang[i], word[i]):
                    add()
                waiting.append(batch.slice(i, end - i))
        if waiting:
            add()
        for lang, total in totals.items():
            sources = [s for s, _ in names[lang]]
            for i, row in enumerate(total):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(row), "source": [sources[i]] * len(row),
                                                  "other": sources, "value": pa.array(row)})

    rows = _bitsets(counts).repartition("lang", "word").sortWithinPartitions("lang", "word")
    part = rows.select("lang", "word", "source", "share", "bits").mapInArrow(compare, "lang string, source string, other string, value long")
    found = part.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("other")), "lang").filter("source != other")
    return pairs.join(found, ["lang", "source", "other"], "left").fillna(0, ["value"])


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """How each source of a language differs from its other sources and from the whole.

    Terms are runs of letters (all characters beyond ASCII count as letters), A-Z in lower
    case; those in fewer than ``min_docs`` documents of the language don't count.  A term that
    a group has n times of N has the share 1 + floor(SCALE (n + SMOOTHING) / (N + SMOOTHING V))
    for V terms.  Returns (lang, source, part, item, value, rank), rank from 1 per source and part:

    - part ``pair``: item is another source, value the sum over all terms of the differences
      of the two shares (0 without terms)
    - part ``term``: item is one of the ``top_terms`` terms that the source uses most beyond
      the language, value the difference

    Larger values come first, then smaller items.  Null texts, languages and sources are
    empty strings, repeated rows count again, other columns are ignored.  An empty table gives
    an empty result.
    """
    counts, groups = term_counts(docs, min_docs, text_col, lang_col, source_col)
    # One row per language, and one per group.
    langs = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
                         .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total")), "languages")
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sized = stored(groups.distinct().join(own, ["lang", "source"], "left").join(langs, "lang")
                         .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "terms", "lang_total")
                         .withColumn("absent", share(F.lit(0), F.col("total"), F.col("terms"))), "term-groups")
    in_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    shared = stored(counts.withColumn("in_lang", in_lang).join(sized, ["lang", "source"])
                          .withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))
                          .withColumn("value", F.col("share") - share(F.col("in_lang"), F.col("lang_total"), F.col("terms")))
                          .select("lang", "source", "term", "n", "share", "value"), "term-shares")
    terms = shared.filter("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    without = groups.distinct().join(sized, ["lang", "source"], "left_anti").withColumn("absent", F.lit(1).cast("long"))
    pairs = (source_distances(shared, sized.select("lang", "source", "absent").union(without))
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(terms).filter(F.col("rank") <= top_terms).union(ranked(pairs))
