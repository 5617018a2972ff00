"""Finding benchmark items in training documents, paraphrases included.

1. Document frequencies of the benchmark's words are counted over all documents.
2. Items are cut into passages.  A randomised singular value decomposition of their TF-IDF
   vectors, summed over the cluster, gives a latent space in which they are short vectors.
3. Every document is cut into overlapping passages of the same size.  Those close to a
   passage of an item in that space are candidates.  Items that the space holds too little of
   are found by their rare words: a document can't hold enough of an item without some of them.
4. A candidate counts if most of the item's words follow each other in the document
   (longest common subsequence), or fewer do but the item's answer is there too.  Short
   items have to be there whole.

The benchmark, which is small next to the documents, goes to every task, in blocks of items
with a latent space each.  Documents are read twice, whatever its size: once for the document
frequencies and once for the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored

#: Items handled at once.
BLOCK_ITEMS = 2_000
#: Ordinary text repeats parts of items with fewer words by chance.  They count only if all
#: their words are there in order, with their answer near them if they have one.
MIN_WORDS = 8
#: Dimensions of the latent space, and spare ones that make the random sketch reliable.
DIMENSIONS, SPARE = 64, 8
#: Words of a passage and the distance between two passages.
PASSAGE, STEP = 24, 8
MIN_COSINE = 0.45
#: An item is searched by its rare words if the space keeps less of a passage's squared length.
KEPT = 0.25
#: Document words searched at once by rare words.
STRETCH = 50_000
#: Share of an item's words found in order: leaked for certain, and with its answer.  Ordinary
#: text has under half of an item's words in order, and a paraphrase may change every fourth.
LEAKED, LEAKED_WITH_ANSWER = 0.7, 0.6
#: Closing words that stand for the answer where items have none of their own.
ANSWER_WORDS = 4

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32
                    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-case words; punctuation separates them."""
    return (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, one big-integer step per word of ``b``."""
    where: dict = {}
    for i, w in enumerate(a):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & where.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class BenchmarkIndex:
    """One block of items, ready to search documents."""

    ids: list
    items: list[list[bytes]]
    answers: list[list[bytes]]
    vocabulary: dict[bytes, int]
    idf: np.ndarray  # by word; the last entry stands for all words outside the benchmark
    basis: np.ndarray  # word x dimension; the last row is zero
    vectors: np.ndarray  # item passage x dimension, scaled so that the passage's own text scores 1
    owners: np.ndarray  # item of each passage
    rare_first: np.ndarray  # by word: where its items start in rare_items
    rare_items: np.ndarray
    rare_need: np.ndarray  # by item: how many of its rare words a leak has at least

    @cached_property
    def squares(self) -> np.ndarray:
        """Squared weight of each word, and again with 0 for words outside the benchmark."""
        weights = np.square(self.idf)
        return np.stack([weights, np.append(weights[:-1], 0.0)])


def _document_frequencies(docs: DataFrame, text_col: str, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, int]:
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(size, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for text in batch.column(0):
                found[[vocabulary[w] for w in vocabulary.keys() & words(text.as_py())]] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(found[at], n))], ["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # At most one row per word of the benchmark.
    by_word = {r["word"]: r["n"] for r in counted.collect()}
    return np.array([by_word.get(i, 0) for i in range(size)], np.float64), by_word.get(-1, 0)


def _passages(item: list[bytes]) -> list[list[bytes]]:
    """The whole item in passages of ``PASSAGE`` words, evenly spaced; a shorter item is one."""
    starts = np.linspace(0, max(0, len(item) - PASSAGE), -(-len(item) // PASSAGE)).astype(int)
    return [item[s:s + PASSAGE] for s in starts]


def _vectors(items: list[list[bytes]], vocabulary: dict[bytes, int], idf: np.ndarray) -> list[tuple]:
    """Word numbers and unit-length TF-IDF weights of each passage."""
    out = []
    for item in items:
        at, times = np.unique([vocabulary[w] for w in item], return_counts=True)
        weight = times * idf[at]
        out.append((at, weight / np.linalg.norm(weight)))
    return out


def _latent_basis(passages: DataFrame, vocabulary: dict[bytes, int], idf: np.ndarray) -> np.ndarray:
    """Right singular vectors (word x dimension) of the TF-IDF matrix of ``passages(text)``.

    Two passes of A'(A X) over the distributed rows turn a random X towards the leading
    singular vectors; each pass is summed per word before it reaches the driver.
    """
    size, width = len(vocabulary), DIMENSIONS + SPARE
    guess = np.random.default_rng(0).standard_normal((size, width))

    for _ in range(2):
        def multiply(batches: Iterator[pa.RecordBatch], x=guess) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, width))
            for batch in batches:
                for at, weight in _vectors([words(t) for t in batch["text"].to_pylist()], vocabulary, idf):
                    total[at] += np.outer(weight, weight @ x[at])
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(list(total[rows]), pa.list_(pa.float64()))],
                                             ["word", "v"])

        summed = (passages.mapInArrow(multiply, "word long, v array<double>").groupBy("word")
                          .agg(F.array(*(F.sum(F.col("v")[i]) for i in range(width))).alias("v")).collect())
        product = np.zeros((size, width))
        for r in summed:
            product[r["word"]] = r["v"]
        left, strength, _ = np.linalg.svd(product, full_matrices=False)
        guess = left[:, strength > 1e-9 * max(strength.max(initial=0), 1e-300)]
        width = guess.shape[1]
    return guess[:, :DIMENSIONS]


def _stretch(size):
    """Most words over which a document may spread an item of ``size`` words."""
    return np.where(size < MIN_WORDS, size + size // 2, 2 * size)


def _rare_words(items: list[list[bytes]], chosen: np.ndarray, vocabulary: dict[bytes, int],
                idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``rare_`` fields of an index, for the items numbered in ``chosen``.

    A leak lacks a limited number of an item's words.  Of that many and ``need`` more, it
    has ``need`` at least, whichever they are; the rarest ones meet the fewest documents.
    """
    need = np.zeros(len(items), np.int64)
    pairs = []
    for i in chosen:
        numbers = np.array([vocabulary[w] for w in items[i]])
        short = len(numbers) < MIN_WORDS
        lacking = 0 if short else int((1 - LEAKED_WITH_ANSWER) * len(numbers) + 1e-6)
        need[i] = len(numbers) if short else max(1, len(numbers) // 5)
        rarest = numbers[np.argsort(-idf[numbers], kind="stable")][:lacking + need[i]]
        pairs += [(w, i) for w in np.unique(rarest)]
    by_word = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    return np.searchsorted(by_word[:, 0], np.arange(len(vocabulary) + 2)), by_word[:, 1], need


def index_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", answer_col: str | None = None) -> list[BenchmarkIndex]:
    """Search structures for all items, one per block of about ``BLOCK_ITEMS``."""
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = stored(benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"),
                                    answer.alias("answer")).filter("text IS NOT NULL"), "benchmark-items")
    rows = sorted(((r["id"], words(r["text"]), words(r["answer"]), r["text"]) for r in items.collect()), key=lambda r: (str(r[0]), r[3]))
    rows = [r for r in rows if r[1]]
    everything = {w: i for i, w in enumerate(sorted({w for r in rows for w in r[1]}))}
    if not rows:
        return []
    frequencies, n_docs = _document_frequencies(docs, text_col, everything)  # one pass for all blocks
    made = []
    for start in range(0, len(rows), BLOCK_ITEMS):
        block = rows[start:start + BLOCK_ITEMS]
        texts = [r[1] for r in block]
        vocabulary = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
        frequency = frequencies[[everything[w] for w in vocabulary]]
        idf = np.log((n_docs + 1) / (frequency + 1)) + 0.1
        short = [i for i, t in enumerate(texts) if len(t) < MIN_WORDS]
        cut = [(i, p) for i, t in enumerate(texts) if len(t) >= MIN_WORDS for p in _passages(t)]
        owners, passages = np.array([i for i, _ in cut], np.int64), [p for _, p in cut]
        as_rows = [(b" ".join(p).decode("utf-8", "replace"),) for p in passages]
        basis = (_latent_basis(items.sparkSession.createDataFrame(as_rows, "text string"), vocabulary, idf)
                 if cut else np.zeros((len(vocabulary), 1)))
        vectors = np.array([weight @ basis[at] for at, weight in _vectors(passages, vocabulary, idf)]).reshape(-1, basis.shape[1])
        kept = np.square(vectors).sum(axis=1)
        vectors /= np.maximum(kept, KEPT)[:, None]
        made.append(BenchmarkIndex(
            [r[0] for r in block], texts, [r[2] or (r[1][-ANSWER_WORDS:] if len(r[1]) >= MIN_WORDS else []) for r in block], vocabulary,
            np.append(idf, np.median(idf)), np.vstack([basis, np.zeros(basis.shape[1])]).astype(np.float32),
            vectors.astype(np.float32), owners,
            *_rare_words(texts, np.union1d(owners[kept < KEPT], short).astype(int), vocabulary, idf)))
    return made


def _candidates(index: BenchmarkIndex, numbers: np.ndarray) -> Iterator[tuple[int, int]]:
    """(item, first word of the passage) for every passage of a document that is near an item."""
    count = max(1, -(-(len(numbers) - PASSAGE + STEP) // STEP))
    starts = STEP * np.arange(count)
    # Squared lengths of the passages, and of the benchmark words in them, added up step by step.
    weights = np.zeros((2, STEP * (count - 1) + PASSAGE))
    weights[0, :len(numbers)] = index.squares[0].take(numbers)
    weights[1, :len(numbers)] = index.squares[1].take(numbers)
    steps = weights.reshape(2, -1, STEP).sum(axis=2)
    length, known = sum(steps[:, i:i + count] for i in range(PASSAGE // STEP))
    # A passage can't be closer than its share of benchmark words allows.
    some = np.flatnonzero(known >= MIN_COSINE ** 2 * length)
    if not len(some):
        return
    for i in range(0, len(some), 4096):
        at = starts[some[i:i + 4096]]
        place = np.minimum(at[:, None] + np.arange(PASSAGE), len(numbers))
        padded = np.append(numbers, len(index.vocabulary))[place]
        weight = index.idf[padded].astype(np.float32)
        latent = np.einsum("pw,pwd->pd", weight, index.basis[padded])
        near = latent @ index.vectors.T / np.sqrt(length[some[i:i + 4096]])[:, None]
        p, vector = np.nonzero(near >= MIN_COSINE)
        yield from zip(index.owners[vector].tolist(), at[p].tolist())


def _rare_candidates(index: BenchmarkIndex, numbers: np.ndarray) -> Iterator[tuple[int, int]]:
    """(item, place) wherever enough of an item's rare words stand close together."""
    if not len(index.rare_items):
        return
    sizes = np.array([len(item) for item in index.items])
    for begin in range(0, len(numbers), STRETCH):
        part = numbers[begin:begin + STRETCH + 2 * sizes.max()]
        first = index.rare_first[part]
        times = index.rare_first[part + 1] - first
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        item = index.rare_items[np.repeat(first, times) + nth]
        place = np.repeat(np.arange(len(part)), times)
        order = np.argsort(item, kind="stable")
        item, place = item[order], place[order]
        last = np.arange(len(item)) + index.rare_need[item] - 1
        inside = np.flatnonzero(last < len(item))
        last = last[inside]
        inside = inside[(item[last] == item[inside]) & (place[last] - place[inside] < _stretch(sizes[item[inside]]))]
        yield from zip(item[inside].tolist(), (begin + place[inside]).tolist())


def leaked_items(index: BenchmarkIndex, text: str | None) -> list[tuple]:
    """(item id, share of the item's words found in order) for items that ``text`` gives away."""
    found = words(text)
    if not found:
        return []
    outside = len(index.vocabulary)
    numbers = np.fromiter(map(index.vocabulary.get, found, repeat(outside)), np.int64, len(found))
    places: dict[int, set[int]] = {}
    for item, start in chain(_candidates(index, numbers), _rare_candidates(index, numbers)):
        places.setdefault(item, set()).add(start)
    shares = ((item, _best_share(index, item, found, np.array(sorted(starts)))) for item, starts in sorted(places.items()))
    return [(index.ids[item], share) for item, share in shares if share]


def _best_share(index: BenchmarkIndex, item: int, found: list[bytes], starts: np.ndarray) -> float:
    """Largest share of an item near one of the ascending ``starts``; 0 if none gives it away.

    Close places are tried as one range first: none of them can hold more than the range.
    """
    wanted, answer = index.items[item], index.answers[item]
    size, best = len(wanted), 0.0
    ranges = np.split(starts, np.flatnonzero(np.diff(starts // (2 * size))) + 1)
    while ranges and best < 1:
        part = ranges.pop()
        if size < MIN_WORDS:
            end = part[-1] + int(_stretch(size))
            share = common_subsequence(wanted, found[part[0]:end]) / size
            leaked = share == 1 and (not answer or _contains(found[max(0, part[0] - PASSAGE):end + PASSAGE], answer))
        else:
            around = found[max(0, part[0] - size):part[-1] + PASSAGE + size]
            share = common_subsequence(wanted, around) / size
            leaked = share >= LEAKED or share >= LEAKED_WITH_ANSWER and _contains(around, answer)
        if leaked and share > best:
            if len(part) == 1:
                best = share
            else:
                ranges += np.array_split(part, 2)
    return best


def _contains(where: list[bytes], answer: list[bytes]) -> bool:
    return b" %b " % b" ".join(answer) in b" %b " % b" ".join(where)


def leaks(indexes: list[BenchmarkIndex], text: Column, item_type: str = "long") -> Column:
    """Array of (item_id, share) structs for the items that a text gives away.

    Null and empty texts give an empty array; texts of any length are
    searched whole.  An item that the benchmark repeats is reported for each id.
    """
    result = f"array<struct<item_id:{item_type},share:double>>"
    if not indexes:
        return F.array().cast(result)

    def search(index: BenchmarkIndex) -> Column:
        @F.arrow_udf(result)
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = None
            for texts in batches:
                rows = [[{"item_id": i, "share": s} for i, s in leaked_items(index, t.as_py())] for t in texts]
                kind = kind or pa.list_(pa.struct([("item_id", pa.int64() if item_type == "long" else pa.string()),
                                                   ("share", pa.float64())]))
                yield pa.array(rows, kind)

        # Otherwise a filter on the result would search all texts it keeps a second time.
        return find.asNondeterministic()(text)

    return F.concat(*map(search, indexes))


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", answer_col: str | None = None, result_col: str = "leaks") -> DataFrame:
    """``docs`` with an array column of the benchmark items each document gives away.

    Every row is searched on its own, repeated ones alike.  An existing column of the name
    ``result_col`` is replaced.

    Benchmark rows without words match nothing.  Give the answers of short questions: without
    one, every text with all words of the question counts.  An empty benchmark gives empty
    arrays.
    """
    kind = benchmark.schema[item_col].dataType.simpleString()
    item_type = "long" if kind in ("bigint", "int", "smallint", "tinyint") else "string"
    typed = benchmark.withColumn(item_col, F.col(item_col).cast(item_type))
    indexes = index_benchmark(docs, typed, text_col, item_col, item_text_col, answer_col)
    return docs.withColumn(result_col, leaks(indexes, F.col(text_col), item_type))
