"""Toxicity scores that see through obfuscated spelling.

Writers hide insults by swapping letters for digits and symbols, repeating letters or
spacing them out.  That is a noisy channel: for each disguised token, a lattice holds the
letters every character may stand for, and a Viterbi search picks the spelling most
likely under a character trigram model of the whole corpus.  The restored words are then
scored with word stems learned from labelled documents.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored

#: Bound of the labelled sample from which the lexicon is learned.
SAMPLE_DOCS = 20_000
#: Most stems that a model holds; those with the most evidence stay.
MAX_STEMS = 20_000
#: Letters of the shortest and longest stem; whole words count too.
STEM_LETTERS = range(4, 9)
#: A stem is at least this much likelier (natural log) in toxic documents.
MIN_EVIDENCE = 1.5

#: Letters that digits and symbols stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l",
}
#: Natural-log cost of reading a character as a letter it isn't, and of skipping one.
SWAPPED, SKIPPED = 1.0, 5.0
_EDGES = string.punctuation + "«»“”„‘’…–—¿¡"

#: Punctuation that never stands for a letter.
_PLAIN_EDGES = "".join(c for c in _EDGES if c not in STANDS_FOR)

#: Repeated characters count three times at most.
_REPEATED = re.compile(r"(.)\1{3,}", re.S)

# Symbols of the trigram model: 0 between words, 1-26 for a-z, 27 for other letters.
_SYMBOLS = 28
_SYMBOL_OF = np.array([b - 96 if 97 <= b <= 122 else 27 if b >= 128 else 0 for b in range(256)], np.int32)
_LETTER_RUN = re.compile(r"([^\W\d_])\1\1")
_HAS_LETTER = re.compile(r"[^\W\d_]")
#: Signs for which only letters make sense in a token without letters; numbers stay numbers.
_LIKE_LETTERS = re.compile(r"@|\$(?!\d)")


def count_trigrams(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Character trigram counts over all texts, summed in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 3, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                texts = batch.column(0).slice(i, 256).drop_null().to_pylist()
                raw = "  ".join(["", *texts, ""]).lower().encode("utf-8", "replace")
                s = _SYMBOL_OF[np.frombuffer(raw, np.uint8)]
                total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["trigram", "n"])

    counted = docs.select(text_col).mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    counts = np.zeros(_SYMBOLS ** 3, np.int64)
    for r in counted.collect():  # at most 28 ** 3 rows
        counts[r["trigram"]] = r["n"]
    return counts


@dataclass(frozen=True)
class Speller:
    """Restores disguised words.  ``log_p[a, b, c]``: log probability of c after a, b."""

    log_p: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Speller:
        smooth = counts.reshape((_SYMBOLS,) * 3) + 0.1
        return cls(np.log(smooth / smooth.sum(axis=2, keepdims=True)))

    def restore(self, token: str, spaced: bool = False) -> str:
        """The likeliest spelling behind a lower-case token.

        ``spaced``: the token was written with a space after every character, so words may
        end anywhere; the spelling has spaces between them.
        """
        beam: dict = {(0, 0): (0.0, None)}  # score and spelling, the latter as (earlier part, letters)
        for run in re.finditer(r"(.)\1*", token, re.S):
            char, times = run[1], min(len(run[0]), 2)
            if char.isalpha():
                code = ord(char) - 96 if "a" <= char <= "z" else 27
                # A repeated letter is one or two; two as written cost nothing.
                ways = [(char * n, [code] * n, 0.0 if n == len(run[0]) else SWAPPED) for n in range(1, times + 1)]
                if spaced and len(run[0]) == 2:
                    ways.append((f"{char} {char}", [code, 0, code], 0.0))
            else:
                # An exclamation mark at the end is as good as punctuation.  Inside a word,
                # whatever may be a letter is one.
                free = char not in STANDS_FOR or char == "!" and run.end() == len(token)
                outer = not run.start() or run.end() == len(token)
                ways = [("", [], 0.0 if free else SKIPPED * times)] if free or outer else []
                for letter in STANDS_FOR.get(char, ""):
                    ways += [(letter * n, [ord(letter) - 96] * n, SWAPPED) for n in range(1, times + 1)]
            if spaced and run.start():
                ways += [(" " + letters, [0, *codes], cost) for letters, codes, cost in ways if codes]
            after: dict = {}
            for (a, b), (score, spelt) in beam.items():
                for letters, codes, cost in ways:
                    x, y, total = a, b, score - cost
                    for c in codes:
                        total += self.log_p[x, y, c]
                        x, y = y, c
                    if (x, y) not in after or total > after[x, y][0]:
                        after[x, y] = total, (spelt, letters)
            beam = after
        (_, _), (_, spelt) = max(beam.items(), key=lambda way: way[1][0] + self.log_p[(*way[0], 0)])
        parts = []
        while spelt:
            spelt, letters = spelt
            parts.append(letters)
        return "".join(reversed(parts))


def _spaced_out(single: list[str], restore) -> list[str]:
    """Words behind a run of single characters.

    Spelling alone doesn't always tell where a word begins, so what follows each letter is
    given too, as far as stems reach.
    """
    if len(single) < 3:
        return []
    run = "".join(single)
    whole = restore(run)
    return [whole, *restore(run, True).split(), *(whole[i:i + STEM_LETTERS[-1]] for i in range(1, len(whole) - STEM_LETTERS[0] + 1))]


def restored_words(text: str | None, restore) -> list[str]:
    """Words of a text in order, lower-case, with disguises undone.

    Three or more single characters in a row are also read as spaced-out words, which
    follow them.
    """
    text = (text or "").lower()
    runs = _LETTER_RUN.search(text)
    out: list[str] = []
    single: list[str] = []
    for token in text.split():
        if len(token) > 3:
            token = _REPEATED.sub(r"\1\1\1", token)
        word = token.strip(_EDGES)
        # Symbols that may be letters stay.
        core = token if word == token else token.strip(_PLAIN_EDGES)
        if len(word) == 1 or len(core) == 1:
            single.append(core)
        elif single:
            out += _spaced_out(single, restore)
            single = []
        plain = word.isalpha() and not (runs and _LETTER_RUN.search(word))
        if plain and core == word:
            out.append(word)
        elif _HAS_LETTER.search(core) or len(core) > 1 and _LIKE_LETTERS.search(core):
            read = restore(core)
            # Symbols that turn out to be punctuation leave the word as it was written.
            out.append(word if plain and core.startswith(word) and len(read) <= len(word) else read)
        elif word:
            out.append(word)
    return out + _spaced_out(single, restore)


def _stems(word: str) -> list[str]:
    return [word, *(word[:n] for n in STEM_LETTERS if n < len(word))]


@dataclass(frozen=True)
class ToxicityModel:
    """``stems``: by stem, how much likelier it is in toxic documents (natural log).
    ``calibration``: logistic weights of a document's evidence, of its length, and the rest."""

    speller: Speller
    stems: dict[str, float]
    calibration: tuple[float, float, float]

    def features(self, restored: list[str]) -> tuple[float, float]:
        """Evidence of all distinct words, each by its strongest stem, and log of their number."""
        distinct, get = set(restored), self.stems.get
        evidence = 0.0
        for word in distinct:
            if word[:STEM_LETTERS[0]] in self.beginnings:
                evidence += max(get(s, 0.0) for s in _stems(word))
        return evidence, float(np.log1p(len(distinct)))

    @cached_property
    def beginnings(self) -> set[str]:
        return {s[:STEM_LETTERS[0]] for s in self.stems}

    def score(self, restored: list[str]) -> float:
        evidence, length = self.features(restored)
        a, b, c = self.calibration
        return float(1 / (1 + np.exp(-np.clip(a * evidence + b * length + c, -30, 30))))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Newton's method with a small ridge."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w = w + np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + 0.1 * np.eye(len(w)), slope)
    return tuple(map(float, w))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic") -> ToxicityModel:
    """Learn spelling from all of ``docs`` and the stems from ``labelled``, documents with
    a 0/1 column, of which up to about ``SAMPLE_DOCS`` are used.

    A word's evidence is the number of distinct words it follows in toxic and in other
    documents, so a text that was copied a thousand times counts once.  Without toxic
    examples, every score is near 0.  Rows with a null text or label teach nothing.
    """
    speller = Speller.from_counts(count_trigrams(docs, text_col))
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(toxic_col).cast("int").alias("toxic"))
                    .filter("text IS NOT NULL AND toxic IS NOT NULL"))
    part = min(1.0, SAMPLE_DOCS / max(rows.count(), 1))
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(part * 1_000_000))

    @F.arrow_udf("array<string>")
    def restored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restore = lru_cache(100_000)(speller.restore)
        for texts in batches:
            yield pa.array([restored_words(t.as_py(), restore) for t in texts], pa.list_(pa.string()))

    read = stored(sample.select("toxic", restored("text").alias("w")), "toxicity-sample")
    pairs = F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), F.col("w")).alias("before"))
    seen = (read.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.word", "p.before")
                .filter("word IS NOT NULL").distinct())
    counted = stored(seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")),
                     "toxicity-words")
    vocabulary, toxic, clean = counted.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return ToxicityModel(speller, {}, (0.0, 0.0, -30.0))

    stems = F.array_distinct(F.array("word", *(F.substring("word", 1, n) for n in STEM_LETTERS)))
    t, c = F.col("toxic") + 0.5, F.col("clean") + 0.5
    # One standard error less than the estimate, so that rare stems weigh little.
    evidence = F.log(t / c) - float(np.log((toxic + 1) / (clean + 1))) - F.sqrt(1 / t + 1 / c)
    # So many toxic contexts are unlikely for any of the words by chance.
    enough = 1 + np.log(0.01 / vocabulary) / np.log(min(toxic / (toxic + clean), 0.5))
    found = (counted.select(F.explode(stems).alias("stem"), "toxic", "clean").groupBy("stem")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                    .filter(F.col("toxic") >= float(enough)).withColumn("evidence", evidence)
                    .filter(F.col("evidence") >= MIN_EVIDENCE)
                    .orderBy(F.col("toxic").desc(), "stem").limit(MAX_STEMS).collect())
    model = ToxicityModel(speller, {r["stem"]: r["evidence"] for r in found}, (0.0, 0.0, 0.0))

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([list(model.features(x.as_py())) for x in lists], pa.list_(pa.float64()))

    # Two numbers per document of the bounded sample.
    seen = read.select(features("w").alias("x"), "toxic").collect()
    fit = _fit_logistic(np.array([r["x"] for r in seen]), np.array([r["toxic"] for r in seen]))
    return ToxicityModel(speller, model.stems, fit)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Chance from 0 to 1 that a text is toxic.  Null counts as empty; a text without words
    gets the chance of a document that holds no evidence."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restore = lru_cache(100_000)(model.speller.restore)
        for texts in batches:
            yield pa.array([model.score(restored_words(t.as_py(), restore)) for t in texts], pa.float64())

    return score(text)
