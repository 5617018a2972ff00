"""Language identification by compression.

A text compresses best next to text of its own language.  Each language gets a
zstandard raw-content dictionary, made from a bounded sample of labelled documents; a
text is compressed with every dictionary, in chunks so that the whole text profits from
them, and goes to the language with the fewest bytes.  If the runner-up is nearly as
small, the text is rejected as undecided.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDECIDED = "und"
#: Bounds of the training sample: documents and bytes per language, and bytes of all languages.
SAMPLE_DOCS, DICTIONARY_BYTES, MODEL_BYTES = 400, 1 << 16, 1 << 25
CHUNK_BYTES = 1 << 13
#: Below level 5, zstandard takes matches that cost more than the letters they replace.
LEVEL = 5
#: Share of bytes by which the best language must beat the next.
MIN_MARGIN = 0.004

# Letters of ASCII lower-cased, everything else of ASCII to a space: digits and symbols
# say nothing about the language.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _letters(text: str) -> bytes:
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


@dataclass(frozen=True)
class LanguageModel:
    """Dictionary content by language, at most ``DICTIONARY_BYTES`` each."""

    dictionaries: dict[str, bytes]


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Make the dictionaries from up to ``SAMPLE_DOCS`` documents of each language.

    Repeated texts count once.  Rows with a null text or language are ignored.  The sample takes documents in the
    order of a hash of their text, so it doesn't depend on the partitioning.
    """
    rows = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
                    .filter("lang IS NOT NULL AND text IS NOT NULL").withColumn("h", F.xxhash64("text")))
    # First the smallest hashes of each part of a language, so that none fills one task.
    part = Window.partitionBy("lang", F.col("h").bitwiseAND(63)).orderBy("h")
    place = Window.partitionBy("lang").orderBy("h")
    cut = (rows.select("lang", "h").distinct()
               .withColumn("n", F.row_number().over(part)).filter(F.col("n") <= SAMPLE_DOCS)
               .withColumn("n", F.row_number().over(place)).filter(F.col("n") <= SAMPLE_DOCS).groupBy("lang")
               .agg(F.max("h").alias("last"), F.count("*").alias("texts")).collect())  # one row per language
    if not cut:
        return LanguageModel({})
    size = min(DICTIONARY_BYTES, MODEL_BYTES // len(cut))
    last = F.create_map(*(F.lit(x) for r in cut for x in (r["lang"], r["last"])))
    # The fewer texts a language has, the more is taken of each.
    share = F.create_map(*(F.lit(x) for r in cut for x in (r["lang"], 4 * size // r["texts"])))[F.col("lang")]
    # Copies of a text have the same hash; one of them is enough.
    sample = (rows.filter(F.col("h") <= last[F.col("lang")])
                  .groupBy("lang", "h").agg(F.first(F.substring("text", F.lit(1), share)).alias("text")).collect())
    found: dict[str, bytes] = {}
    for r in sorted(sample, key=lambda r: (r["lang"], r["h"])):
        found[r["lang"]] = found.get(r["lang"], b"") + b" " + _letters(r["text"])
    return LanguageModel({k: v[:size] for k, v in found.items() if v.strip()})


def identify_language(model: LanguageModel, text: Column) -> Column:
    """Struct of lang (``und`` for a null text or one without letters), score from 0 to 1
    and accepted, false when the margin to the next language is under ``MIN_MARGIN``.

    Ties go to the first language by name.  With no learned language all texts are
    ``und``; with one, it is always accepted.
    """
    names = sorted(model.dictionaries)
    contents = [model.dictionaries[n] for n in names]

    @F.arrow_udf("lang string, score double, accepted boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = []
        for content in contents:
            made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            made.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=made, write_content_size=False).compress)

        def one(text):
            if text is None or not names or not any(map(str.isalpha, text)):
                return UNDECIDED, 0.0, False
            body = _letters(text)
            if not body:
                body = text.encode("utf-8", "replace")
            chunks = [body[i:i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
            sizes = [sum(len(c(x)) for x in chunks) for c in compressors]
            best = min(sizes)
            if len(names) == 1:
                return names[0], 1.0, True
            ordered = sorted(sizes)
            margin = 1 - ordered[0] / ordered[1]
            # 0.5 at the least margin, nearing 1 as the margin grows.
            return names[sizes.index(best)], margin / (margin + MIN_MARGIN), margin >= MIN_MARGIN

        for batch in batches:
            lang, score, accepted = zip(*map(one, batch.to_pylist())) if len(batch) else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["lang", "score", "accepted"])

    return identify(text)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                  result_col: str = "language") -> DataFrame:
    """``docs`` with a struct column of lang, score and accepted; no shuffle.

    Every row is judged on its own, repeated ones alike.  An existing column of the name
    ``result_col`` is replaced.
    """
    return docs.withColumn(result_col, identify_language(model, F.col(text_col)))
