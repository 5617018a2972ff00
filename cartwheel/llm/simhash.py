"""Near-duplicates by SimHash: 64-bit fingerprints that differ in a few bits.

Each bit of a fingerprint is the majority of that bit over the hashes of a text's word
shingles, so similar texts get similar fingerprints.  All pairs within the radius are
found exactly:

1. Equal fingerprints are merged first; each class is compared once.
2. A radius of r bits leaves at least one of r + 1 equal slices of the fingerprint
   untouched, so two linked fingerprints meet in the group of a slice they share.  Groups
   beyond ``TILE_ROWS`` are cut into parts, and each pair of parts is a task's work unit.
3. Inside a unit, fingerprints are sorted by population count and compared tile by tile
   with exclusive-or and bit counts.  Tile pairs whose population counts differ by more
   than the radius are skipped.
4. A unit reports a spanning forest of the links it found, never all pairs; connected
   components of those are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.storage import stored

SEED = 42
#: Expected rows of a part of a group; bounds the memory of a work unit.
PART_ROWS = 1 << 15
#: Fingerprints on each side of one vectorised comparison.
TILE = 512
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits over the XXH64 values of all shingles, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    form = b" ".join([b"%b"] * min(shingle_words, len(words)))
    shifted = [words[i:i + count] for i in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    totals = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        some = zip(*(w[start:start + (1 << 16)] for w in shifted))
        hashes = np.array([digest(form % shingle, SEED) for shingle in some], np.uint64)
        # Eight counters share a 64-bit word, one per byte, for up to 255 hashes.
        runs = np.arange(0, len(hashes), 255)
        for bit in range(8):
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, runs)
            totals[bit::8] += lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > count, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint as a signed 64-bit integer with the same bits; 0 for a null text."""

    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = [fingerprint((t.as_py() or "").encode("utf-8", "replace"), shingle_words) for t in texts]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return compute(text)


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of linked rows; every tree's root is its smallest row."""
    while True:
        a, b = parent[a], parent[b]
        open_links = a != b
        if not open_links.any():
            return
        a, b = a[open_links], b[open_links]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def forest(unit: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the root of its tree of links between rows of the same unit.

    Rows must be sorted by unit and, inside a unit, by population count.
    """
    parent = np.arange(len(prints))
    bits = np.bitwise_count(prints).astype(np.int16)
    starts = range(0, len(prints), TILE)
    for i in starts:
        left = slice(i, i + TILE)
        last_unit, most = unit[left][-1], bits[left][-1] + radius
        for j in starts[i // TILE:]:
            right = slice(j, j + TILE)
            if unit[j] != last_unit and j > i:
                break  # no later tile shares a unit with this one
            if j > i and bits[j] > most:
                break  # the population counts of this unit only grow from here on
            near = np.bitwise_count(prints[left, None] ^ prints[None, right]) <= radius
            near &= unit[left, None] == unit[None, right]
            a, b = np.nonzero(near)
            _merge(parent, a + i, b + j)
    return parent


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint (signed 64-bit), component_id, the smallest
    id reachable over links of at most ``radius`` differing bits, and links, the number of
    other documents in the same fingerprint class.

    Texts without words (null, empty, blank) have fingerprint 0 and are linked like any
    other.  Repeated ids keep their rows.  Extra columns are ignored.  An empty table
    gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                simhash(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("size")),
                     "fingerprint-classes")
    found = connected_components(links_within(classes, radius))
    component = F.coalesce("component", F.col("c.id"))
    labelled = (classes.alias("c").join(found.withColumnRenamed("id", "linked"), F.col("c.id") == F.col("linked"), "left")
                       .select("fingerprint", component.alias("component_id"), (F.col("size") - 1).alias("links")))
    return prints.join(labelled, "fingerprint").select("id", "fingerprint", "component_id", "links")


def links_within(classes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between ids of ``classes(fingerprint, id)``, distinct fingerprints,
    that connect exactly the rows within ``radius`` bits of each other."""
    slices = radius + 1
    width = -(-64 // slices)
    mask = (1 << width) - 1
    keys = F.array(*(F.struct(F.lit(i).alias("slice"),
                              F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit(mask)).alias("value"))
                     for i in range(slices)))
    rows = classes.select("fingerprint", "id", F.explode(keys).alias("k")).select("fingerprint", "id", "k.*")
    # A group of n rows has ceil(n / PART_ROWS) parts; one for nearly all groups.
    parts = (rows.groupBy("slice", "value").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    units = (rows.join(parts, ["slice", "value"])
                 .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .select("slice", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         "fingerprint", "id"))
    unit = F.xxhash64("slice", "value", "i", "j")
    ordered = (units.select(unit.alias("unit"), "fingerprint", "id").repartition("unit")
                    .sortWithinPartitions("unit", F.bit_count("fingerprint")))
    id_type = classes.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(_unit_links(radius), f"a {id_type}, b {id_type}")


def _unit_links(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> pa.RecordBatch:
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            root = forest(table["unit"].to_numpy(), prints, radius)
            child = np.flatnonzero(root != np.arange(len(root)))
            ids = table["id"].combine_chunks()
            return pa.RecordBatch.from_arrays([ids.take(pa.array(child)), ids.take(pa.array(root[child]))], ["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # Hand on whole units; the last unit of a batch may go on in the next.
            unit = batch["unit"].to_numpy()
            cut = int(np.searchsorted(unit, unit[-1]))
            if cut:
                yield linked(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield linked(pa.Table.from_batches(waiting))

    return compare
