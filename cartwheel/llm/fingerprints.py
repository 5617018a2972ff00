"""Document fingerprints as Merkle trees, with SQL functions only.

A text is cut into paragraphs, and these are gathered into sections.  A paragraph's digest
comes from its text, a section's from its paragraphs' digests and the root's from the
sections'.  Equal roots mean equal texts.  Where roots differ, only sections that differ are
looked into, which tells how much of two texts is common and where an edit begins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A paragraph ends at a line end.  Long ones also end after a sentence, and after 160
#: characters at the latest, so that an edit leaves most of a text without lines as it was.
PARAGRAPH = r"[^\n]{1,30}+[^\n.!?]{0,129}+[.!?]?+\n*+|\n++"
#: A section ends after a paragraph whose digest ends in this digit, one in sixteen.  Since
#: the texts themselves set the ends, an insertion doesn't move those behind it.
SECTION_END = "0"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def merkle_tree(text: Column) -> Column:
    """Struct of the tree of a text; null counts as empty.

    - root: the fingerprint, 64 hexadecimal digits
    - size: number of different paragraphs
    - sections: array of (digest, paragraphs), with digests shortened to 64 bits, as they are
      only compared between two texts
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    # Digests in a row, cut into sections behind those that end one.
    listed = F.array_join(F.transform(pieces, F.md5), " ")
    sections = F.split(listed, f"(?<={SECTION_END}) ")

    def build(s: Column) -> Column:
        branch = F.transform(s, lambda x: F.struct(
            F.xxhash64(x).alias("digest"), F.transform(F.split(x, " "), lambda p: F.xxhash64(p)).alias("paragraphs")))
        return _let(branch, lambda b: F.struct(
            F.sha2(F.array_join(F.transform(s, F.md5), " "), 256).alias("root"),
            F.size(F.array_distinct(F.flatten(b["paragraphs"]))).alias("size"), b.alias("sections")))

    return _let(sections, build)


def _differing(tree: Column, other: Column) -> Column:
    """Paragraphs of the sections that ``other`` lacks."""
    return _let(F.array_except(tree["sections"]["digest"], other["sections"]["digest"]), lambda new: F.flatten(
        F.filter(tree["sections"], lambda s: F.array_contains(new, s["digest"]))["paragraphs"]))


def likeness(tree: Column, other: Column) -> Column:
    """Share of common paragraphs of two trees, from 0 to 1; 1 for equal texts.

    Repeated paragraphs count once.  Null if a tree is null.
    """
    def compare(pair: Column) -> Column:
        apart = F.size(F.array_except(pair["a"], pair["b"])) + F.size(F.array_except(pair["b"], pair["a"]))
        return 1 - apart / (tree["size"] + other["size"])

    rest = F.struct(_differing(tree, other).alias("a"), _differing(other, tree).alias("b"))
    return F.when(tree["root"] == other["root"], F.lit(1.0)).otherwise(_let(rest, compare))


def first_change(tree: Column, other: Column) -> Column:
    """Number of paragraphs before the first one that differs; null for equal texts."""
    def common(a: Column, b: Column) -> Column:
        """Length of the common beginning of two arrays."""
        return _let(F.arrays_zip(a.alias("a"), b.alias("b")), lambda z: F.coalesce(
            F.nullif(F.array_position(F.transform(z, lambda x: x["a"].eqNullSafe(x["b"])), False), F.lit(0)) - 1,
            F.size(z).cast("long")))

    def inside(n: Column) -> Column:
        before = F.aggregate(F.slice(tree["sections"], F.lit(1), n.cast("int")), F.lit(0).cast("long"),
                             lambda total, s: total + F.size(s["paragraphs"]))
        branch = lambda t: F.coalesce(F.get(t["sections"], n.cast("int"))["paragraphs"], F.array().cast("array<bigint>"))
        return before + common(branch(tree), branch(other))

    return F.when(tree["root"] != other["root"], _let(common(tree["sections"]["digest"], other["sections"]["digest"]), inside))
