"""Mixing sources to target weights by weighted fair queueing, with SQL functions only.

Every source queues its documents in a shuffled order, once per allowed repetition.  A
copy's virtual finish time is the number of words its source has queued up to and
including it, divided by the source's target.  Serving all queues in order of these times
gives each source words in proportion to its target at any moment; the mix is what has
been served when the total budget is spent.

Running totals over billions of rows never pass through one task: rows are dealt to
slices (ranges of a source's shuffled order, then of time), slices are totalled, and the
totals before a slice are added to running totals inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored

#: Slices of time.  Their totals meet in one task, and so do the copies of one slice.
TIME_SLICES = 1 << 16


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(sources: DataFrame, budget: float, repeats: int) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    Targets follow the weights and add up to ``budget``.  A source stops at ``repeats``
    times its size; what it can't use goes to the others by weight, until none is above.
    Only two sums per pass reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(repeats))
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        used, weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                   F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        if not weight or (budget - used) / weight <= level:
            break
        level = (budget - used) / weight
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def _null_safe(left: str, right: str, columns: list[str]) -> Column:
    matches = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    return matches[0] if len(matches) == 1 else matches[0] & matches[1]


def _place(seed: int, id_col: str, text_col: str) -> Column:
    """Where a document stands in the shuffled order of its source."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def _sizes(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              count_words(F.col(text_col)).alias("size"),
                              _place(seed, id_col, text_col).alias("place")), "mix-sizes")


def _copies(size: Column, place: Column) -> Column:
    """How often a document is taken, next to ``e``, its source's row of ``serve_queues``."""
    again = F.when(place <= F.col("e.end_place"), 1).otherwise(0)
    return F.when(size > 0, F.coalesce(F.col("e.end_pass") + again, F.lit(0))).otherwise(0).cast("int")


def serve_queues(sized: DataFrame, weights: DataFrame, budget_share: float, repeats: int) -> DataFrame:
    """Where the mix stops in each source's queue.

    One row per source: source_size, target, and end_pass and end_place, the last copy that
    is taken (null if none is).
    """
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    budget = budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    weighted = (totals.alias("t").join(weights.alias("w"), _null_safe("t", "w", ["source"]), "left")
                      .select("t.*", F.coalesce("w.weight", F.lit(0)).cast("double").alias("weight")))
    sources = stored(share_budget(weighted, budget, repeats).drop("weight"), "mix-targets")

    # Words queued by the source up to and including each document.
    slice_of_place = F.shiftright("place", 54).cast("int")  # 1024 even ranges of the hash
    placed = sized.withColumn("slice", slice_of_place)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("source", "slice").agg(F.sum("size").alias("words"))
                    .select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")))
    order = Window.partitionBy("source", "slice").orderBy("place")  # equal places count together
    queued = (placed.withColumn("running", F.sum("size").over(order)).alias("p")
                    .join(before.alias("b"), _null_safe("p", "b", ["source", "slice"]))
                    .select("p.*", (F.col("b.before") + F.col("running")).alias("queued")))

    # Virtual finish times of all copies.  At time 1 every source has met its target.
    passes = F.sequence(F.lit(0), F.lit(repeats - 1))
    copies = (queued.alias("q").join(sources.alias("s"), _null_safe("q", "s", ["source"]))
                    .select("q.source", "q.place", "q.size", "source_size", "queued", "target", F.explode(passes).alias("pass"))
                    .filter("target > 0 AND size > 0")
                    .withColumn("finish", (F.col("queued") + F.col("pass") * F.col("source_size")) / F.col("target")))
    # Even slices of f / (1 + f), so that there are TIME_SLICES of them for any finish time f.
    times = stored(copies.withColumn("slice", F.floor(F.col("finish") / (1 + F.col("finish")) * TIME_SLICES))
                         .select("source", "place", "pass", "size", "finish", "slice"), "mix-times")
    served = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    spent = (times.groupBy("slice").agg(F.sum("size").alias("words"))
                  .withColumn("served", F.sum("words").over(served)).filter(F.col("served") > F.lit(budget))
                  .select("slice", (F.col("served") - F.col("words")).alias("before")).orderBy("slice").first())
    if spent is None:
        taken = times
    else:
        # The budget ends inside this slice; only its rows need exact places.
        order = Window.orderBy("finish", "source", "place")
        last = (times.filter(F.col("slice") == spent["slice"]).withColumn("running", F.sum("size").over(order))
                     .filter(F.col("running") <= F.lit(budget - spent["before"])).drop("running"))
        taken = times.filter(F.col("slice") < spent["slice"]).union(last)
    # What is taken of a source is the beginning of its queue, so its end says it all.
    ends = (taken.groupBy("source").agg(F.max(F.struct("pass", "place")).alias("end")))
    return stored(sources.alias("s").join(ends.alias("e"), _null_safe("s", "e", ["source"]), "left")
                         .select("s.*", F.col("end.pass").alias("end_pass"), F.col("end.place").alias("end_place")),
                  "mix-ends")


def plan_mix(docs: DataFrame, weights: DataFrame, budget_share: float = 1.5, repeats: int = 2, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    ``weights`` has one row (source, weight) per source; sources without one get nothing.
    The budget is ``budget_share`` times all words.  Returns id, source, size (words),
    source_size, target (of its source), copies (0 to ``repeats``) and taken, words with
    repetitions.  Documents are taken whole.

    The order within a source depends on ``seed``, id and text only, so runs agree.  A
    null source is a source of its own.  Rows equal in id and text finish together: all
    or none are taken.  Documents without words are never taken.  An empty table gives an
    empty result.
    """
    sized = _sizes(docs, seed, id_col, text_col, source_col)
    ends = serve_queues(sized, weights, budget_share, repeats)
    return (sized.alias("d").join(ends.alias("e"), _null_safe("d", "e", ["source"]))
                 .select("id", "d.source", "size", "source_size", "target",
                         _copies(F.col("size"), F.col("place")).alias("copies"))
                 .withColumn("taken", F.col("copies") * F.col("size")))


def take_mix(docs: DataFrame, weights: DataFrame, budget_share: float = 1.5, repeats: int = 2, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix that ``plan_mix`` describes, with all their columns; those
    taken twice appear twice.  Texts stay where they are: each row only needs the end of its
    source's queue."""
    ends = serve_queues(_sizes(docs, seed, id_col, text_col, source_col), weights, budget_share, repeats)
    copies = _copies(count_words(F.col(f"d.{text_col}")), _place(seed, f"d.{id_col}", f"d.{text_col}"))
    same = F.col(f"d.{source_col}").eqNullSafe(F.col("e.source"))
    return (docs.alias("d").join(ends.alias("e"), same)
                .select(F.struct("d.*").alias("row"), F.explode(F.array_repeat(F.lit(1), copies))).select("row.*"))
