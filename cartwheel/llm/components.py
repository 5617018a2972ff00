"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id reachable.

    Alternates two steps until nothing changes: each id hands its larger neighbours to
    its smallest neighbour, then its smaller ones.  Stars form around the smallest ids in
    a logarithmic number of passes, and the number of links never grows.  An id with very
    many links is only ever aggregated with partial sums and joined, so adaptive
    execution can split it.  Links of an id to itself and null ends are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .filter("u > v").distinct(), "links")
    state = None
    while True:
        # Larger neighbours move to the smallest of the neighbourhood.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.join(least, "u").filter("v > u")
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v").distinct())
        large = stored(large, "links")
        # Smaller neighbours, and the id itself, move to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(least.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
