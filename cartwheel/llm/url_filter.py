"""Filtering web captures by the lists that were in force when they were fetched.

List entries are dated: a domain is blocked from one day, allowed from another, taken off
later.  Each entry is valid until the next one for its domain, and a capture is judged by
the entries valid at its fetch time, its own host's before those of parent domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Validity is cut into periods of so many seconds, so that a capture only meets the
#: entries of its own period.
PERIOD = 30 * 86_400
#: When a domain has several entries of one time, the first of these counts.
ACTIONS = ["block", "allow", "remove"]


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without port, user or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Turn ``entries(domain, action, listed_at)`` into intervals (domain, action, valid_from,
    valid_to), open at the end; ``remove`` ends an interval and starts none.

    Rows with a null or an unknown action are ignored, repeated ones count once.
    """
    clean = (entries.select(F.lower(F.trim("domain")).alias("domain"), "action", "listed_at").dropna()
                    .filter(F.col("action").isin(ACTIONS)))
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    one = clean.groupBy("domain", "listed_at").agg(F.min_by("action", rank).alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return (one.select("domain", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to"))
               .filter("action != 'remove'"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """One row per capture: id, host, action and domain of the entry that decides (null where
    none is valid), valid_from and kept, false if that entry blocks.

    Captures without host or time are kept undecided.  Extra columns are ignored.  Rows that
    repeat an id are judged one by one.  A host with a large share of all captures is a hot join key, which adaptive
    execution splits; its entries of other periods never meet it.
    """
    rows = captures.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), F.col(time_col).alias("at"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (rows.filter("host IS NOT NULL AND at IS NOT NULL")
                 .select("id", "host", "at", F.posexplode(domains).alias("depth", "domain"))
                 .withColumn("period", F.floor(F.unix_timestamp("at") / PERIOD)))
    intervals = validity(entries)
    last = rows.agg(F.max("at").alias("last"))  # one row
    ends = F.greatest("valid_from", F.least(F.coalesce("valid_to", "last"), "last"))
    periods = F.sequence(F.floor(F.unix_timestamp("valid_from") / PERIOD), F.floor(F.unix_timestamp(ends) / PERIOD))
    active = intervals.crossJoin(F.broadcast(last)).filter("last IS NOT NULL").select(
        "domain", "action", "valid_from", "valid_to", F.explode(periods).alias("period"))
    valid = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    decided = (asked.join(active, ["domain", "period"]).filter(valid).groupBy("id", "host", "at")
                    .agg(F.min_by(F.struct("action", "domain", "valid_from"), "depth").alias("entry")))
    same = F.col("r.id").eqNullSafe(F.col("d.id")) & (F.col("r.host") == F.col("d.host")) & (F.col("r.at") == F.col("d.at"))
    return (rows.alias("r").join(decided.alias("d"), same, "left")
                .select("r.id", "r.host", "entry.*", (~F.col("entry.action").eqNullSafe("block")).alias("kept")))
