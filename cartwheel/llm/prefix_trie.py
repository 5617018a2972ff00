"""The trie of shared conversation beginnings, for caching and for counting repeated tokens.

Every distinct beginning of a conversation is a node.  No tree is built:

1. A turn becomes a short key, a conversation the string of its keys, and equal
   conversations one row.  Sorted, all conversations with a common beginning lie together.
2. The sorted rows are cut into blocks.  Inside a block, a sparse table answers range minima
   over the lengths of the beginnings that neighbours share.  With it, each candidate
   beginning finds the first and the last row that share it by two binary searches of its own.
3. What a node needs are sums and minima over its rows.  Nodes that reach into other blocks
   are added up by key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored
from cartwheel.operators.ranking import global_index

#: Distinct conversations per block; bounds the memory of a task.
BLOCK_ROWS = 1 << 12
#: Conversation ids whose list is put together at once, by ranges of ids this wide.
ID_RANGE = 1 << 12
#: Bytes of a turn's key: a digest of role and text, and the length of the text.
_STEP = np.dtype([("digest", "V16"), ("chars", ">u4")])

_NODE = ("depth int, key binary, conv_id long, parent_key binary, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_KINDS = [pa.int32(), pa.binary(), pa.int64(), pa.binary(), *[pa.int64()] * 5, pa.string()]


def turn_keys(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
              text_col: str = "text") -> DataFrame:
    """Narrow rows (conv_id, place, step) that stand for turns.

    ``place`` counts from 1 in the order of ``turn_col``, nulls first, equal ones by role and
    text.  A null role or text is empty.  ``step`` is the same for turns with equal role and
    text.  Rows without a conversation are ignored.
    """
    filled = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"))
    return filled.select("conv_id", F.row_number().over(order).alias("place"),
                         F.concat(digest, F.lpad(F.hex(F.char_length("text")), 8, "0")).alias("step"))


class RangeMinimum:
    """Sparse table: the minimum of each run of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << len(self.levels) - 1) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from ``first`` to ``last``, both included, for each pair."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def extents(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row that share a beginning of ``depth`` turns with ``row``.

        Value i of the table is what rows i - 1 and i share.
        """
        left, right, rows = row.copy(), row.copy(), len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            level, width = self.levels[k], 1 << k
            inside = left >= width
            left -= width * (inside & (level[np.where(inside, left - width + 1, 0)] >= depth))
            inside = right + width < rows
            right += width * (inside & (level[np.where(inside, right + 1, 0)] >= depth))
        return left, right


def _shared(steps: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many first turns each row has in common with the row before it; -1 for row 0."""
    both = np.minimum(size[1:], size[:-1])
    # One place more than both have, which counts as different.
    first = np.concatenate([[0], np.cumsum(both + 1)])[:-1]
    turn = np.arange((both + 1).sum()) - np.repeat(first, both + 1)
    inside = turn < np.repeat(both, both + 1)
    here, before = (np.where(inside, np.repeat(s, both + 1) + turn, 0) for s in (start[1:], start[:-1]))
    words = steps.view(np.uint32).reshape(-1, _STEP.itemsize // 4)
    same = inside & (words[here] == words[before]).all(axis=1) if len(words) else inside
    found = np.minimum.reduceat(np.where(same, len(turn), turn), first) if len(first) else first
    return np.concatenate([[-1], found]).astype(np.int64)


def _block_nodes(rows: pa.Table, block: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one block.  Rows of neighbouring blocks only tell what the edges share."""
    paths = rows["path"].to_pylist()
    steps = np.frombuffer(b"".join(paths), _STEP)
    size = np.array([len(p) // _STEP.itemsize for p in paths], np.int64)
    start = np.cumsum(size) - size
    common = np.append(_shared(steps, start, size), -1)
    own = np.flatnonzero(rows["home"].to_numpy() == block)
    if not len(own):
        return  # after the last row
    a, b = own[0], own[-1] + 1
    edge_before, edge_after = common[a], common[b]

    size, start, convs = size[a:b], start[a:b], rows["n"].to_numpy()[a:b]
    common, following = common[a:b].copy(), common[a + 1:b + 1]
    chars = np.concatenate([[0], np.cumsum(steps["chars"].astype(np.int64))])
    so_far = lambda row, turns: chars[start[row] + turns] - chars[start[row]]
    every = np.arange(b - a)
    whole = so_far(every, size)
    entered = so_far(every, np.maximum(common, 0))
    entered[0] = so_far(0, max(edge_before, 0))
    common[0] = -1  # the first row has no neighbour in this block

    # A beginning is a candidate at the first row that has it.
    new = size - common
    first = np.cumsum(new) - new
    row = np.repeat(every, new)
    depth = np.arange(new.sum()) - np.repeat(first, new) + common[row] + 1
    table = RangeMinimum(common)
    left, right = table.extents(row, depth)
    up = np.maximum(depth - 1, 0)
    parent_left, parent_right = table.extents(row, up)
    parent = first[parent_left] + up - common[parent_left] - 1

    continued = (left == 0) & (depth <= edge_before)
    is_open = continued | (right == b - a - 1) & (depth <= edge_after)
    total = lambda x: (c := np.concatenate([[0], np.cumsum(x)]))[right + 1] - c[left]
    members, above = total(convs), so_far(row, up)
    # Members times text, less every text of the subtree once: what neighbours share isn't new.
    distinct = total(whole - entered) + np.where(continued, 0, entered[left] - above)
    saved = total(convs * whole) - members * above - distinct
    children = np.bincount(parent[~continued & (depth > 0)], minlength=len(row))
    smallest = RangeMinimum(rows["conv_id"].to_numpy()[a:b])

    keys = {0: hashlib.md5(b"").digest()}

    def key(node: int) -> bytes:
        at = start[row[node]]
        return hashlib.md5(steps[at:at + depth[node]].tobytes()).digest()

    for node in np.flatnonzero(is_open):
        keys[int(node)] = key(node)
    parent_open = (depth > 0) & is_open[parent]
    ends = np.where(depth == size[row], rows["ends"].to_numpy(zero_copy_only=False)[a:b][row], None)
    columns = [depth, [keys[i] if o else None for i, o in enumerate(is_open.tolist())], smallest.between(left, right),
               [keys[p] if o else None for p, o in zip(parent.tolist(), parent_open.tolist())],
               pa.array(smallest.between(parent_left, parent_right), mask=parent_open | (depth == 0)),
               members, children, total(following < size), saved, ends]
    made = pa.Table.from_arrays([pa.array(c, k) if not isinstance(c, pa.Array) else c for c, k in zip(columns, _KINDS)],
                                [c.split()[0] for c in _NODE.split(", ")])
    yield from made.to_batches(1 << 16)


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            block = batch["block"]
            if waiting and waiting[0]["block"][0] != block[0]:
                yield from _block_nodes(pa.Table.from_batches(waiting), waiting[0]["block"][0].as_py())
                waiting = []
            cut = int(np.searchsorted(block.to_numpy(), block[0].as_py(), "right"))
            waiting.append(batch.slice(0, cut))
            batch = batch.slice(cut)
    if waiting:
        yield from _block_nodes(pa.Table.from_batches(waiting), waiting[0]["block"][0].as_py())


def _join_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its pieces in order, whose id lists are only read, never held."""
    path, n, first, digest = None, 0, None, None

    def done():
        return pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "n": [n], "conv_id": [first],
                                           "ends": [digest.hexdigest()]})

    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if r["path"] != path:
                if digest:
                    out.append(done())
                path, n, first, digest = r["path"], 0, r["conv_id"], hashlib.sha256()
            digest.update((b"," if n else b"") + r["ids"].encode())
            n += r["n"]
        yield from pa.Table.from_batches(out).combine_chunks().to_batches() if out else []
    if digest:
        yield done()


def distinct_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct conversation once: path, n, conv_id (smallest) and ends, the SHA-256 of
    the ascending ids, joined by commas."""
    marked = turns.select("conv_id", F.struct("place", "step").alias("t")).union(
        conversations.select(F.col("conv_id").cast("long"), F.lit(None)).dropna(subset="conv_id"))
    steps = F.transform(F.array_sort(F.collect_list("t")), lambda t: t["step"])
    paths = marked.groupBy("conv_id").agg(F.unhex(F.array_join(steps, "")).alias("path"))
    pieces = (paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
                   .agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
                        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition("path").sortWithinPartitions("path", "part").select("path", "n", "conv_id", "ids")
                  .mapInArrow(_join_id_lists, "path binary, n long, conv_id long, ends string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (see ``turn_keys``).

    - conv_id: smallest id of the n_convs conversations that begin so; depth: number of turns
    - parent_conv_id: conv_id of the beginning without the last turn, null for the root
    - n_children: distinct next turns; n_leaves: beginnings below or here that nothing follows
    - saved_tokens: characters that a cache of common beginnings saves from here on
    - ends_sha256: SHA-256 of the ids, in ascending order and joined by commas, of the
      conversations that have no more turns

    ``conversations(conv_id)`` adds ids that may have no turns; those end at the root.
    Repeated ids count once.  Of turns with equal places, the smaller step comes first.
    Without any conversation the result is empty.
    """
    conversations = turns.select("conv_id") if conversations is None else conversations
    rows = global_index(distinct_paths(turns, conversations.select("conv_id").distinct()), [F.col("path").asc()], "at")
    home = F.floor(F.col("at") / BLOCK_ROWS)
    # A block also sees the last row before it and the first row after it.
    seen_by = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda i: F.floor((F.col("at") + i) / BLOCK_ROWS)))
    blocks = (rows.select(F.explode(seen_by).alias("block"), home.alias("home"), "at", "path", "n", "conv_id", "ends")
                  .filter("block >= 0").repartition("block").sortWithinPartitions("block", "at"))
    nodes = stored(blocks.mapInArrow(_by_block, _NODE), "trie-nodes")

    # At most two paths of nodes per block are open.
    merged = stored(nodes.filter("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256")), "trie-open-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.filter("key IS NULL AND parent_key IS NULL").select(columns)
    edge = nodes.filter("key IS NULL AND parent_key IS NOT NULL").drop("key", "parent_conv_id").unionByName(merged.drop("key"))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (inner.union(edge.join(parents, "parent_key", "left").select(columns))
                 .fillna({"ends_sha256": hashlib.sha256().hexdigest()}))
