"""Token ids in a compact binary format: byte planes of fixed-size blocks.

A shard file holds the ids of consecutive documents.  Ids are cut into blocks of
``BLOCK_IDS``; each block is transposed so that the first bytes of all its ids stand
together, then the second bytes and so on, and each of these planes is compressed with
zstandard.  High bytes of small ids are nearly constant, so their planes almost vanish.

File layout: the planes of all blocks, then a chunk index (one row per block: ids,
offset and compressed length of each plane), then a document table (id and number of
tokens in order), both as compressed Arrow streams, then a footer with their lengths and
a magic number.  A reader that wants some ids seeks to their blocks through the index.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.storage import file_system, new_file, new_folder, one_task_per_row, stored

BLOCK_IDS = 1 << 16
ID_BYTES = 4
MAGIC = b"IDPLANE1"
_FOOTER = struct.Struct("<QQ8s")
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000

#: White space as the tokenizer's split pattern understands it (Unicode White_Space).
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


#: Letters that make up plain words; words with others are cut at spaces only.
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: Cuts only where the split pattern of the tokenizer does: around words that space or
#: punctuation follows, and else between anything and the space after it.
_PIECES = re.compile(f" ?[{_LETTERS}]+(?=[{_SPACE},.;:!?]|$)|[,.;:!?]+(?=[{_SPACE}]|$)|\n(?=[^{_SPACE}])"
                     f"|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")


def _byte_alphabet() -> dict[int, int]:
    """Code points by which byte-level BPE writes the 256 bytes: printable ones as they are,
    the others in order from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + i for i, b in enumerate(others)}


class WordCachedEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Texts are cut where the tokenizer always starts a new token, and each distinct piece is
    encoded once.  The result equals encoding the whole text.  Texts that spell out one of the
    tokenizer's added tokens are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values() if t.content]
        self._alphabet = _byte_alphabet()
        self._ids: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        split, merge = self._tokenizer.model.tokenize, self._alphabet
        others = []
        for p in pieces:
            if _PLAIN_WORD.fullmatch(p):
                # One word is one unit of the split pattern, so its merges are all there is to do.
                tokens = split(p.encode().decode("latin-1").translate(merge))
                self._ids[p] = array("I", [t.id for t in tokens]).tobytes()
            else:
                others.append(p)
        for p, e in zip(others, self._tokenizer.encode_batch(others, add_special_tokens=False)):
            self._ids[p] = array("I", e.ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = [None if any(a in t for a in self._added) else _PIECES.findall(t) for t in texts]
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids.clear()
        self._learn(set(chain.from_iterable(filter(None, cut))).difference(self._ids))
        get = self._ids.__getitem__
        for text, pieces in zip(texts, cut):
            if pieces is None:
                yield np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                yield np.frombuffer(b"".join(map(get, pieces)), np.uint32)


@lru_cache(1)
def encoder(tokenizer_file: str) -> WordCachedEncoder:
    """One per Python worker, whose later tasks profit from the words it knows."""
    return WordCachedEncoder(tokenizer_file)


def pack_block(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """The compressed byte planes of one block, lowest byte first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T)
    return [compressor.compress(p.tobytes()) for p in planes]


def unpack_block(planes: list[bytes], n: int) -> np.ndarray:
    raw = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p, max_output_size=n), np.uint8)
           for p in planes]
    return np.ascontiguousarray(np.stack(raw, axis=1)).view("<u4").reshape(-1)


def _arrow_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class ShardWriter:
    """Appends documents to one shard file; holds one block of ids at a time."""

    def __init__(self, out, id_type: pa.DataType):
        self._out, self._id_type = out, id_type
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = self._offset = self.n_tokens = 0
        self._blocks: list[tuple] = []
        self._doc_ids: list[pa.Array] = []
        self._counts: list[int] = []

    def add(self, doc_ids: pa.Array, documents: Iterator[np.ndarray]) -> None:
        self._doc_ids.append(doc_ids)
        for ids in documents:
            self._counts.append(len(ids))
            self.n_tokens += len(ids)
            self._waiting.append(ids)
            self._n_waiting += len(ids)
            if self._n_waiting >= BLOCK_IDS:
                self._flush(whole_blocks=True)

    def _flush(self, whole_blocks: bool) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.empty(0, np.uint32)
        end = len(ids) // BLOCK_IDS * BLOCK_IDS if whole_blocks else len(ids)
        for i in range(0, end, BLOCK_IDS):
            block = ids[i:min(i + BLOCK_IDS, end)]
            planes = pack_block(block, self._compressor)
            self._blocks.append((len(block), self._offset, [len(p) for p in planes]))
            for p in planes:
                self._out.write(p)
                self._offset += len(p)
        self._waiting, self._n_waiting = [ids[end:]], len(ids) - end

    def close(self) -> None:
        self._flush(whole_blocks=False)
        n, offset, lengths = zip(*self._blocks) if self._blocks else ((), (), ())
        index = _arrow_bytes(pa.table({
            "n_ids": pa.array(n, pa.int32()), "offset": pa.array(offset, pa.int64()),
            "plane_bytes": pa.array(lengths, pa.list_(pa.int32()))}))
        documents = _arrow_bytes(pa.table({
            "doc_id": pa.chunked_array(self._doc_ids, self._id_type),
            "n_tokens": pa.array(self._counts, pa.int64())}))
        for part in (index, documents, _FOOTER.pack(len(index), len(documents), MAGIC)):
            self._out.write(part)


def read_shard(path: str) -> Iterator[tuple[object, int, Iterator[np.ndarray]]]:
    """Documents of a shard in order: id, number of tokens, and the ids in pieces.

    Take each document's pieces before asking for the next document.
    """
    fs, inner = file_system(path)
    with fs.open_input_file(inner) as f:
        size = f.size()
        n_index, n_documents, magic = _FOOTER.unpack(f.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token shard: {path}")
        at = size - _FOOTER.size - n_documents
        documents = pa.ipc.open_stream(f.read_at(n_documents, at)).read_all()
        index = pa.ipc.open_stream(f.read_at(n_index, at - n_index)).read_all().to_pylist()

        def blocks():
            for b in index:
                raw, at, planes = f.read_at(sum(b["plane_bytes"]), b["offset"]), 0, []
                for n in b["plane_bytes"]:
                    planes.append(raw[at:at + n])
                    at += n
                yield unpack_block(planes, b["n_ids"])

        source, rest = blocks(), np.empty(0, np.uint32)

        def pieces(n):
            nonlocal rest
            while n:
                if not len(rest):
                    rest = next(source)
                piece, rest = rest[:n], rest[n:]
                n -= len(piece)
                yield piece

        for batch in documents.to_batches():
            for doc_id, n in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist()):
                yield doc_id, n, pieces(n)


def write_token_shards(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                       text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Encode ``text_col`` and write shard files in ascending ``id_col`` order.

    Returns the manifest, one row per file: shard (ascending in document order), path,
    n_docs, n_tokens and start, the number of ids in all earlier shards.

    A null text is an empty one; every document ends with ``end_id``, so an empty
    document has one token.  Null ids come first; repeated ids all stay, in a fixed order
    of their texts.  Other columns are ignored.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "token-shards")
    id_type = pa.int64() if isinstance(docs.schema[id_col].dataType, T.LongType) else None

    def write(batches):
        writer = path = out = None
        n_docs = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                fs, inner = file_system(folder)
                fs.create_dir(inner, recursive=True)
                path = new_file(folder, ".ids")
                out = fs.open_output_stream(file_system(path)[1])
                writer = ShardWriter(out, id_type or batch.column(0).type)
            n_docs += batch.num_rows
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                texts = [t or "" for t in some.column(1).to_pylist()]
                writer.add(some.column(0), (np.append(ids, np.uint32(end_id)) for ids in encoder(tokenizer_file).encode(texts)))
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                "n_docs": pa.array([n_docs], pa.int64()),
                "n_tokens": pa.array([writer.n_tokens], pa.int64())})

    ordered = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .repartitionByRange("id").sortWithinPartitions("id", "text"))
    manifest = stored(ordered.mapInArrow(write, "shard int, path string, n_docs long, n_tokens long"),
                      "token-manifest")
    # One row per shard file.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long"))


def read_token_shards(manifest: DataFrame, id_type: str = "long") -> DataFrame:
    """One row per document, from the files alone: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32 over its ids as little-endian 32-bit integers."""

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, n, pieces in read_shard(path):
                    crc = 0
                    for p in pieces:
                        crc = zlib.crc32(np.ascontiguousarray(p), crc)
                    rows.append((doc_id, start, n, crc))
                    start += n
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    def _batch(rows):
        names = ("doc_id", "start", "n_tokens", "ids_crc32")
        return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

    files = one_task_per_row(manifest.select("path", "start"))
    return files.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
