"""WARC archives with long records in segments: writing, reading and reassembly.

The writer stores web captures as HTTP responses in chunked transfer framing, cuts records
beyond a size into continuation records, and stores a repeated payload once, with revisit
records for the other captures.  The reader groups continuation records by the record they
continue, puts them in order, verifies the total length and takes off the framing.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import file_system, new_file, new_folder, one_task_per_row, stored

SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORDS = ("record_id string, warc_type string, target string, refers_to string, payload_digest string, "
            "origin string, segment int, total_length long, block binary")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: dict, block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    pieces = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Take chunked framing off; chunk extensions and trailers are ignored."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def payload_of(block: bytes) -> bytes:
    """The payload of a whole HTTP response block."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def capture_records(key: str, url: str | None, payload: bytes | None, digest: str,
                    refers_to: str | None, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one capture: a response, in segments if it is long, or a revisit."""
    common = {"WARC-Target-URI": url and " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{key}>", "WARC-Refers-To": f"<{refers_to}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       **common}, _HTTP + b"\r\n")
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload or b"")
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield _record({"WARC-Type": "response", "WARC-Record-ID": f"<{key}>", **common}, block)
        return
    yield _record({"WARC-Type": "response", "WARC-Record-ID": f"<{key}>", "WARC-Segment-Number": 1, **common}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                       "WARC-Segment-Origin-ID": f"<{key}>", "WARC-Segment-Number": n,
                       "WARC-Segment-Total-Length": total}, part)


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, one record in memory at a time."""
    fs, inner = file_system(path)
    with fs.open_input_stream(inner, compression=None) as f:
        member, data, rest = zlib.decompressobj(31), [], b""
        while rest or (rest := f.read(1 << 20)):
            data.append(member.decompress(rest))
            rest = member.unused_data
            if member.eof:
                head, _, after = b"".join(data).partition(b"\r\n\r\n")
                lines = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
                headers = {k.lower(): v.strip() for k, v in lines}
                yield headers, after[:int(headers["content-length"])]
                member, data = zlib.decompressobj(31), []
        if data:
            raise ValueError(f"{path} ends inside a record")


def write_archives(captures: DataFrame, key_col: str, url_col: str, payload_col: str) -> DataFrame:
    """Write one record per capture to gzipped archives; returns the table of their paths.

    ``payload_col`` holds text or bytes; null is an empty payload.  Of captures with equal
    payloads that with the largest key is the response and the others are revisits that name
    it.  Keys become record ids ``urn:capture:<key>``; rows without one are left out.  Rows that
    repeat a key are one capture, with the payload whose digest is largest.
    """
    body = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    source = captures.select(F.col(key_col).alias("key"), F.col(url_col).alias("url"), body.alias("body"))
    digests = stored(source.filter("key IS NOT NULL").groupBy("key").agg(F.max(F.sha1("body")).alias("sha1")), "payload-digests")
    first = digests.groupBy("sha1").agg(F.max("key").alias("response"))
    # Narrow rows only: a payload that many captures share is a hot key, which joins can split.
    decided = digests.join(first, "sha1").select("key", "sha1", "response")
    # Payloads of revisits aren't needed and stay behind.
    decided = decided.withColumnRenamed("key", "k").withColumnRenamed("sha1", "s")
    rows = (source.withColumn("sha1", F.sha1("body")).join(decided, (F.col("key") == F.col("k")) & (F.col("sha1") == F.col("s")))
                  .select(F.col("key").cast("string"), "url", "sha1",
                          F.when(F.col("key") == F.col("response"), F.col("body")).alias("body"),
                          F.when(F.col("key") != F.col("response"), F.col("response").cast("string")).alias("refers_to")))
    folder = new_folder(captures.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = None
        for batch in batches:
            if out is None and batch.num_rows:
                fs, inner = file_system(folder)
                fs.create_dir(inner, recursive=True)
                path = new_file(folder, ".warc.gz")
                out = fs.open_output_stream(file_system(path)[1], compression=None)
            for r in batch.to_pylist():
                refers_to = r["refers_to"] and f"urn:capture:{r['refers_to']}"
                digest = base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                for record in capture_records(f"urn:capture:{r['key']}", r["url"], r["body"], digest, refers_to):
                    out.write(record)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(rows.mapInArrow(write, "path string"), "warc-paths")


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of the archives at ``paths(path)``, segments still apart.

    ``segment`` is 0 for a record that isn't segmented."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RECORDS.split(", ")]
        kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                for h, block in read_records(path):
                    bare = {k: h[k].strip("<>") for k in ("warc-record-id", "warc-refers-to", "warc-segment-origin-id") if k in h}
                    total = h.get("warc-segment-total-length")
                    digest = h.get("warc-payload-digest")
                    rows.append((bare["warc-record-id"], h["warc-type"], h.get("warc-target-uri"), bare.get("warc-refers-to"),
                                 digest and digest.removeprefix("sha1:"), bare.get("warc-segment-origin-id", bare["warc-record-id"]),
                                 int(h.get("warc-segment-number", 0)), total and int(total), block))
                    size += len(block)
                    if size > 1 << 23:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return one_task_per_row(paths).mapInArrow(read, _RECORDS)


def whole_payload(blocks: Column, with_payload: bool = False) -> Column:
    """Struct of payload_bytes and payload_digest of an HTTP response, given as the array of
    its segments in order, and payload if asked for.  Null for null."""
    kind = "payload_bytes long, payload_digest string" + ", payload binary" * with_payload

    @F.arrow_udf(kind)
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for responses in batches:
            payloads = [payload_of(b"".join(r.as_py())) if r.is_valid else None for r in responses]
            columns = [pa.array([None if p is None else len(p) for p in payloads], pa.int64()),
                       pa.array([None if p is None else base32_sha1(p) for p in payloads], pa.string())]
            names = ["payload_bytes", "payload_digest"]
            if with_payload:
                columns, names = [*columns, pa.array(payloads, pa.binary())], [*names, "payload"]
            yield pa.StructArray.from_arrays(columns, names=names)

    return decode(blocks)


def reassemble(records: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per response or revisit, with continuation records put back in place.

    Returns record_id, warc_type, target, refers_to, declared_digest, complete, and
    payload_bytes, payload_digest and payload as found.  ``complete`` is false when a segment is
    missing or repeated with other content, or the total length is wrong; such records have a
    null payload.  Segments may lie in any order and in different files, and may be repeated.
    """
    segment = F.struct("segment", "total_length", "block")
    whole = (records.groupBy("origin").agg(
        F.sort_array(F.collect_set(segment)).alias("s"), F.max("total_length").alias("total"),
        *(F.max(F.when(F.col("warc_type") != "continuation", F.col(c))).alias(c)
          for c in ("warc_type", "target", "refers_to", "payload_digest"))))
    length = F.expr("aggregate(s, 0L, (n, x) -> n + octet_length(x.block))")
    alone = F.col("s.segment") == F.array(F.lit(0))
    in_order = (F.col("s.segment") == F.sequence(F.lit(1), F.size("s"))) & (F.col("total") == length)
    checked = whole.withColumn("complete", F.coalesce(alone | in_order, F.lit(False)))
    blocks = F.when(F.col("complete") & (F.col("warc_type") == "response"), F.col("s.block"))
    return (checked.withColumn("p", whole_payload(blocks, with_payload))
                   .select(F.col("origin").alias("record_id"), "warc_type", "target", "refers_to",
                           F.col("payload_digest").alias("declared_digest"), "complete", "p.*"))
