"""Write web pages as segmented WARC archives and read such archives back.

A record's block is an HTTP response whose body travels in chunked framing.  Blocks above
``SEGMENT_BYTES`` are cut: the first record holds segment 1, ``continuation`` records name
it as their origin and carry the following segments, and the last one states the total
length.  Reading puts the segments in order, checks that length and removes the framing.
A page whose payload was archived before becomes a ``revisit`` record without a body.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.workers import frees_memory

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 500
#: Payloads below this size are always archived in full.
REVISIT_BYTES = 100
END = b"\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORD = ("record_id string, record_type string, url string, page_id long, digest string, refers_to string, "
           "origin_id string, segment int, total_length long, block binary")


def _chunked(payload: bytes) -> bytes:
    parts = [payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2
        if not size:
            return b"".join(out)
        if len(body) < at + size + 2:
            raise ValueError("the body ends inside a chunk")
        out.append(body[at:at + size])
        at += size + 2


def _record(kind: str, record_id: str, fields: dict, block: bytes) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>"} | fields | {"Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + END + block


def _page_records(url, page_id, html, digest, record_id, refers_to, segment_bytes) -> Iterator[bytes]:
    fields = {"WARC-Target-URI": None if url is None else re.sub(r"\s", "%20", url), "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id}
    if refers_to:
        yield _record("revisit", record_id, fields | {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{refers_to}>"}, _HTTP)
        return
    block = _HTTP + _chunked((html or "").encode())
    cuts = range(0, len(block), segment_bytes)
    for k, at in enumerate(cuts, 1):
        number = {"WARC-Segment-Number": k} if len(cuts) > 1 else {}
        if k == 1:
            yield _record("response", record_id, fields | number, block[:segment_bytes])
        else:
            last = {"WARC-Segment-Total-Length": len(block)} if k == len(cuts) else {}
            yield _record("continuation", f"{record_id}:{k}",
                          number | {"WARC-Segment-Origin-ID": f"<{record_id}>"} | last, block[at:at + segment_bytes])


@frees_memory
def _archive(batches: Iterator[pa.RecordBatch], segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 64):
            rows = zip(*(batch.slice(k, 64).column(c).to_pylist() for c in range(batch.num_columns)))
            records = [x for row in rows for x in _page_records(*row, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Archive ``page_id``, ``url`` and ``html`` into gzip files in the new folder ``path``.

    Null html counts as empty.  Of pages with equal payloads of ``REVISIT_BYTES`` or more,
    the one with the smallest id is archived and the others refer to it.  Pages without an
    id are archived in full.  Rows repeated in full give one record when read back.
    """
    payload = F.coalesce("html", F.lit(""))
    name = lambda page, digest: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("none")),
                                         F.lit(":"), digest)
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    first = (pages.where(F.octet_length(payload) >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeat = F.col("first_id") < F.col("page_id")
    rows = pages.join(first, "digest", "left").select(
        "url", "page_id", F.when(repeat, F.lit(None)).otherwise(F.col("html")).alias("html"), "digest",
        name(F.col("page_id"), F.col("digest")).alias("record_id"),
        F.when(repeat, name(F.col("first_id"), F.col("digest"))).alias("refers_to"))
    (rows.mapInArrow(partial(_archive, segment_bytes=segment_bytes), "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _records(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzip, however many gzip members it has."""
    if content[:2] == b"\x1f\x8b":
        parts, rest = [], content
        while rest:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(rest))
            rest = member.unused_data
        content = b"".join(parts)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(END, at)
        head = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:] if ": " in line)
        at = end + len(END) + int(head["Content-Length"])
        number = lambda k: int(head[k]) if k in head else None
        bare = lambda k: head[k].strip("<>") if k in head else None
        yield {"record_id": bare("WARC-Record-ID"), "record_type": head["WARC-Type"], "url": head.get("WARC-Target-URI"),
               "page_id": number("Page-ID"), "digest": head.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None,
               "refers_to": bare("WARC-Refers-To"), "origin_id": bare("WARC-Segment-Origin-ID"),
               "segment": number("WARC-Segment-Number"), "total_length": number("WARC-Segment-Total-Length"),
               "block": content[end + len(END):at]}


@frees_memory
def _parse(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            held = []
            for record in _records(content.as_py()):
                held.append(record)
                if len(held) == 64:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held = []
            yield pa.RecordBatch.from_pylist(held, schema)


@frees_memory
def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        for kind, blocks, total in zip(*(batch.column(c).to_pylist() for c in (0, 1, 2))):
            block = b"".join(blocks)
            if total is not None and total != len(block):
                raise ValueError(f"segments hold {len(block)} bytes of {total}")
            head, _, body = block.partition(END)
            chunked = b"transfer-encoding: chunked" in head.lower()
            payloads.append(None if kind == "revisit" else unchunked(body) if chunked else body)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[3:], pa.array(payloads, pa.binary()),
             pa.array([None if p is None else hashlib.sha256(p).hexdigest() for p in payloads], pa.string())],
            ["record_type" if k == "type" else k for k in batch.schema.names[3:]] + ["payload", "payload_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record: ids, type, url, the decoded payload and its SHA-256.

    A revisit has no payload; ``refers_to`` names the record that has it.  Missing segments
    or a wrong total length raise.
    """
    arrow = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("page_id", pa.int64()),
                       ("digest", pa.string()), ("refers_to", pa.string()), ("origin_id", pa.string()),
                       ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())])
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(partial(_parse, schema=arrow), _RECORD)
    names = ["record_id", "record_type", "url", "page_id", "refers_to", "digest"]
    whole = records.where("segment is null").select(
        "record_type", F.array("block").alias("blocks"), F.lit(None).cast("long").alias("total_length"), *names[:1],
        F.col("record_type").alias("type"), *names[2:])
    parts = F.array_sort(F.collect_set(F.struct("segment", "block")))
    head = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    cut = (records.where("segment is not null").withColumn("origin", F.coalesce("origin_id", "record_id"))
           .groupBy("origin").agg(parts.alias("parts"), F.max("total_length").alias("total_length"),
                                  *[head(c) for c in names[1:]])
           .select("record_type", F.col("parts.block").alias("blocks"), F.coalesce("total_length", F.lit(-1)).alias("total_length"),
                   F.col("origin").alias("record_id"), F.col("record_type").alias("type"), *names[2:]))
    return whole.unionByName(cut).mapInArrow(
        _decode, "record_id string, record_type string, url string, page_id long, refers_to string, digest string, "
                 "payload binary, payload_digest string")


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """Per archived page: payload size and digest, record type and the page a revisit refers to."""
    read = read_archives(spark, path).select(
        "record_id", "record_type", "page_id", "refers_to", F.octet_length("payload").cast("long").alias("n"), "payload_digest")
    read = read.dropDuplicates(["record_id"])
    full = read.where("record_type = 'response'").select(
        F.col("record_id").alias("full_id"), F.col("page_id").alias("full_page"), F.col("n").alias("full_n"),
        F.col("payload_digest").alias("full_digest"))
    return read.join(full, read["refers_to"] == full["full_id"], "left").select(
        "page_id", F.coalesce("n", "full_n").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("full_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("full_page").alias("refers_to"))
