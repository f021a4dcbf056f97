"""Find and cut long byte strings that occur more than once in a corpus.

The method is suffix sorting by bucket refinement, on the part of the text that can
matter.  Every position starts in the bucket of its first ``GRAM`` bytes.  A bucket is
refined by the bucket identifiers found ``GRAM`` bytes later, which gives buckets of equal
``MIN_BYTES`` strings.  Three things keep this far below one row per byte:

* Neighbouring positions whose string has the same smallest gram travel as one *run*; equal
  strings always have the same smallest gram at the same place.
* Runs are sorted by (gram bucket, identifier of the whole run).  Equal runs are settled at
  once.  Buckets with a single member drop out.
* Only runs that share a bucket with a different run are taken apart into single positions,
  one representative for each distinct run, and sorted again.

Sorted rows are compared with their neighbours as they stream by, so a string that a third
of all documents share needs no more memory than any other.

Identifiers have 64 bits and a match needs two of them to agree.
Null texts count as empty.  Texts shorter than ``MIN_BYTES`` never match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import ROW, numbered, written
from airshed.llm.textblocks import U64, Block, byte_blocks, mix, powers, prefix_sums
from airshed.llm.workers import frees_memory

MIN_BYTES = 200
GRAM = 100
#: A run that equals another; a lone run beside different ones; one of several equal runs, beside different ones.
SETTLED, LONE, SPEAKER = 0, 1, 2
RUNS = "doc_id long, at int, n int, bucket long, ident long"
STATES = "doc_id long, at int, n int, state int"


def _identifiers(data: np.ndarray, min_bytes: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of every gram, and of every string of ``min_bytes``."""
    sums = prefix_sums(data)
    _, inverse = powers(len(data))
    grams = mix((sums[gram:] - sums[:-gram]) * inverse[:len(data) - gram + 1])
    deep, depth = grams, gram
    while depth < min_bytes:  # refine by the identifiers of later offsets
        step = min(depth, min_bytes - depth)
        deep = mix(deep[:-step] * U64(3) + deep[step:])
        depth += step
    return grams, deep


def _block_runs(block: Block, min_bytes: int, gram: int) -> tuple[np.ndarray, ...] | None:
    """(document, offset, length, bucket, identifier) of each run of a block."""
    size = len(block.data)
    if size < min_bytes:
        return None
    grams, deep = _identifiers(block.data, min_bytes, gram)
    width = min_bytes - gram + 1
    low = U64(size.bit_length())
    least = (grams >> low << low) | np.arange(len(grams), dtype=U64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    anchor = (least & ((U64(1) << low) - U64(1))).astype(np.int64)
    doc = np.repeat(np.arange(block.n_docs), np.diff(block.bounds))[:len(anchor)]
    anchor[np.arange(len(anchor)) + min_bytes > block.bounds[1:][doc]] = -1  # it would cross into the next text
    change = np.flatnonzero(np.diff(anchor, prepend=-2))
    first, end = change, np.append(change[1:], len(anchor))
    real = anchor[first] >= 0
    first, end = first[real], end[real]
    if not len(first):
        return None
    at = anchor[first]
    ident = mix(deep[first] * U64(5) + deep[end - 1] * U64(7)
                + ((at - first).astype(U64) << U64(20)) + (end - first).astype(U64))
    return doc[first], first - block.bounds[doc[first]], end - first, grams[at], ident


def _emit(names: list[str], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


@frees_memory
def _runs(batches: Iterator[pa.RecordBatch], min_bytes: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for block in byte_blocks(batch.column(1)):
            found = _block_runs(block, min_bytes, gram)
            if found:
                doc, at, n, bucket, ident = found
                yield _emit(["doc_id", "at", "n", "bucket", "ident"],
                            [ids[block.first + doc], at.astype(np.int32), n.astype(np.int32),
                             bucket.view(np.int64), ident.view(np.int64)])


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], bool]]:
    """Sorted rows, each batch with the last row of the one before and the first of the next.

    Missing neighbours at either end are left out; the flag pairs say which exist.
    """
    held: dict[str, np.ndarray] | None = None
    before: dict[str, np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = {k: batch.column(i).to_numpy(zero_copy_only=False) for i, k in enumerate(batch.schema.names)}
        if held is not None:
            yield _joined(before, held, now)
            before = {k: v[-1:] for k, v in held.items()}
        held = now
    if held is not None:
        yield _joined(before, held, None)


def _joined(before, now, after):
    parts = [x for x in (before, now, {k: v[:1] for k, v in after.items()} if after else None) if x]
    return {k: np.concatenate([p[k] for p in parts]) for k in now}, (before is not None, after is not None)


def _same(values: np.ndarray, sides: tuple[bool, bool]) -> tuple[np.ndarray, np.ndarray]:
    """For each own row: does it equal the row before, and the row after?"""
    equal = np.concatenate([[False], values[1:] == values[:-1], [False]])
    own = slice(int(sides[0]), len(values) - int(sides[1]))
    return equal[:-1][own], equal[1:][own]


@frees_memory
def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """State of each run that has company, from rows sorted by (bucket, ident)."""
    earlier_other = False  # does the bucket hold another identifier before the current one?
    for rows, sides in _with_next(batches):
        own = slice(int(sides[0]), len(rows["bucket"]) - int(sides[1]))
        bucket_before, bucket_after = _same(rows["bucket"], sides)
        ident_before, ident_after = _same(rows["ident"], sides)
        ident_before &= bucket_before
        ident_after &= bucket_after
        # The value at the start of each identifier holds for all of its rows.
        starts = ~ident_before
        group = np.cumsum(starts)
        value = np.concatenate([[earlier_other], bucket_before[starts]])
        other_before = value[group]
        earlier_other = bool(other_before[-1])
        equal = ident_before | ident_after
        contested = ~ident_after & (other_before | bucket_after)  # the last row speaks for its equals
        keep = equal | contested
        state = np.where(contested, np.where(equal, SPEAKER, LONE), SETTLED).astype(np.int32)
        yield _emit(["doc_id", "at", "n", "state"],
                    [rows[k][own][keep] for k in ("doc_id", "at", "n")] + [state[keep]])


@frees_memory
def _positions(batches: Iterator[pa.RecordBatch], min_bytes: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Identifiers of the single positions of contested runs."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        runs = batch.column(2)
        offsets = runs.offsets.to_numpy()
        fields = {k: runs.values.field(k).to_numpy(zero_copy_only=False) for k in ("at", "n", "state")}
        for block in byte_blocks(batch.column(1)):
            _, deep = _identifiers(block.data, min_bytes, gram)
            lo, hi = offsets[block.first], offsets[block.first + block.n_docs]
            doc = np.repeat(np.arange(block.n_docs), np.diff(offsets[block.first:block.first + block.n_docs + 1]))
            at, n, state = (fields[k][lo:hi] for k in ("at", "n", "state"))
            open_ = state != SETTLED
            doc, at, n, state = doc[open_], at[open_], n[open_], state[open_]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            where = np.repeat(at, n) + within
            doc = np.repeat(doc, n)
            yield _emit(["doc_id", "at", "lone", "ident"],
                        [ids[block.first + doc], where.astype(np.int32), np.repeat(state == LONE, n),
                         deep[block.bounds[doc] + where].view(np.int64)])


@frees_memory
def _repeated_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions of lone runs whose string another position has, from rows sorted by identifier."""
    for rows, sides in _with_next(batches):
        own = slice(int(sides[0]), len(rows["ident"]) - int(sides[1]))
        before, after = _same(rows["ident"], sides)
        keep = (before | after) & rows["lone"][own]
        yield _emit(["doc_id", "at"], [rows[k][own][keep] for k in ("doc_id", "at")])


def _cuts(runs: list, positions: np.ndarray, min_bytes: int) -> list[tuple[int, int]]:
    """Maximal covered byte ranges from the starts of repeated strings."""
    first = [r["at"] for r in runs if r["state"] != LONE]
    last = [r["at"] + r["n"] - 1 for r in runs if r["state"] != LONE]
    first = np.concatenate([np.array(first, np.int64), positions])
    last = np.concatenate([np.array(last, np.int64), positions]) + min_bytes
    if not len(first):
        return []
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))
    return list(zip(first[new].tolist(), reach[np.append(new[1:], len(first)) - 1].tolist()))


@frees_memory
def _cover(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [_cuts(runs or [], np.array(at or [], np.int64), min_bytes)
                 for runs, at in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([[{"start": a, "end": b} for a, b in s] for s in spans],
                                                        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "text", "spans"])


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES, gram: int = GRAM) -> DataFrame:
    """(doc_id, text, spans) of the documents that hold repeated strings.

    ``spans`` lists the maximal byte ranges covered by strings of ``min_bytes`` bytes that
    also start at another place, in the same document or another.  ``doc_id`` must be an
    integer without nulls or repeats; other columns are ignored.
    """
    if not min_bytes // 2 <= gram < min_bytes:
        raise ValueError("gram must be at least half of min_bytes and less than it")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = texts.mapInArrow(partial(_runs, min_bytes=min_bytes, gram=gram), RUNS)
    states = written(runs.repartition("bucket").sortWithinPartitions("bucket", "ident")
                     .mapInArrow(_settle, STATES), "repeat-runs")
    lists = states.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "state")).alias("runs"))
    touched = written(texts.join(lists, "doc_id"), "repeat-texts")
    contested = touched.where(F.exists("runs", lambda r: r["state"] != SETTLED))
    singles = (contested.mapInArrow(partial(_positions, min_bytes=min_bytes, gram=gram),
                                    "doc_id long, at int, lone boolean, ident long")
               .repartition("ident").sortWithinPartitions("ident")
               .mapInArrow(_repeated_positions, "doc_id long, at int")
               .groupBy("doc_id").agg(F.collect_list("at").alias("positions")))
    return (touched.join(singles, "doc_id", "left")
            .mapInArrow(partial(_cover, min_bytes=min_bytes),
                        "doc_id long, text string, spans array<struct<start:long,end:long>>")
            .where(F.size("spans") > 0))


def _kept(text: str | None, spans: list[dict]) -> bytes:
    data, at, parts = (text or "").encode(), 0, []
    for span in spans:
        parts.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*parts, data[at:]])


@frees_memory
def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(2).to_pylist()
        yield _emit(["doc_id", "n_removed", "n_spans", "cut_sha256"], [
            batch.column(0), np.array([sum(x["end"] - x["start"] for x in s) for s in spans], np.int64),
            np.array([len(s) for s in spans], np.int64),
            [hashlib.sha256(_kept(t, s)).hexdigest() for t, s in zip(batch.column(1).to_pylist(), spans)]])


def repeat_report(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per document: its size, the bytes and ranges cut, and the SHA-256 of what is left."""
    cut = repeated_spans(docs, min_bytes).mapInArrow(
        _digests, "doc_id long, n_removed long, n_spans long, cut_sha256 string")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))


@frees_memory
def _left_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _emit(["doc_id", "left_text"], [batch.column(0), [
            _kept(t, s).decode(errors="ignore")  # a range may end inside a character
            for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]])


def cut_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents with every repeated range cut from ``text``; all rows and columns stay.

    ``n_chars``, where present, is brought up to date.  Characters that a range cuts in
    half are dropped.  ``doc_id`` may be null or occur more than once.
    """
    columns, docs = docs.columns, numbered(docs)
    left = repeated_spans(docs.select(F.col(ROW).alias("doc_id"), "text"), min_bytes).mapInArrow(_left_texts, "doc_id long, left_text string")
    left = left.withColumnRenamed("doc_id", "__cut_id")
    joined = docs.join(left, docs[ROW] == left["__cut_id"], "left")
    text = F.coalesce(left["left_text"], docs["text"])
    cut = []
    for name in columns:
        if name == "text":
            cut.append(text.alias("text"))
        elif name == "n_chars":
            cut.append(F.when(left["__cut_id"].isNull(), docs["n_chars"])
                       .otherwise(F.length(left["left_text"])).cast(docs.schema["n_chars"].dataType).alias("n_chars"))
        else:
            cut.append(docs[name])
    return joined.select(*cut)
