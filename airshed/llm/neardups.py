"""Group documents whose sets of word shingles are nearly equal.

* Each text becomes the set of its distinct 5-word shingles.  Documents with equal sets are
  merged first, so only one of them goes on.
* One-permutation hashing: a single hash splits the shingles into ``BINS`` bins by its top
  bits and keeps each bin's minimum.  Empty bins borrow from a random filled bin, by a rule
  that is the same for all documents (optimal densification).
* ``ROWS`` bins in a row form a band.  Documents that agree on a band share a bucket.
* Every bucket proposes a star: one edge from its best connected member to each other.
  So a bucket proposes fewer edges than it has members.
* Where a star leaves members of a bucket in different groups, the remaining pairs between
  groups are compared in blocks of bounded size, by sketch and then by set.  Groups merge as
  links turn up, so a block yields fewer links than it has members.
* Every link is confirmed on the two full sets before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.frames import join_small
from airshed.llm.components import components
from airshed.llm.tables import ROW, numbered, written
from airshed.llm.textblocks import U64, Block, byte_blocks, mix, words
from airshed.llm.workers import frees_memory

SHINGLE = 5
PERCENT = 75
BINS = 128
ROWS = 4
#: Sketches this far below the threshold rule a pair out.  It is 5 standard deviations of the estimate.
MARGIN = 0.2
#: Below this many shingles an estimate means little, and every proposed pair is confirmed.
FEW = 64
MEMBERS_PER_BLOCK = 256
_ATTEMPTS = 512
_EMPTY = U64(0xFFFFFFFFFFFFFFFF)
#: Which bin an empty bin asks at each attempt.
_ASK = (mix(np.arange(_ATTEMPTS * BINS, dtype=U64) + U64(77)) % U64(BINS)).astype(np.int64).reshape(_ATTEMPTS, BINS)


def shingle_sets(block: Block, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of the block's distinct shingles, sorted by both.

    A document with fewer words than ``size`` has one shingle, all of its words.
    """
    hashes, bounds = words(block)
    counts = np.diff(bounds)
    doc = np.repeat(np.arange(block.n_docs), counts)
    n = len(hashes)
    rolled = np.zeros(n, U64)
    left = bounds[1:][doc] - np.arange(n)  # words from here to the document's end
    for k in range(size):
        part = np.zeros(n, U64)
        part[:max(n - k, 0)] = hashes[k:]
        rolled = np.where(left > k, rolled * U64(0x9E3779B97F4A7C15) + part, rolled)
    first = np.zeros(n, bool)
    first[bounds[:-1][counts > 0]] = True
    keep = (left >= size) | (first & (counts[doc] < size))
    rolled, doc = mix(rolled[keep] + np.minimum(counts[doc][keep], size).astype(U64)), doc[keep]
    order = np.lexsort((rolled, doc))
    rolled, doc = rolled[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (rolled[1:] != rolled[:-1])
    return doc[new], rolled[new]


def _sketches(doc: np.ndarray, hashes: np.ndarray, n_docs: int) -> np.ndarray:
    """The densified bins of each document, from its sorted shingle hashes."""
    bin_of = (hashes >> U64(64 - BINS.bit_length() + 1)).astype(np.int64)
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (bin_of[1:] != bin_of[:-1])
    out = np.full((n_docs, BINS), _EMPTY)
    out[doc[new], bin_of[new]] = hashes[new]
    filled = out != _EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for ask in _ASK:
        if not len(row):
            return out
        source = ask[column]
        found = filled[row, source]
        out[row[found], column[found]] = out[row[found], source[found]]
        row, column = row[~found], column[~found]
    out[row, column] = out.min(axis=1)[row]
    return out


@frees_memory
def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in byte_blocks(batch.column(1)):
            doc, hashes = shingle_sets(block)
            counts = np.bincount(doc, minlength=block.n_docs)
            sums = np.zeros((2, len(doc) + 1), U64)
            np.cumsum(hashes, out=sums[0, 1:])
            np.cumsum(mix(hashes + U64(11)), out=sums[1, 1:])
            ends = np.concatenate([[0], np.cumsum(counts)])
            same = sums[:, ends[1:]] - sums[:, ends[:-1]]
            bins = _sketches(doc, hashes, block.n_docs)
            bands = np.zeros((block.n_docs, BINS // ROWS), U64) + np.arange(BINS // ROWS, dtype=U64)
            for k in range(ROWS):
                bands = mix(bands * U64(31) + bins[:, k::ROWS])
            sketch = bins.astype(np.uint16)
            width = BINS // ROWS
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, block.n_docs), pa.array(counts.astype(np.int64)),
                pa.array(same[0].view(np.int64)), pa.array(same[1].view(np.int64)),
                pa.array([s.tobytes() for s in sketch], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, width, dtype=np.int32), bands.view(np.int64).ravel())],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"])


@frees_memory
def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches do not rule them out."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, BINS) for k in (2, 3))
        keep = ((a == b).mean(axis=1) >= PERCENT / 100 - MARGIN) | batch.column(4).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(keep)) for k in (0, 1)], ["u", "v"])


@frees_memory
def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets reach the threshold."""
    for batch in batches:
        for at in range(0, batch.num_rows, 128):
            part = batch.slice(at, 128)
            sides = []
            for k in (2, 3):
                sets = [(block.first + doc, hashes) for block in byte_blocks(part.column(k)) for doc, hashes in [shingle_sets(block)]]
                sides.append([np.concatenate(x) for x in zip(*sets)])
            (row_a, hash_a), (row_b, hash_b) = sides
            row, hashes = np.concatenate([row_a, row_b]), np.concatenate([hash_a, hash_b])
            order = np.lexsort((hashes, row))
            row, hashes = row[order], hashes[order]
            both = np.bincount(row[1:][(row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])], minlength=part.num_rows)
            either = np.bincount(row, minlength=part.num_rows) - both
            yield pa.RecordBatch.from_arrays(
                [part.column(k).filter(pa.array(100 * both >= PERCENT * either)) for k in (0, 1)], ["u", "v"])


def _members(rows: pa.StructArray) -> tuple:
    """(ids, groups, few, sketches, set bounds, shingles) of one block of a bucket."""
    sets = [(block.first + doc, hashes) for block in byte_blocks(rows.field("text")) for doc, hashes in [shingle_sets(block)]]
    doc, hashes = (np.concatenate(x) for x in zip(*sets))
    return (*(rows.field(k).to_numpy(zero_copy_only=False).copy() for k in ("doc_id", "group", "few")),
            np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint16).reshape(-1, BINS),
            np.searchsorted(doc, np.arange(len(rows) + 1)), hashes)


@frees_memory
def _between_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join different groups, from two blocks of one bucket."""
    for batch in batches:
        for at in range(batch.num_rows):
            ids_a, group_a, few_a, a, bounds_a, set_a = _members(batch.column(0).slice(at, 1).flatten())
            ids_b, group_b, few_b, b, bounds_b, set_b = _members(batch.column(1).slice(at, 1).flatten())
            links = []
            for k in range(len(ids_a)):
                other = np.flatnonzero(group_b != group_a[k])
                other = other[((b[other] == a[k]).mean(axis=1) >= PERCENT / 100 - MARGIN) | few_b[other] | few_a[k]]
                if not len(other):
                    continue
                own, sizes = set_a[bounds_a[k]:bounds_a[k + 1]], np.diff(bounds_b)[other]
                theirs = np.concatenate([set_b[bounds_b[j]:bounds_b[j + 1]] for j in other])
                found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
                both = np.bincount(np.repeat(np.arange(len(other)), sizes)[found], minlength=len(other))
                for j in other[100 * both >= PERCENT * (len(own) + sizes - both)]:
                    if group_b[j] != group_a[k]:
                        links.append((ids_a[k], ids_b[j]))
                        old, new = group_b[j], group_a[k]
                        group_a[group_a == old] = group_b[group_b == old] = new
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["u", "v"])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (u, v) that hold on full sets; only texts that occur in a pair are moved."""
    pairs = written(pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where("u < v").distinct(), "pairs")
    ids = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v")).distinct()
    used = written(join_small(texts, ids, "doc_id", "left_semi"), "pair-texts")
    a = used.select(F.col("doc_id").alias("u"), F.col("text").alias("text_u"))
    b = used.select(F.col("doc_id").alias("v"), F.col("text").alias("text_v"))
    return written(pairs.join(a, "u").join(b, "v").select("u", "v", "text_u", "text_v")
                   .mapInArrow(_confirm, "u long, v long"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets share at least ``PERCENT`` percent of
    their union.  ``component_id`` is the smallest ``doc_id`` that links lead to, and that
    document is the one kept.  Null and empty texts, and texts of blanks only, have no
    shingles and are linked with nothing.  ``doc_id`` must be a unique integer.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = written(texts.mapInArrow(
        _scan, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"), "sketches")
    sets = scanned.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    firsts = scanned.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    bands = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(bands.join(shared, "bucket"), "buckets")
    reach = members.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    centres = members.join(reach, "doc_id").groupBy("bucket").agg(
        F.min(F.struct((-F.col("reach")).alias("r"), "doc_id")).alias("c")).select("bucket", F.col("c.doc_id").alias("u"))
    star = members.join(centres, "bucket").select("u", F.col("doc_id").alias("v")).where("u != v").distinct()
    sketch = firsts.select("doc_id", "sketch", (F.col("n_shingles") < FEW).alias("few"))
    wanted = written(sketch.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "bucket-sketches")
    side = lambda k: wanted.select(F.col("doc_id").alias(k), F.col("sketch").alias("sketch_" + k), F.col("few").alias("few_" + k))
    likely = star.join(side("u"), "u").join(side("v"), "v").select(
        "u", "v", "sketch_u", "sketch_v", (F.col("few_u") | F.col("few_v")).alias("few")).mapInArrow(_alike, "u long, v long")
    links = _confirmed(likely, texts)
    groups = components(links)

    grouped = members.where("size > 2").join(groups.withColumnRenamed("u", "doc_id"), "doc_id", "left") \
        .select("bucket", "doc_id", "size", F.coalesce("v", "doc_id").alias("group"))
    split = grouped.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b").select("bucket")
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / MEMBERS_PER_BLOCK)).alias("part")
    undecided = written(grouped.join(split, "bucket", "left_semi"), "undecided")
    details = join_small(texts, undecided.select("doc_id").distinct(), "doc_id", "left_semi").join(wanted, "doc_id")
    blocks = (undecided.join(details, "doc_id").groupBy("bucket", part)
              .agg(F.collect_list(F.struct("doc_id", "group", "few", "sketch", "text")).alias("rows")))
    blocks = written(blocks, "open-buckets")
    other = blocks.select("bucket", F.col("part").alias("part_b"), F.col("rows").alias("rows_b"))
    more = blocks.join(other, "bucket").where("part <= part_b").select("rows", "rows_b").mapInArrow(_between_groups, "u long, v long")
    groups = components(groups.unionByName(more)).select(F.col("u").alias("first_id"), "v")

    return (scanned.select("doc_id", "n_shingles", "set_a", "set_b").join(sets, ["set_a", "set_b"], "left")
            .join(groups, "first_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("v", "first_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all columns.

    The smallest ``doc_id`` of a group stays.  ``doc_id`` may be null or occur more than once;
    of rows that share the smallest one, a single row stays.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    kept = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(kept.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)
