"""Mine hard negatives: for each anchor, its best positives and the best wrong answers near them.

An inverted multi-index cuts every vector into two halves and gives each half the number of
its nearest codeword.  The two numbers name the vector's cell.  A cell's radii say how far its
halves lie from their codewords, so an anchor's products with the codewords, plus the anchor's
length times the radii, bound every score in the cell.  For each anchor a heap visits the cells
by falling sum of the two half bounds.  A bounded sample of vectors gives each window a score
that its k-th best cannot fall below.  The visits stop at the first cell whose bound lies under
it, so the windows are certified.  Only then do anchors and vectors meet, cell by cell, for
exact products.

Components are turned into ``floor(SCALE * x)``, and scores are their integer inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import written
from airshed.llm.workers import frees_memory

SCALE = 256
#: Vectors that codewords and first bounds are learned from; with the cells' radii, the only data sent to every task.
SAMPLE = 4096
#: Vectors that a cell holds on average.  The number of codewords follows from it.
VECTORS_PER_CELL = 256
MOST_CODEWORDS = 64
VECTORS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 2048
#: Anchors that are compared with the sample at once, and visits that are handed on at once.
ANCHORS_AT_ONCE = 256
VISITS_AT_ONCE = 8192
_WINDOW = "struct<positive_id:long,positive_score:long,low:long,high:long>"
_ANCHOR = f"anchor_id long, label string, parts binary, windows array<{_WINDOW}>"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_NO_LIMIT = 1 << 62


def _matrix(parts: pa.Array) -> np.ndarray:
    rows = parts.to_pylist()
    return np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles are faster, and exact below 2**53."""
    longest = lambda x: float(np.sqrt((x.astype(float) ** 2).sum(axis=1)).max(initial=0))
    if longest(a) * longest(b) < 2 ** 52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


@frees_memory
def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        values = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * SCALE).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(3), pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
            ["vec_id", "label", "is_anchor", "parts"])


def _learn(halves: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """``n`` codewords at most, by k-means from evenly spread rows of the sample."""
    words = np.unique(halves[np.linspace(0, len(halves) - 1, min(n, len(halves))).astype(int)], axis=0).astype(float)
    for _ in range(rounds):
        near = _nearest(halves, words)
        counts = np.bincount(near, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, near, halves)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return words


def _nearest(halves: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words ** 2).sum(axis=1) - 2 * (halves @ words.T), axis=1)


@frees_memory
def _cells(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    cut = books[0].shape[1]
    for batch in batches:
        vectors = _matrix(batch.column("parts")).reshape(batch.num_rows, cut + books[1].shape[1]).astype(float)
        out = []
        for half, words in zip((vectors[:, :cut], vectors[:, cut:]), books):
            near = _nearest(half, words)
            out += [near.astype(np.int32), np.sqrt(((half - words[near]) ** 2).sum(axis=1))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, out)],
                                         [*batch.schema.names, "first", "first_off", "second", "second_off"])


def _visits(bounds: list[np.ndarray], cells: dict[tuple[int, int], int], floor: float) -> Iterator[int]:
    """Numbers of the cells whose summed half bounds reach ``floor``, highest first."""
    first, second = (np.argsort(-b, kind="stable") for b in bounds)
    heap = [(-(bounds[0][first[0]] + bounds[1][second[0]]), 0, 0)]
    while heap:
        score, i, j = heappop(heap)
        if -score < floor:
            return
        cell = cells.get((int(first[i]), int(second[j])))
        if cell is not None:
            yield cell
        if j + 1 < len(second):
            heappush(heap, (-(bounds[0][first[i]] + bounds[1][second[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-(bounds[0][first[i + 1]] + bounds[1][second[0]]), i + 1, 0))


def _sliced(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, n) for at in range(0, batch.num_rows, n))


@frees_memory
def _choose_cells(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], cells: list[tuple[int, int]],
                  radii: list[np.ndarray], sample: tuple, same: bool, k: int) -> Iterator[pa.RecordBatch]:
    """Each anchor once for every cell that one of its windows may need.

    The windows' lower ends rise to the scores that their k-th best cannot fall below.
    """
    ids, labels, vectors = sample
    numbers, cut = {c: n for n, c in enumerate(cells)}, books[0].shape[1]
    halves_of = [np.array([c[half] for c in cells], np.int32) for half in (0, 1)]
    for batch in _sliced(batches, ANCHORS_AT_ONCE):
        anchors = _matrix(batch.column("parts")).reshape(batch.num_rows, vectors.shape[1])
        scores = _products(anchors, vectors)
        rows, chosen, asked = [], [], batch.column("windows").to_pylist()
        at_windows = batch.schema.get_field_index("windows")

        def handed_on() -> pa.RecordBatch:
            out = batch.set_column(at_windows, batch.schema.field(at_windows), pa.array(asked, batch.schema.field(at_windows).type)).take(pa.array(rows, pa.int64()))
            return pa.RecordBatch.from_arrays([*out.columns, *(pa.array(half[np.array(chosen, np.int64)]) for half in halves_of)],
                                              [*batch.schema.names, "first", "second"])

        for at, (anchor_id, label, windows) in enumerate(zip(batch.column("anchor_id").to_pylist(), batch.column("label").to_pylist(), asked)):
            halves = anchors[at, :cut].astype(float), anchors[at, cut:].astype(float)
            bounds = [book @ h + np.sqrt(h @ h) * radius + 1e-6 * (1 + np.abs(book @ h)) for book, h, radius in zip(books, halves, radii)]
            able = ((labels == label) == same) & (ids != anchor_id)
            for w in windows:
                seen = scores[at][able & (scores[at] >= w["low"]) & (scores[at] <= w["high"])]
                w["low"] = int(np.partition(seen, -k)[-k]) if len(seen) >= k else w["low"]
            visited = list(_visits(bounds, numbers, min(w["low"] for w in windows)))
            rows += [at] * len(visited)
            chosen += visited
            if len(rows) >= VISITS_AT_ONCE:
                yield handed_on()
                rows, chosen = [], []
        yield handed_on()


@frees_memory
def _verify(batches: Iterator[pa.RecordBatch], same: bool, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` rows of a block of vectors for every window of a block of anchors."""
    for batch in batches:
        for at in range(batch.num_rows):
            asked, block = (batch.column(c).slice(at, 1).flatten() for c in (0, 1))
            ids, labels = (block.field(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            order = np.argsort(ids, kind="stable")  # so that ties come by smaller vec_id
            ids, labels = ids[order], labels[order]
            scores = _products(_matrix(asked.field("parts")), _matrix(block.field("parts"))[order])
            out = []
            for row, anchor_id, label, windows in zip(scores, *(asked.field(c).to_pylist() for c in ("anchor_id", "label", "windows"))):
                able = np.flatnonzero(((labels == label) == same) & (ids != anchor_id))
                able = able[np.argsort(-row[able], kind="stable")]
                falling = -row[able]
                for w in windows:
                    start = np.searchsorted(falling, -w["high"], "left")
                    best = able[start:min(start + k, np.searchsorted(falling, -w["low"], "right"))]
                    out += [(anchor_id, w["positive_id"], w["positive_score"], i, s) for i, s in zip(ids[best].tolist(), row[best].tolist())]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


class _Index:
    """All vectors of one dimension, dealt into cells and written as blocks."""

    def __init__(self, rows: DataFrame, dim: int) -> None:
        """``rows`` has (vec_id, label, parts)."""
        seen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
        vectors = np.frombuffer(b"".join(r.parts for r in seen), np.int64).reshape(len(seen), dim)
        self.sample = np.array([r.vec_id for r in seen]), np.array([r.label for r in seen], object), vectors
        n = int(np.clip(np.sqrt(rows.count() / VECTORS_PER_CELL), 1, MOST_CODEWORDS))
        self.books = [_learn(half.astype(float), n) for half in (vectors[:, :dim // 2], vectors[:, dim // 2:])]
        placed = written(rows.select("vec_id", "label", "parts").mapInArrow(partial(_cells, books=self.books),
                         "vec_id long, label string, parts binary, first int, first_off double, second int, second_off double"), "cells")
        sizes = placed.groupBy("first", "second").agg(F.count("*").alias("n"), F.max("first_off").alias("a"), F.max("second_off").alias("b"))
        found = sizes.collect()  # at most one row per pair of codewords
        self.cells = sorted((r["first"], r["second"]) for r in found)
        self.radii = [np.zeros(len(book)) for book in self.books]
        for r in found:
            self.radii[0][r["first"]] = max(self.radii[0][r["first"]], r["a"])
            self.radii[1][r["second"]] = max(self.radii[1][r["second"]], r["b"])
        block = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / VECTORS_PER_BLOCK))
        self.blocks = written(placed.join(F.broadcast(sizes), ["first", "second"]).groupBy("first", "second", block.alias("block"))
                              .agg(F.collect_list(F.struct("vec_id", "label", "parts")).alias("vectors")), "cell-blocks")

    def best(self, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """For each window of each anchor the ``k`` highest scores in it, of the anchor's own label or of all others."""
        choose = partial(_choose_cells, books=self.books, cells=self.cells, radii=self.radii, sample=self.sample, same=same, k=k)
        asked = written(anchors.mapInArrow(choose, _ANCHOR + ", first int, second int"), "cell-visits")
        sizes = asked.groupBy("first", "second").agg(F.count("*").alias("n"))
        part = F.pmod(F.xxhash64("anchor_id"), F.ceil(F.col("n") / ANCHORS_PER_BLOCK))
        groups = asked.join(F.broadcast(sizes), ["first", "second"]).groupBy("first", "second", part.alias("part")).agg(
            F.collect_list(F.struct("anchor_id", "label", "parts", "windows")).alias("anchors"))
        found = groups.join(self.blocks, ["first", "second"]).select("anchors", "vectors").mapInArrow(partial(_verify, same=same, k=k), _FOUND)
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` best other rows of its label.  For each of them,
    its negatives are the best rows of other labels that score from ``low_percent`` to
    ``high_percent`` percent of the positive, ``negatives`` at most; so likely mislabelled rows
    above and easy ones below are left out.  Ties go to the smaller ``vec_id``.

    Rows with a null ``vec_id``, label or vector, or with a null or non-finite component, take no
    part, nor do empty vectors, and vectors of different dimension do not meet.  ``vec_id`` must
    be a unique integer.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    rows = vectors.where(known).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = written(rows.mapInArrow(_whole, "vec_id long, label string, is_anchor boolean, parts binary"), "whole-vectors")
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for dim in sorted(r[0] // 8 for r in rows.select(F.octet_length("parts")).distinct().collect()):
        own = rows.where(F.octet_length("parts") == 8 * dim)
        index = _Index(own, dim)
        every = F.array(F.expr(f"named_struct('positive_id', 0L, 'positive_score', 0L, 'low', {-_NO_LIMIT}L, 'high', {_NO_LIMIT}L)"))
        anchors = own.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "parts", every.alias("windows"))
        near = index.best(anchors, True, positives).where("score >= 0")  # no score is 30 to 90 percent of a negative one
        window = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          F.expr(f"({low_percent} * score + 99) div 100").alias("low"), F.expr(f"{high_percent} * score div 100").alias("high"))
        asked = near.groupBy("anchor_id").agg(F.collect_list(window).alias("windows")).join(anchors.drop("windows"), "anchor_id")
        found = found.unionByName(index.best(asked.select("anchor_id", "label", "parts", "windows"), False, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return found
