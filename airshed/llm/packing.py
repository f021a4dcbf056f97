"""Pack tokenized documents into windows of fixed length with next to no padding.

Whole windows are cut off a document's front.  What remains is rounded down to a multiple of
``window / BINS`` and counted in a histogram of ``BINS`` lengths.  All combinations of up
to ``DEPTH`` lengths that fill a window exactly are listed, and non-negative least squares
finds how often to use each so that their lengths add up to the histogram.  The solution is
rounded down and topped up greedily.  Lengths that no combination takes, and the few
tokens lost to rounding, are laid end to end and cut at window ends.  So only the last
window has padding.

A document's place follows from counts: its rank among documents of its length in its
partition, and the ranks used by earlier partitions.  Token ids never move between tasks
as long as the table of counts per partition is small enough for a broadcast join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import written
from airshed.llm.tokens import WordEncoder
from airshed.llm.workers import frees_memory

WINDOW = 4096
BINS = 128
DEPTH = 3
END_ID = 2
TEXTS_PER_CALL = 4000


@frees_memory
def _tokenize(batches: Iterator[pa.RecordBatch], folder: str | None, window: int) -> Iterator[pa.RecordBatch]:
    encoder, part, unit = WordEncoder(folder), TaskContext.get().partitionId(), window // BINS
    ranks, windows, loose = np.zeros(BINS, np.int64), 0, 0
    end = np.array([END_ID], encoder.dtype)
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_PER_CALL):
            rows = batch.slice(at, TEXTS_PER_CALL)
            ids = [np.concatenate([x, end]) for x in encoder.encode(rows.column(1))]
            sizes = np.array([len(x) for x in ids], np.int64)
            bins = sizes % window // unit
            order = np.argsort(bins, kind="stable")
            counts = np.bincount(bins, minlength=BINS)
            rank = np.empty(len(ids), np.int64)
            rank[order] = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
            rank += ranks[bins]
            ranks += counts
            whole, rest = sizes // window, sizes % unit
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(sizes),
                 pa.array(np.full(len(ids), part, np.int32)), pa.array(bins.astype(np.int32)), pa.array(rank),
                 pa.array(windows + np.cumsum(whole) - whole), pa.array(loose + np.cumsum(rest) - rest)],
                ["doc_id", "ids", "n", "part", "bin", "rank", "windows_before", "loose_before"])
            windows, loose = windows + int(whole.sum()), loose + int(rest.sum())


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by growing and shrinking the set of positive entries."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if free.all() or gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
        x = trial
    return x


class Plan:
    """Where the n-th document of each length goes, from the histogram of lengths."""

    def __init__(self, histogram: np.ndarray, whole_windows: int) -> None:
        lengths = [b for b in range(1, BINS) if histogram[b]]
        combos = [c for d in range(2, DEPTH + 1) for c in combinations_with_replacement(lengths, d) if sum(c) == BINS]
        left = histogram.astype(np.int64).copy()
        repeats = np.zeros(len(combos), np.int64)
        if combos:
            uses = np.zeros((BINS, len(combos)))
            for k, combo in enumerate(combos):
                np.add.at(uses[:, k], list(combo), 1)
            wanted = np.floor(least_squares(uses[1:], histogram[1:].astype(float)) + 1e-6).astype(np.int64)
            for most in (wanted, np.full(len(combos), np.iinfo(np.int64).max)):  # the solution, then what else fits
                for k in np.argsort(-wanted, kind="stable"):
                    used = uses[:, k].astype(np.int64)
                    times = min(int(most[k]), int((left[used > 0] // used[used > 0]).min()))
                    repeats[k] += times
                    left -= times * used
        self.taken = histogram - left
        first = whole_windows + np.cumsum(repeats) - repeats
        slots = []
        for k, combo in enumerate(combos):
            for b in sorted(set(combo)) if repeats[k] else ():
                offset = sum(x for x in combo if x < b)
                slots.append((b, combo.count(b), int(repeats[k]), int(first[k]), offset))
        slots.sort(key=lambda s: s[0])
        self.slots = np.array(slots, np.int64).reshape(-1, 5)
        size = self.slots[:, 1] * self.slots[:, 2]
        self.begin = np.cumsum(size) - size  # ranks of all lengths, one after the other
        self.base = np.cumsum(self.taken) - self.taken
        self.rest_base = np.cumsum(left * np.arange(BINS)) - left * np.arange(BINS)
        self.rest = int((left * np.arange(BINS)).sum())
        self.stream = whole_windows + int(repeats.sum())

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window or -1, offset, position in the stream): offsets count in units of a bin."""
        window, offset = np.full(len(length), -1, np.int64), np.zeros(len(length), np.int64)
        packed = (rank < self.taken[length]) & (length > 0)
        if packed.any():
            at = self.base[length[packed]] + rank[packed]
            slot = np.searchsorted(self.begin, at, "right") - 1
            b, each, _, first, before = self.slots[slot].T
            within = at - self.begin[slot]
            window[packed], offset[packed] = first + within // each, before + within % each * b
        return window, offset, self.rest_base[length] + (rank - self.taken[length]) * length


@frees_memory
def _cut(batches: Iterator[pa.RecordBatch], plan: Plan, window: int) -> Iterator[pa.RecordBatch]:
    unit = window // BINS
    for batch in batches:
        column = {k: batch.column(i) for i, k in enumerate(batch.schema.names)}
        number = {k: v.to_numpy(zero_copy_only=False) for k, v in column.items() if k not in ("doc_id", "ids")}
        windows, offsets, positions = plan.place(number["bin"].astype(np.int64), number["rank"])
        row, start, size, sequence, place, ids = [], [], [], [], [], []

        def add(k: int, data: np.ndarray, a: int, b: int, where: int, offset: int) -> None:
            row.append(k), start.append(a), size.append(b - a), sequence.append(where), place.append(offset)
            ids.append(data[a:b].astype("<u4").tobytes())

        def lay(k: int, data: np.ndarray, a: int, b: int, at: int) -> None:
            """Lay ids a to b into the stream, cut at window ends."""
            while a < b:
                end = min(b, a + window - at % window)
                add(k, data, a, end, plan.stream + at // window, at % window)
                a, at = end, at + end - a

        for k, (raw, n, b, first, loose, where, offset, position) in enumerate(zip(
                column["ids"], *(number[c].tolist() for c in ("n", "bin", "windows_before", "loose_before")),
                windows.tolist(), offsets.tolist(), positions.tolist())):
            raw = raw.as_buffer()
            data = np.frombuffer(raw, np.uint16 if raw.size == 2 * n else np.uint32)
            whole = n // window
            for j in range(whole):
                add(k, data, j * window, (j + 1) * window, first + j, 0)
            at, end = whole * window, whole * window + b * unit
            if where >= 0:
                add(k, data, at, end, where, offset * unit)
            else:
                lay(k, data, at, end, position * unit)
            lay(k, data, end, n, plan.rest * unit + loose)
        yield pa.RecordBatch.from_arrays(
            [column["doc_id"].take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
             pa.array(ids, pa.binary()), column["n"].take(pa.array(row, pa.int64())), pa.array(sequence, pa.int64()),
             pa.array(place, pa.int64())],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: its document, where it starts there, its ids and its place in a window.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Each document ends with id
    ``END_ID``, so null and empty texts have one token.  Every id lies in exactly one piece.
    ``sequence_id`` is gapless from 0.  Repeated rows and ids are packed as they are.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR of each task.
    """
    if window % BINS:
        raise ValueError(f"window must be a multiple of {BINS}")
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = written(docs.select("doc_id", "text").mapInArrow(
        partial(_tokenize, folder=tokenizer_dir, window=window),
        f"doc_id {key}, ids binary, n long, part int, bin int, rank long, windows_before long, loose_before long"), "tokens")
    counts = rows.groupBy("part", "bin").agg(
        F.count("*").alias("docs"), F.sum(F.expr(f"n div {window}")).alias("whole"), F.sum(F.col("n") % (window // BINS)).alias("loose"))
    counts = written(counts, "token-counts")
    totals = counts.groupBy("bin").agg(F.sum("docs").alias("docs"), F.sum("whole").alias("whole")).collect()  # one row per length
    histogram = np.zeros(BINS, np.int64)
    for r in totals:
        histogram[r["bin"]] = r["docs"]
    plan = Plan(histogram, sum(r["whole"] for r in totals))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("whole").alias("whole"), F.sum("loose").alias("loose")).select(
        "part", F.coalesce(F.sum("whole").over(before), F.lit(0)).alias("whole"), F.coalesce(F.sum("loose").over(before), F.lit(0)).alias("loose"))
    ranks = counts.select("part", "bin", F.coalesce(F.sum("docs").over(
        Window.partitionBy("bin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ranked"))
    places = written(ranks.join(parts, "part"), "token-places")
    return rows.join(places, ["part", "bin"]).select(
        "doc_id", "ids", "n", "bin", (F.col("rank") + F.col("ranked")).alias("rank"),
        (F.col("windows_before") + F.col("whole")).alias("windows_before"), (F.col("loose_before") + F.col("loose")).alias("loose_before"),
    ).mapInArrow(partial(_cut, plan=plan, window=window),
                 f"doc_id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
