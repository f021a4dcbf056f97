"""Exact search for the vectors with the largest inner products, by length buckets.

Vectors are grouped into buckets of similar length, and large buckets into blocks.  The
longest vectors give each query a first bound on its k-th best product.  Divided by the
query's length and the bucket's greatest length, the bound becomes a local threshold on the
cosine.  Above 1, the bucket is skipped.  If it is high, few vectors can reach it, and the
query's largest coordinates single them out.  Otherwise, vectors that are too short for the
bound are cut off.  What remains is verified by exact products.

Components are turned into ``floor(SCALE * x)``.  Products are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import written
from airshed.llm.workers import frees_memory

SCALE = 1024
#: The ratio of the longest to the shortest vector in a bucket.
BUCKET_RATIO = 1.1
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 512
#: How many of the longest vectors set the first bounds; the only data sent to every executor.
SEEDS = 512
#: From this local cosine threshold on, coordinates prune better than length.
COORDINATE_FROM = 0.6
COORDINATES = 4
_SLACK = 1e-9
_FOUND = "query_id long, vec_id long, score long"


@frees_memory
def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        values = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * SCALE)
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        rows = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(bounds).astype(np.int32)),
             pa.array([float(np.sqrt(r @ r)) for r in rows], pa.float64()), pa.array([r.tobytes() for r in rows], pa.binary())],
            ["vec_id", "dim", "length", "parts"])


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    parts = rows.field("parts").to_pylist()
    return rows.field("vec_id").to_numpy(zero_copy_only=False), np.frombuffer(b"".join(parts), np.float64).reshape(len(parts), -1)


@frees_memory
def _bounds(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Each query's k-th best product among the seeds; no bound where there are fewer."""
    for batch in batches:
        out = []
        for at in range(batch.num_rows):
            query_ids, queries = _matrix(batch.column(0).slice(at, 1).flatten())
            bound = np.full(len(query_ids), -np.inf)
            if batch.column(1)[at].is_valid and len(batch.column(1)[at].values) > k:
                ids, seeds = _matrix(batch.column(1).slice(at, 1).flatten())
                products = np.where(ids == query_ids[:, None], -np.inf, queries @ seeds.T)
                bound = np.partition(products, -k, axis=1)[:, -k]
            out.append([{"vec_id": i, "parts": q.tobytes(), "bound": b} for i, q, b in zip(query_ids, queries, bound)])
        kind = pa.list_(pa.struct([("vec_id", pa.int64()), ("parts", pa.binary()), ("bound", pa.float64())]))
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(out, kind)], ["dim", "part", "queries"])


def _candidates(query: np.ndarray, bound: float, unit: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of a bucket, longest first, that may reach the bound."""
    size = np.sqrt(query @ query)
    if bound <= 0 or not size:
        return np.arange(len(lengths)) if bound <= 0 else np.empty(0, np.int64)
    local = bound / (size * lengths[0]) - _SLACK
    if local > 1:
        return np.empty(0, np.int64)
    long_enough = np.searchsorted(-lengths, -(bound / size) * (1 - _SLACK), "right")
    rows = np.arange(long_enough)
    if local >= COORDINATE_FROM:
        own = query / size
        for c in np.argsort(-np.abs(own))[:COORDINATES]:
            spread = np.sqrt(max(0.0, (1 - local * local) * (1 - own[c] ** 2)))
            low = own[c] * local - spread if own[c] > -local else -1.0
            high = own[c] * local + spread if own[c] < local else 1.0
            rows = rows[(unit[rows, c] >= low - _SLACK) & (unit[rows, c] <= high + _SLACK)]
    return rows


@frees_memory
def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            found = batch.column(0).slice(at, 1).flatten()
            query_ids, queries = _matrix(found)
            bounds = found.field("bound").to_numpy(zero_copy_only=False)
            ids, vectors = _matrix(batch.column(1).slice(at, 1).flatten())
            lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            order = np.argsort(-lengths, kind="stable")
            ids, vectors, lengths = ids[order], vectors[order], lengths[order]
            unit = vectors / np.maximum(lengths, 1e-300)[:, None]
            out = []
            for query_id, query, bound in zip(query_ids, queries, bounds):
                rows = _candidates(query, bound, unit, lengths)
                scores = (vectors if len(rows) == len(ids) else vectors[rows]) @ query
                keep = (scores >= bound) & (ids[rows] != query_id)
                scores, near = scores[keep], ids[rows][keep]
                best = np.lexsort((near, -scores))[:k]
                out.append((np.full(len(best), query_id), near[best], scores[best].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best other vectors, all if fewer.

    Ties go to the smaller ``vec_id``.  Vectors that are null or hold null or non-finite
    components take no part, and vectors of different dimension do not meet.  ``vec_id``
    must be a unique integer.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
    queries = rows.where("is_query")
    whole = "vec_id long, dim int, length double, parts binary"
    rows = written(rows.select("vec_id", "embedding").mapInArrow(_whole, whole), "vectors")
    queries = queries.select("vec_id", "embedding").mapInArrow(_whole, whole)

    bucket = F.when(F.col("length") > 0, F.floor(F.log("length") / float(np.log(BUCKET_RATIO)))).otherwise(F.lit(-1))
    rows = rows.withColumn("bucket", bucket)
    sizes = rows.groupBy("dim", "bucket").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / VECTORS_PER_BLOCK)).alias("part")
    blocks = written(rows.join(sizes, ["dim", "bucket"]).groupBy("dim", "bucket", part)
                     .agg(F.collect_list(F.struct("vec_id", "parts")).alias("vectors")), "vector-blocks")
    seeds = rows.orderBy(F.desc("length"), "vec_id").limit(SEEDS).groupBy("dim").agg(
        F.collect_list(F.struct("vec_id", "parts")).alias("seeds"))
    n_parts = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    asked = queries.groupBy("dim", F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).alias("part")) \
        .agg(F.collect_list(F.struct("vec_id", "parts")).alias("queries"))
    asked = written(asked.join(F.broadcast(seeds), "dim", "left").select("queries", "seeds", "dim", "part").mapInArrow(
        partial(_bounds, k=k), "dim int, part long, queries array<struct<vec_id:long,parts:binary,bound:double>>"), "query-blocks")

    # Each block of queries goes to each block of vectors; both are spread by the pair's numbers.
    targets = blocks.select("dim", "bucket", F.col("part").alias("block"))
    pairs = asked.select("dim", "part").join(targets, "dim")
    found = (pairs.join(asked, ["dim", "part"]).join(
        blocks.select("dim", "bucket", F.col("part").alias("block"), "vectors"), ["dim", "bucket", "block"])
        .select("queries", "vectors").mapInArrow(partial(_search, k=k), _FOUND))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("r", "b")).select(
        "query_id", (F.col("r") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))
