import math

import numpy as np
from pyspark.sql import functions as F

from airshed.llm import topk

SCHEMA = "vec_id long, embedding array<float>, dim string"


def brute_force(rows, k):
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, q in whole.items():
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole.items() if j != i and len(v) == len(q))
            out |= {(i, r, j, -s) for r, (s, j) in enumerate(scores[:k], 1)}
    return out


def test_matches_brute_force(spark, monkeypatch):
    """Random vectors of very different lengths, with near copies, equal ones and odd rows."""
    monkeypatch.setattr(topk, "VECTORS_PER_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr(topk, "SEEDS", 40)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    vectors = [base[k % 12] * 2.0 ** rng.integers(-3, 4) + rng.normal(size=8) * (0.05 if k % 2 else 1) for k in range(400)]
    rows = [(k, v.tolist(), "d") for k, v in enumerate(vectors)]
    rows += [(400 + k, [1.0] * 8, None) for k in range(30)] + [(450, [0.0] * 8, None), (455, [-0.5] * 8, None)]
    rows += [(500, None, None), (505, [None] * 8, None), (510, [math.inf] * 8, None), (515, [math.nan] + [1.0] * 7, None),
             (520, [1.0, 2.0], None), (521, [3.0, -1.0], None), (525, [], None)]
    got = topk.top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 10)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 10)


def test_empty_table(spark):
    assert topk.top_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
