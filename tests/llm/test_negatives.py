import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airshed.llm import negatives
from airshed.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows):
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
             if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, (q, label) in whole.items():
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j, own == label) for j, (v, own) in whole.items() if j != i and len(v) == len(q))
            for p, j, _ in [s for s in scores if s[2]][:5]:
                near = [(n, s) for s, n, same in scores if not same and -30 * p <= -100 * s <= -90 * p][:10]
                out |= {(i, j, r, n, -p, -s) for r, (n, s) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("sample", [30, 4096])
def test_matches_brute_force(spark, monkeypatch, sample):
    """Clustered vectors with copies, ties, odd rows, a second dimension and vectors of one component."""
    monkeypatch.setattr(negatives, "SAMPLE", sample)
    monkeypatch.setattr(negatives, "VECTORS_PER_CELL", 12)
    monkeypatch.setattr(negatives, "VECTORS_PER_BLOCK", 15)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 4)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(9, 7))
    rows = [(k, (centres[k % 9] + rng.normal(size=7) * 0.4).tolist(), int(rng.integers(4))) for k in range(500)]
    rows += [(600 + k, [1.0] * 7, k % 2) for k in range(45)]
    rows += [(700, None, 1), (710, [None] * 7, 1), (720, [math.inf] * 7, 1), (730, [1.0] * 7, None), (740, [], 1), (750, [0.0] * 7, 2)]
    rows += [(800 + k, [float(k % 5), 1.0], k % 3) for k in range(40)] + [(900 + k, [k / 9], k % 2) for k in range(12)]
    got = hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_cells_far_below_the_window_are_not_visited():
    """Two close pairs of codewords and one far away; the far cell cannot reach the floor."""
    bounds = [np.array([10.0, 9.0, -50.0]), np.array([5.0, 1.0, -40.0])]
    cells = {(0, 0): 0, (1, 1): 1, (2, 2): 2, (1, 0): 3}
    assert list(negatives._visits(bounds, cells, 0.0)) == [0, 3, 1]


def test_visits_are_handed_on_in_parts(monkeypatch):
    """Every anchor visits all of 40 cells; what a task holds must not grow with anchors times cells."""
    monkeypatch.setattr(negatives, "VISITS_AT_ONCE", 100)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (400, 4))
    cells = [(i, j) for i in range(8) for j in range(5)]
    window = {"positive_id": 0, "positive_score": 0, "low": -(1 << 62), "high": 1 << 62}
    anchors = pa.RecordBatch.from_pylist([{"anchor_id": 1000 + k, "label": "a", "parts": v.astype(np.int64).tobytes(), "windows": [dict(window)]} for k, v in enumerate(vectors)])
    sample = np.arange(1), np.array(["a"], object), vectors[:1].astype(np.int64)
    found = list(negatives._choose_cells(iter([anchors]), [np.zeros((8, 2)), np.zeros((5, 2))], cells, [np.ones(8), np.ones(5)], sample, True, 5))
    assert max(b.num_rows for b in found) < 100 + len(cells)
    assert sorted((r["anchor_id"], r["first"], r["second"]) for b in found for r in b.to_pylist()) == [(1000 + k, *c) for k in range(400) for c in cells]
