from collections import Counter, defaultdict
from fractions import Fraction

from airshed.llm.mixing import block_quotas, count_words, mix, source_targets
from pyspark.sql import functions as F


def apportion(targets, n):
    """The textbook method, block by block."""
    held = Counter()
    for _ in range(n):
        held[max(targets, key=lambda s: (Fraction(targets[s], 2 * held[s] + 1), [-ord(c) for c in s]))] += 1
    return held


def test_quotas_match_the_textbook_method(spark):
    for targets in ({"a": 500, "b": 200, "c": 100, "d": 3, "e": 3, "f": 1}, {"x": 7}, {f"s{k:02}": 1 + k % 3 for k in range(40)}):
        frame = spark.createDataFrame([(s, float(t)) for s, t in targets.items()], "key string, target double")
        got = {(r.key, r.shard): r.blocks for r in block_quotas(frame, "key", F.lit(96), 4).collect()}
        assert got == {(s, j): apportion(targets, 24 * j)[s] for s in targets for j in range(1, 5)}


def test_targets_share_out_what_small_sources_lack(spark):
    rows = [("big", 1000, 1), ("small", 10, 5), ("tiny", 1, 2), ("none", 50, 0), ("unknown", 39, None)]
    got = {r.s: r.target for r in source_targets(spark.createDataFrame(rows, "s string, size long, weight int")).collect()}
    assert got == {"big": 1100 - 33, "small": 30, "tiny": 3, "none": 0, "unknown": 0}


def test_mix_keeps_its_promises(spark):
    """Made-up sizes with a hot source, a null one, odd sizes, repeated rows and null ids."""
    rows = [(k, "hot" if k % 3 else f"s{k % 5}", (k * 37) % 900) for k in range(3000)]
    rows += [(9000, None, 400), (9001, None, None), (9001, None, -5), (9002, "s1", 50_000), (None, "s1", 70), (None, "s1", 70), (7, "s2", 5)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, size long, taken string")
    weights = spark.createDataFrame([("hot", 1), ("s0", 5), ("s1", 2), ("s2", 9), ("s3", 1), (None, 3)], "source string, weight int")
    found = mix(frame, weights, n_shards=7).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(rows)
    taken, target, shards = Counter(), {}, defaultdict(Counter)
    for r in found:
        pieces = sorted((p["pass"], p["first"], p.words) for p in r.pieces)
        assert r.taken == sum(p[2] for p in pieces) <= 3 * max(r.size or 0, 0)
        for before, after in zip(pieces, pieces[1:]):
            assert before[0] < after[0] or before[1] + before[2] == after[1]
        taken[r.source] += r.taken
        target[r.source] = r.target
        for p in r.pieces:
            shards[p.shard][r.source] += p.words
    assert all(abs(taken[s] - target[s]) <= 64 for s in target) and target["s4"] == 0
    assert all(abs(shards[j][s] - target[s] / 7) <= 2 * 64 for j in range(7) for s in target)
    again = mix(frame.repartition(5), weights, n_shards=7).collect()
    assert Counter((r.doc_id, r.size, r.taken) for r in again) == Counter((r.doc_id, r.size, r.taken) for r in found)


def test_word_counts_and_empty_tables(spark):
    texts = [None, "", " \t\n", "one", "  two\x0bwords ", "é ü x"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in frame.select(count_words(F.col("text"))).collect()] == [0, 0, 0, 1, 2, 2]
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix(none, weights).count() == 0
    assert [(r.taken, r.target) for r in mix(spark.createDataFrame([(1, "a", 0)], none.schema), weights).collect()] == [(0, 0)]
