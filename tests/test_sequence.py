"""Per-station sequence columns against a plain-Python version, in both plans."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airshed.operators import sequence
from airshed.operators.sequence import series_positions


def _series_rows(seed, stations=3, max_len=60):
    rng = random.Random(seed)
    rows = []
    base = datetime(2023, 1, 1)
    for s in range(stations):
        n = rng.randint(1, max_len)
        offsets = sorted(rng.sample(range(0, 5000), n))
        for off in offsets:
            v = None if rng.random() < 0.4 else round(rng.uniform(-5, 100), 2)
            rows.append((f"S{s}", base + timedelta(minutes=off), v))
    rng.shuffle(rows)
    return rows


def _expected(rows):
    by = {}
    for st, ts, v in rows:
        by.setdefault(st, []).append((ts, v))
    out = {}
    for st, items in by.items():
        items.sort()
        n = len(items)
        vals = [v for _, v in items]
        for i, (ts, v) in enumerate(items):
            pos = i + 1
            prev = [(j + 1, vals[j]) for j in range(i, -1, -1) if vals[j] is not None]
            nxt = [(j + 1, vals[j]) for j in range(i, n) if vals[j] is not None]
            flags = [x is None for x in vals]
            run = 1 + sum(1 for j in range(1, i + 1) if flags[j] != flags[j - 1])
            out[(st, ts)] = dict(
                _pos=pos, _len=n,
                _prev_pos__v=prev[0][0] if prev else None, _prev_val__v=prev[0][1] if prev else None,
                _next_pos__v=nxt[0][0] if nxt else None, _next_val__v=nxt[0][1] if nxt else None,
                _lead1__v=vals[i + 1] if i + 1 < n else None,
                _lead3__v=vals[i + 3] if i + 3 < n else None,
                _lag1__v=vals[i - 1] if i >= 1 else None,
                _lag2__v=vals[i - 2] if i >= 2 else None,
                _run__miss=run)
    return out


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 7, 2])
@pytest.mark.parametrize("seed", [1, 2])
def test_series_positions_match_brute_force(spark, seed, rows_per_chunk):
    rows = _series_rows(seed)
    df = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, v double")
    out = series_positions(df, "station_id", "ts", anchors=["v"], leads=[("v", 1), ("v", 3)],
                           lags=[("v", 1), ("v", 2)], runs=[("miss", F.col("v").isNull())],
                           rows_per_chunk=rows_per_chunk)
    got = {(r["station_id"], r["ts"]): r.asDict() for r in out.collect()}
    want = _expected(rows)
    assert len(got) == len(rows)
    for k, exp in want.items():
        for name, value in exp.items():
            assert got[k][name] == value, (k, name, got[k][name], value)


def test_chunks_are_cut_by_rows_however_unevenly_they_lie_in_time(spark):
    """One reading from 1900, a quiet year, and bursts within a day, a minute and a second; some times repeat."""
    micros = [-2_208_988_800_000_000] + [k * 3_600_000_000 for k in range(400)] + [10 ** 15 + k * 40_000_000 for k in range(900)]
    micros += [2 * 10 ** 15 + k * 70_000 for k in range(700)] + [3 * 10 ** 15 + k * 3 for k in range(500)] + [4 * 10 ** 15] * 120
    rows = [("hot", m) for m in micros] + [("small", m) for m in micros[:30]] + [(None, m) for m in micros[:90]]
    df = spark.createDataFrame(rows, "station_id string, us long").withColumn("ts", F.timestamp_micros("us").cast("timestamp_ntz"))
    cuts = sequence._cut_series(df, "station_id", "ts", 50)
    chunks = cuts.label(df, "ts").groupBy("station_id", "_chunk").agg(
        F.count("*").alias("n"), F.min("us").alias("lo"), F.max("us").alias("hi")).orderBy("lo").collect()
    hot = [c for c in chunks if c.station_id == "hot"]
    assert sum(c.n for c in chunks) == len(rows) and [c["_chunk"] for c in hot] == sorted(c["_chunk"] for c in hot)
    assert all(a.hi < b.lo for a, b in zip(hot, hot[1:]))
    assert all(c.n <= 100 or c.hi == 4 * 10 ** 15 for c in hot) and len(hot) >= len(micros) / 100
    assert len([c for c in chunks if c.station_id != "hot"]) == 2

    one, many = (sorted(map(str, series_positions(df, "station_id", "us_time", anchors=["v"], leads=[("v", 2)], rows_per_chunk=n).collect()))
                 for df in [df.dropDuplicates(["station_id", "us"]).select("station_id", F.col("ts").alias("us_time"), "us", F.when(F.col("us") % 7 != 0, F.col("us")).alias("v"))]
                 for n in (10_000, 50))
    assert one == many


def test_sizing_must_hold_the_times_of_the_series(spark):
    df = spark.range(40).select(F.lit("S").alias("station_id"), F.timestamp_seconds(F.col("id") * 90_000).cast("timestamp_ntz").alias("ts"))
    with pytest.raises(Exception, match="sizing lacks times"):
        series_positions(df, "station_id", "ts", rows_per_chunk=5, sizing=df.where(F.col("ts") > F.lit("1970-01-20").cast("timestamp_ntz"))).collect()
