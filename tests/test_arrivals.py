"""Streams that merge readings: any order of batches, repeats and restarts give the result of one full run."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airshed.operators.cleaning import clean_readings
from airshed.plans import arrivals
from airshed.schema import MEASURES, READINGS, STATIONS
from airshed.streaming import clean, silence
from tests.reference import compare, duck

SCHEMA = READINGS.fieldNames()


def landings(spark, seed):
    """Made-up readings of a few days in five landings: late rows, repeated keys, copies, odd stations."""
    rng = random.Random(seed)
    rows = []
    for seq in range(240):
        ts = None if seq % 50 == 7 else datetime(2023, 1, 1) + timedelta(hours=rng.randrange(0, 90) // rng.choice([1, 1, 9]))
        values = [None if rng.random() < 0.3 else round(rng.uniform(-5, 90), 1) for _ in MEASURES]
        rows.append((seq, rng.choice(["a", "b", "c", None]), ts, *values, "Good"))
    rng.shuffle(rows)
    parts = [rows[k::5] for k in range(5)]
    parts[3] += parts[0][:20]  # rows that land twice
    return [spark.createDataFrame(p, READINGS).coalesce(1) for p in parts]


def same(a, b):
    assert sorted(map(str, a.select(*SCHEMA).collect())) == sorted(map(str, b.select(*SCHEMA).collect()))


def test_the_clean_table_equals_a_full_clean_after_every_landing(spark):
    stations = spark.createDataFrame([("a", "A", " Delhi ", None, 1.0, 2.0), ("b", "B", "delhi", None, 3.0, 4.0), ("c", "C", " ", None, 3.0, 4.0)], STATIONS)
    folder, out = (tempfile.mkdtemp(prefix="airshed-arrivals-") for _ in range(2))
    table, landed = clean.clean_table(spark, out), None
    for part in landings(spark, 3):
        before = table.versions()
        part.write.mode("append").parquet(folder)
        clean.clean_stream(spark, folder, out, stations)  # each call is a restart
        landed = part if landed is None else landed.unionByName(part)
        same(table.read(), clean_readings(landed.dropDuplicates(["seq"])))
        touched = {str(r[0]) for r in part.where("ts IS NOT NULL").select(F.to_date("ts")).distinct().collect()}
        assert {d: v for d, v in table.versions().items() if d not in touched} == {d: v for d, v in before.items() if d not in touched}
    daily = {(r.city, r.date): (r.readings, r.stations) for r in clean.city_days_table(spark, out).read().collect()}
    expected = clean_readings(landed.dropDuplicates(["seq"])).where("station_id IN ('a', 'b')").groupBy(F.to_date("ts").alias("d")).agg(
        F.count("*").alias("n"), F.count_distinct("station_id").alias("s")).collect()
    assert daily == {("delhi", r.d): (r.n, r.s) for r in expected}

    last = max(table.versions().values())
    clean.merge_readings(part, last, out, stations)  # a batch that stopped before its progress was noted runs again
    same(table.read(), clean_readings(landed.dropDuplicates(["seq"])))


def plain_alerts(rows, hours=6):
    heard, out = {}, set()
    for r in rows:
        if r.station_id is not None and r.ts is not None and any(r[m] is not None for m in MEASURES):
            heard.setdefault(r.station_id, set()).add(r.ts)
    latest, gap = max((max(t) for t in heard.values()), default=None), timedelta(hours=hours)
    for s, times in heard.items():
        times = sorted(times)
        for a, b in zip(times, [*times[1:], None]):
            if (b or latest) - a > gap:
                out.add((s, a, a + gap, b))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_follow_late_and_repeated_readings(spark, seed):
    folder, out = (tempfile.mkdtemp(prefix="airshed-silence-") for _ in range(2))
    seen, batches = [], landings(spark, seed)
    for k, part in enumerate(batches):
        part.write.mode("append").parquet(folder)
        silence.watch_silence(spark, folder, out)
        seen += part.collect()
        assert {tuple(r) for r in silence.current_alerts(spark, out).collect()} == plain_alerts(seen)
        assert {tuple(r) for r in spark.read.parquet(silence.alerts_folder(out, k)).collect()} == plain_alerts(seen)
    silence.update_alerts(part, len(batches) - 1, out, 6 * 3600)
    assert {tuple(r) for r in silence.current_alerts(spark, out).collect()} == plain_alerts(seen)


def test_a_shorter_silence_and_exact_limits(spark):
    """Made-up times exactly one hour apart, and one microsecond more."""
    start = datetime(2023, 1, 1)
    times = [start, start + timedelta(hours=1), start + timedelta(hours=2, microseconds=1), start + timedelta(hours=9)]
    frame = spark.createDataFrame([(k, "s", t, 1.0, *[None] * 13) for k, t in enumerate(times)], READINGS)
    runs = silence.joined_runs(silence.heard_runs(frame, 3600), 3600)
    assert {tuple(r) for r in silence.silence_alerts(runs, 3600).collect()} == plain_alerts(frame.collect(), 1)


@pytest.mark.parametrize("job, sql", [(arrivals.run_incremental_clean, arrivals.INCREMENTAL_CLEAN_SQL),
                                      (arrivals.run_silent_station_alerts, arrivals.SILENT_STATION_ALERTS_SQL)])
def test_jobs_match_reference_sql(spark, odd_dir, job, sql):
    compare(job(spark, odd_dir), duck(odd_dir), sql)
