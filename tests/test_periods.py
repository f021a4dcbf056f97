"""Period quantiles from stored daily summaries against the ranks of the values themselves."""

import bisect
import os
import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airshed.operators.periods import daily_summaries, period_quantiles
from airshed.plans.analysis import add_daily_summaries, run_period_quantiles
from airshed.plans.inputs import load_series


def check(found, readings, days=30):
    """Every quantile is a value of its period whose rank is near enough, and nulls stand for no values."""
    values = defaultdict(list)
    for r in readings:
        values[r.station_id, r.ts.date()] += [] if r.pm25 is None else [r.pm25]
    rows = {(r.station_id, r.date): r for r in found.collect()}
    assert set(rows) == set(values)
    for (s, d), r in rows.items():
        period = sorted(v for k in range(days) for v in values.get((s, d - timedelta(days=k)), []))
        assert r.n == len(period)
        for q, x in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if not period:
                assert x is None
                continue
            first, last = bisect.bisect_left(period, x) + 1, bisect.bisect_right(period, x)
            assert first <= last and first - 0.01 * r.n - 1 <= q * r.n <= last + 0.01 * r.n + 1


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_job_keeps_its_error_bound(spark, data_dir, size):
    base = os.path.join(data_dir, size)
    check(run_period_quantiles(spark, base), load_series(spark, base).clean.select("station_id", "ts", "pm25").collect())


def test_large_skewed_days_stay_within_the_bound(spark):
    """Invented values of a busy station: mostly repeated ones, with a long tail; one day has none."""
    rng, start = random.Random(4), datetime(2023, 1, 1)
    rows = [("s", start + timedelta(days=d, seconds=k), None if d == 3 else rng.choice([7.0, 7.0, 8.0, rng.paretovariate(0.8), float(k)]))
            for d in range(6) for k in range(12_000)]
    frame = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, pm25 double")
    check(period_quantiles(daily_summaries(frame), 2), frame.collect(), 2)


def test_new_days_leave_earlier_summaries_alone(spark, small_dir):
    clean, path = load_series(spark, small_dir).clean.select("station_id", "ts", "pm25"), tempfile.mkdtemp(prefix="airshed-periods-") + "/days"
    cut = F.lit("2023-06-01").cast("timestamp_ntz")
    assert add_daily_summaries(clean.where(F.col("ts") < cut), path).where("date >= '2023-06-01'").count() == 0
    files = set(os.listdir(path))
    both = add_daily_summaries(clean.withColumn("pm25", F.when(F.col("ts") >= cut, F.col("pm25"))), path)  # earlier values are gone by now
    assert files < set(os.listdir(path))
    check(period_quantiles(both), clean.collect())
