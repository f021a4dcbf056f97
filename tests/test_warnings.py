"""Warnings: allowed error, outcomes by a plain search, no use of later readings, saved models."""

import bisect
import os
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airshed.operators.alerts import LIMITS
from airshed.operators.warnings import readings_with_outcomes
from airshed.plans.alerts import run_risk_warnings
from airshed.schema import READINGS


def plain_outcomes(readings, hours=6):
    series, out = defaultdict(list), {}
    for r in readings:
        series[r.station_id].append((r.ts, r.aqi))
    for s, rows in series.items():
        rows.sort(key=lambda r: r[0])
        times = [t for t, _ in rows]
        for k, t in enumerate(times):
            seen = [a for _, a in rows[k + 1:bisect.bisect_right(times, t + timedelta(hours=hours))] if a is not None]
            for group, limit in LIMITS.items():
                out[group, s, t] = max(seen) > limit if seen else None
    return out


def test_outcomes_of_a_busy_station_in_chunks(spark):
    """Made-up readings every few minutes, cut into small chunks, with missing indexes and a long break."""
    start = datetime(2023, 1, 1)
    rows = [("s", start + timedelta(minutes=7 * k + (2000 if k > 200 else 0)), None if k % 9 < 3 else float((k * 37) % 230)) for k in range(400)]
    frame = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, aqi double")
    spark.conf.set("airshed.sequence.rowsPerChunk", "40")
    try:
        got = readings_with_outcomes(frame).collect()
    finally:
        spark.conf.unset("airshed.sequence.rowsPerChunk")
    assert {(g, r.station_id, r.ts): r[f"outcome_{g}"] for r in got for g in LIMITS} == plain_outcomes(frame.collect())


def landing(spark, change=None):
    """Two invented stations; from hour ``change`` on their index is far above every limit."""
    start = datetime(2023, 1, 1)
    rows = [(2 * k + s, f"S{s}", start + timedelta(hours=k), *[None] * 12, 900.0 if change and k >= change else float((k * 53 + s * 11) % 260), None)
            for k in range(600) for s in (0, 1)]
    folder = tempfile.mkdtemp(prefix="airshed-warnings-")
    spark.createDataFrame(rows, READINGS).write.parquet(folder + "/aq_readings.parquet")
    return folder


def test_nothing_later_is_used_and_a_saved_model_warns_again(spark):
    """The test period starts at hour 510; changes from hour 560 on leave warnings before it alone."""
    early = lambda df: {(r.risk_group, r.station_id, r.ts): r.probability for r in df.where(F.col("ts") < F.lit("2023-01-24 08:00:00").cast("timestamp_ntz")).collect()}
    out = tempfile.mkdtemp(prefix="airshed-warnings-") + "/run"
    plain = early(run_risk_warnings(spark, landing(spark), out))
    assert plain and plain == early(run_risk_warnings(spark, landing(spark, 560)))
    again = run_risk_warnings(spark, landing(spark), out + "-2", model_dir=out + "/model")
    assert early(again) == plain and not os.path.exists(out + "-2/model")


def test_without_readings_there_are_no_warnings(spark):
    folder = tempfile.mkdtemp(prefix="airshed-warnings-")
    spark.createDataFrame([], READINGS).write.parquet(folder + "/aq_readings.parquet")
    assert run_risk_warnings(spark, folder).count() == 0
