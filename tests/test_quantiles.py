"""Exact group quantiles by rank against Spark's percentile."""

import random

import pytest


def _same(a, b):
    rows_a = sorted(map(tuple, a.collect()), key=str)
    rows_b = sorted(map(tuple, b.collect()), key=str)
    assert len(rows_a) == len(rows_b)
    for x, y in zip(rows_a, rows_b):
        for u, v in zip(x, y):
            assert u == pytest.approx(v, rel=1e-12, abs=1e-12) if isinstance(u, float) else u == v


def test_operators_give_the_same_answer_on_both_paths(spark, small_dir):
    from airshed.operators import gaps, profiles, spatial
    from airshed.operators.cleaning import clean_series
    from airshed.sources.tables import read_readings, read_stations
    clean = clean_series(read_readings(spark, small_dir))
    _same(profiles.station_stats(clean), profiles.station_stats(clean, small_rows=0))
    _same(profiles.station_summary(clean), profiles.station_summary(clean, small_rows=0))
    _same(profiles.describe_by_station(clean), profiles.describe_by_station(clean, small_rows=0))
    _same(profiles.describe_columns(clean), profiles.describe_columns(clean, small_rows=0))
    runs = gaps.missing_runs(clean)
    _same(gaps.gap_stats(runs), gaps.gap_stats(runs, small_rows=0))
    empty = runs.where("length < 0")
    _same(gaps.gap_stats(empty), gaps.gap_stats(empty, small_rows=0))
    valid = spatial.valid_stations(read_stations(spark, small_dir))
    assert spatial.station_distances(valid).count() > 0


def test_session_settings_choose_the_large_paths(spark, small_dir):
    from airshed.operators import interpolation, profiles
    from airshed.operators.cleaning import clean_series
    from airshed.sources.tables import read_readings
    clean = clean_series(read_readings(spark, small_dir))
    plain_q = profiles.station_stats(clean)
    plain_i = interpolation.interpolate_columns(clean)
    spark.conf.set("airshed.quantiles.smallRows", "0")
    spark.conf.set("airshed.sequence.rowsPerChunk", "700")
    try:
        ranked_q = profiles.station_stats(clean)
        chunked_i = interpolation.interpolate_columns(clean)
        assert "Window" in chunked_i._jdf.queryExecution().executedPlan().toString()
        _same(plain_q, ranked_q)
        assert sorted(map(tuple, plain_i.collect())) == sorted(map(tuple, chunked_i.collect()))
    finally:
        spark.conf.unset("airshed.quantiles.smallRows")
        spark.conf.unset("airshed.sequence.rowsPerChunk")
