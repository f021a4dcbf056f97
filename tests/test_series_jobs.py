"""Interpolation, gaps, look-ahead targets and splits on small made-up series."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airshed.operators import gaps, integrate, interpolation, profiles
from airshed.schema import WEATHER_MEASURES


def _series(spark, values, station="A", start=datetime(2023, 1, 1)):
    rows = [(i + 1, station, start + timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, station_id string, ts timestamp_ntz, pm25 double")


@pytest.mark.parametrize("chunk", [1_000_000, 2])
def test_limited_interpolation_fills_the_start_of_long_gaps(spark, chunk):
    df = _series(spark, [0.0, None, None, None, None, None, 6.0])
    out = [r.pm25_filled for r in interpolation.interpolate_limited(df, limit=3, rows_per_chunk=chunk)
           .orderBy("ts").collect()]
    assert out == [0.0, 1.0, 2.0, 3.0, None, None, 6.0]


@pytest.mark.parametrize("chunk", [1_000_000, 3])
def test_short_gap_interpolation_and_edges(spark, chunk):
    vals = [None, 1.0, None, 3.0, None, None, None, None, None, None, None, 11.0, None]
    df = _series(spark, vals)
    out = [r.pm25_filled for r in interpolation.interpolate_short_gaps(df, max_gap=6, rows_per_chunk=chunk)
           .orderBy("ts").collect()]
    assert out == [None, 1.0, 2.0, 3.0] + [None] * 7 + [11.0, None]
    rep = interpolation.fill_report(df, max_gap=6, rows_per_chunk=chunk).first()
    assert (rep.rows, rep.missing_before, rep.short_gap_rows, rep.missing_after, rep.filled) == (13, 10, 3, 9, 1)


def test_gap_runs_with_edges_and_station_boundaries(spark):
    a = _series(spark, [None, None, 1.0, None, 2.0, None])
    b = _series(spark, [None, 5.0], station="B")
    df = a.unionByName(b)
    runs = sorted((r.station_id, r.length) for r in gaps.missing_runs(df).collect())
    assert runs == [("A", 1), ("A", 1), ("A", 2), ("B", 1)]
    ann = {(r.station_id, r.seq): (r.is_missing, r.run_id, r.gap_length) for r in gaps.annotate_gaps(df).collect()}
    assert ann[("A", 1)] == (True, 1, 2) and ann[("A", 3)] == (False, 2, 0) and ann[("A", 6)] == (True, 5, 1)
    assert ann[("B", 2)] == (False, 2, 0)
    stats = gaps.gap_stats(gaps.missing_runs(df)).first()
    assert stats["count"] == 4 and stats["max"] == 2.0 and stats["p50"] == 1.0


def test_all_null_series_and_no_gaps(spark):
    df = _series(spark, [None, None, None])
    runs = gaps.missing_runs(df).collect()
    assert [(r.length) for r in runs] == [3]
    full = _series(spark, [1.0, 2.0])
    s = gaps.gap_stats(gaps.missing_runs(full)).first()
    assert s["count"] == 0 and s["mean"] is None and s["p50"] is None


def test_forecast_targets_count_rows(spark):
    a = _series(spark, [float(v) for v in range(8)])
    b = _series(spark, [0.0] + [float(v) for v in range(10, 80, 10)], station="B")
    df = a.unionByName(b)
    df = df.select("*", *[F.lit(None).cast("double").alias(m) for m in WEATHER_MEASURES])
    out = {(r.station_id, r.seq): (r.pm25_t_plus_1, r.pm25_t_plus_3, r.pm25_t_plus_6)
           for r in integrate.forecast_targets(df).collect()}
    assert out[("A", 1)] == (1.0, 3.0, 6.0) and out[("B", 1)] == (10.0, 30.0, 60.0)
    assert out[("A", 6)] == (6.0, None, None) and out[("A", 8)] == (None, None, None)


def test_weather_join_shares_series_and_repeats_hours(spark):
    t = datetime(2019, 6, 4)
    rd = spark.createDataFrame([(1, "A", t, 1.0), (2, "B", t, 2.0), (3, "A", t + timedelta(hours=1), 3.0),
                                (4, "B", t + timedelta(hours=1), 4.0)],
                               "seq bigint, station_id string, ts timestamp_ntz, pm25 double")
    w = spark.createDataFrame([(t, 28.5), (t + timedelta(hours=1), 29.0), (t + timedelta(hours=1), 29.0)],
                              "ts timestamp_ntz, temperature double")
    w = w.select("ts", *[F.col("temperature") if m == "temperature" else F.lit(1.0).alias(m) for m in WEATHER_MEASURES])
    out = integrate.join_weather(rd, w).collect()
    assert len(out) == 6 and all(r.temperature is not None for r in out)


def test_constant_and_all_null_columns_do_not_raise(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (2.0, 2.0, None), (3.0, 2.0, None)],
                               "pm25 double, c double, n double")
    m = {(r.column_a, r.column_b): r.corr for r in profiles.corr_matrix(df, ["pm25", "c", "n"]).collect()}
    assert m[("pm25", "pm25")] == 1.0 and m[("pm25", "c")] is None and m[("n", "n")] is None
    t = {r.x: (r.n, r.slope) for r in profiles.linear_trend(df, "pm25", ["c", "n"]).collect()}
    assert t == {"c": (3, None), "n": (0, None)}


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    from airshed.operators.cleaning import clean_series
    from airshed.sources.tables import read_readings
    clean = clean_series(read_readings(spark, small_dir))
    approx = {r.station_id: r for r in profiles.approx_station_quantiles(clean).collect()}
    values = {}
    for r in clean.where(F.col("pm25").isNotNull()).select("station_id", "pm25").collect():
        values.setdefault(r.station_id, []).append(r.pm25)
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = approx[sid][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (sid, name)


def test_chunked_plan_equals_single_plan_on_real_data(spark, small_dir):
    from airshed.operators.cleaning import clean_series
    from airshed.sources.tables import read_readings
    clean = clean_series(read_readings(spark, small_dir))
    one = interpolation.interpolate_columns(clean).orderBy("seq").collect()
    many = interpolation.interpolate_columns(clean, rows_per_chunk=500).orderBy("seq").collect()
    assert one == many
    g1 = sorted(map(tuple, gaps.annotate_gaps(clean).collect()))
    g2 = sorted(map(tuple, gaps.annotate_gaps(clean, rows_per_chunk=300).collect()))
    assert g1 == g2


def test_wall_clock_micros_ignore_the_session_zone(spark):
    from airshed.functions.timecols import epoch_micros
    times = [datetime(2023, 3, 12, 2, 30, 0, 123456), datetime(2023, 11, 5, 1, 30), datetime(2023, 11, 5, 1, 59, 59),
             datetime(1969, 12, 31, 23, 59, 59, 500000)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(epoch_micros(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = datetime(1970, 1, 1)
    assert got == [(t - epoch) // timedelta(microseconds=1) for t in times]


def test_chunked_targets_and_cadence_equal_single_plan(spark, small_dir):
    from airshed.operators.cleaning import clean_series
    from airshed.sources.tables import read_readings, read_weather
    clean = clean_series(read_readings(spark, small_dir))
    joined = integrate.join_weather(clean, read_weather(spark, small_dir))
    one = sorted(map(tuple, integrate.forecast_targets(joined).collect()), key=str)
    many = sorted(map(tuple, integrate.forecast_targets(joined, rows_per_chunk=400).collect()), key=str)
    assert one == many
    c1 = sorted(map(tuple, gaps.cadence_histogram(clean).collect()))
    c2 = sorted(map(tuple, gaps.cadence_histogram(clean, rows_per_chunk=250).collect()))
    assert c1 == c2
