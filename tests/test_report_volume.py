"""Jobs move no more of the readings than they need to."""

import glob
import re
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airshed.functions.frames import written
from airshed.operators import audit, cleaning, gaps, integrate, interpolation, sequence, spatial
from airshed.operators.cleaning import cleaning_report
from airshed.plans.alerts import run_risk_warnings
from airshed.schema import CSV_COLUMNS, READINGS, WEATHER_MEASURES
from airshed.session import work_dir
from airshed.sources.csv import scan_csv

START = datetime(2024, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_compares_whole_rows_of_repeated_keys_only(spark):
    rows = [(i, "A", START + timedelta(hours=i), float(i)) for i in range(20)]
    rows += [(20, "A", START, 0.0), (21, "A", START, 5.0), (22, None, START, 1.0), (23, None, START, 1.0), (24, "A", None, 1.0)]
    report = cleaning_report(spark.createDataFrame(rows, "seq long, station_id string, ts timestamp_ntz, pm25 double"))
    assert "LeftSemi" in _plan(report)
    assert tuple(report.first()) == (25, 1, 2, 1, 21, 4)


def test_gaps_are_filled_with_one_sort_of_the_series(spark):
    rows = [(i, "A", START + timedelta(hours=i), None if i % 4 else float(i)) for i in range(9)]
    df = spark.createDataFrame(rows, "seq long, station_id string, ts timestamp_ntz, pm25 double")
    filled = interpolation.interpolate_limited(df)
    assert len(re.findall(r"\bSort \[", _plan(filled))) == 1
    assert [r["pm25_filled"] for r in filled.orderBy("ts").collect()] == [float(i) for i in range(9)]


def test_landed_text_is_numbered_where_it_is_read(spark, tmp_path):
    for k in range(3):
        (tmp_path / f"{k}.csv").write_text("StationId,Datetime,PM2.5\n" + "".join(f"S{k},2024-01-01 0{h}:00:00,{h}\n" for h in range(4)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        landed = scan_csv(spark, str(tmp_path), READINGS, CSV_COLUMNS)
        assert "SortMergeJoin" not in _plan(landed)
        assert [(r["station_id"], r["pm25"]) for r in landed.orderBy("seq").collect()] == [(f"S{k}", float(h)) for k in range(3) for h in range(4)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_repeats_are_looked_for_among_rows_of_repeated_keys_only(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(cleaning, "written", lambda df, name: kept.setdefault(name, written(df, name)))
    rows = [(k, "A", START + timedelta(hours=k % 18), float(k)) for k in range(20)]
    first = cleaning.keep_first_per_key(spark.createDataFrame(rows, "seq long, station_id string, ts timestamp_ntz, pm25 double"))
    assert sorted(r.seq for r in first.collect()) == list(range(18))
    assert sorted(r.seq for r in kept["repeated-rows"].collect()) == [0, 1, 18, 19]


def test_audit_compares_rows_of_repeated_keys_only(spark):
    rows = [(1, "A", START, -1.0), (2, "A", START, -1.0), (3, "A", START, None), (4, None, None, 2.0), (5, None, None, 2.0), (6, "B", START, 2.0)]
    table = audit.audit_table(spark.createDataFrame(rows, "seq long, station_id string, ts timestamp_ntz, pm25 double"), "raw")
    assert "LeftSemi" in _plan(table)
    assert tuple(table.first()) == ("raw", 6, 2, 3, 2, 2, 1, 2, START, START)


def test_borders_are_stitched_for_large_stations_only(spark):
    df = spark.range(60).select(F.when(F.col("id") < 50, "large").otherwise("small").alias("station_id"), F.timestamp_seconds(F.col("id") * 90_000).cast("timestamp_ntz").alias("ts"))
    chunks = sequence._cut_series(df, "station_id", "ts", 20).label(df, "ts").groupBy("station_id").agg(F.count_distinct("_chunk").alias("n")).collect()
    assert {r.station_id: r.n for r in chunks} == {"large": 3, "small": 0}


def test_learning_to_warn_copies_no_rows(spark, small_dir):
    copies = lambda: set(glob.glob(f"{work_dir(spark).removeprefix('file:')}/rdd-*"))
    before = copies()
    run_risk_warnings(spark, small_dir)
    assert copies() == before


def _hourly(spark, n, columns="v"):
    at = F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("ts")
    return spark.range(n).select(F.col("id").alias("seq"), F.lit("A").alias("station_id"), at,
                                 *[F.when(F.col("id") % 4 == 0, F.col("id").cast("double")).alias(c) for c in columns.split()])


def test_cut_series_are_dealt_by_rows_and_filled_in_one_window(spark):
    filled = interpolation.interpolate_columns(_hourly(spark, 400, "v w"), ["v", "w"], rows_per_chunk=20)
    plan = _plan(filled).split("BroadcastExchange")[0]
    assert "REPARTITION_BY_NUM" in plan and len(re.findall(r"\bWindow \[", plan)) == 1
    assert filled.where("v = seq AND w = seq").count() == 397  # the last gap has no end


def test_gap_counts_move_no_values(spark, monkeypatch):
    moved = []
    monkeypatch.setattr(gaps, "series_positions", lambda df, *a, **kw: moved.append(df) or sequence.series_positions(df, *a, **kw))
    assert tuple(gaps.pollutant_gaps(_hourly(spark, 41), ["v"]).first()) == ("A", "v", 30, 10, 3)
    assert dict(moved[0].dtypes)["v"] == "boolean"


def test_weather_measures_stay_out_of_the_sort_by_station(spark, monkeypatch):
    """Repeated weather hours, one of them with nulls, and hours without weather."""
    readings = _hourly(spark, 12, "pm25")
    hours = [0, 1, 1, 1, 4, 4, 8]
    rows = [(START.replace(year=1970) + timedelta(hours=h), *[None if (h + i + k) % 5 == 0 else float((7 * i + k) % 4) for k in range(len(WEATHER_MEASURES))])
            for i, h in enumerate(hours)]
    weather = spark.createDataFrame(rows, "ts timestamp_ntz, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES))
    sorted_columns = []
    monkeypatch.setattr(integrate, "series_positions", lambda df, *a, **kw: sorted_columns.append(df.columns) or sequence.series_positions(df, *a, **kw))
    found = integrate.weather_and_targets(readings, weather)
    assert not set(sorted_columns[0]) & set(WEATHER_MEASURES)
    plain = integrate.forecast_targets(integrate.join_weather(readings, weather))
    assert found.columns == plain.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_median_distance_lists_few_pairs(spark):
    for values in ([], [3.5], [1.0, 2.5], [0.0] * 9 + [7.0], [5.0001, 5.0002, 5.00021, 5.00022, 900.0, 0.1], [2.0, 2.0, 9.0, 9.0]):
        pairs = spark.createDataFrame([(v,) for v in values], "distance_km double")
        for listed in (0, 2, 100):
            found = spatial.median_distance(pairs, listed)
            assert found == (pytest.approx(statistics.median(values), abs=1e-12) if values else None)
