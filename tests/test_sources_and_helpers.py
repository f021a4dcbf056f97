"""CSV scan and sink, timestamp parsing, exact repeats and small helpers."""

import os
import tempfile
from datetime import datetime

import pytest

from airshed.operators import cleaning
from airshed.schema import READINGS
from airshed.sources.csv import scan_csv, sink_csv


def test_csv_tokens_become_null_and_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="airshed-csv-")
    path = os.path.join(folder, "in.csv")
    # Made-up readings for the test, with deliberately bad values and times.
    with open(path, "w") as fh:
        fh.write("seq,StationId,Datetime,PM2.5,PM10\n")
        fh.write("1,A,2023-01-01 00:00:00,NA,1d\n")
        fh.write("2,A,2023-01-01 01:00:00,nan,0\n")
        fh.write("3,A,not a time,1.5e1,-3\n")
        fh.write("4,A,2023-01-01T03:00,N/A,inf\n")
    df = scan_csv(spark, path, READINGS, rename={"StationId": "station_id", "Datetime": "ts",
                                                 "PM2.5": "pm25", "PM10": "pm10"})
    rows = {r.seq: r for r in df.collect()}
    assert rows[1].pm25 is None and rows[1].pm10 is None
    assert rows[2].pm25 is None and rows[2].pm10 == 0.0
    assert rows[3].ts is None and rows[3].pm25 == 15.0
    assert rows[4].ts == datetime(2023, 1, 1, 3) and rows[4].pm10 == float("inf")
    assert rows[1].toluene is None
    out = os.path.join(folder, "out")
    sink_csv(df, out)
    back = scan_csv(spark, out, READINGS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_missing_csv_is_an_error(spark):
    with pytest.raises(Exception):
        scan_csv(spark, "/nonexistent/airshed/file.csv", READINGS).count()


def test_clean_timestamps_parses_text_and_reports(spark):
    # Made-up times for the test, some deliberately unparsable.
    df = spark.createDataFrame([(1, "2023-01-01 00:00:00"), (2, "bad"), (3, None), (4, "2023-01-01T02:00")],
                               "seq bigint, ts string")
    rows, report = cleaning.clean_timestamps(df)
    assert sorted(r.seq for r in rows.collect()) == [1, 4]
    assert tuple(report.first()) == (4, 2, 2, 2)
    same, rep = cleaning.clean_timestamps(df.drop("ts"))
    assert same.count() == 4 and rep.first().rows_removed == 0


def test_dedup_exact_keeps_first_arrival(spark):
    t = datetime(2023, 1, 1)
    df = spark.createDataFrame([(3, "A", t, None), (1, "A", t, None), (2, "A", t, 5.0), (4, None, t, None),
                                (5, None, t, None)], "seq bigint, station_id string, ts timestamp_ntz, pm25 double")
    assert sorted(r.seq for r in cleaning.dedup_exact(df).collect()) == [1, 2, 4]


def test_sort_series_nulls_last(spark):
    t = datetime(2023, 1, 1)
    df = spark.createDataFrame([("B", t), (None, t), ("A", None), ("A", t)], "station_id string, ts timestamp_ntz")
    assert [tuple(r) for r in cleaning.sort_series(df).collect()] == [("A", t), ("A", None), ("B", t), (None, t)]


def test_append_snapshot_aligns_columns_and_skips_empty(spark):
    from airshed.sources.histories import append_snapshot, read_snapshots
    hist = tempfile.mkdtemp(prefix="airshed-hist-") + "/h"
    t = datetime(2023, 3, 16, 11, 0)
    first = spark.createDataFrame([("S1", " Pune ", "20")], "station string, city string, pm25 string")
    second = spark.createDataFrame([("S1", "pune", "21", "3")], "station string, city string, pm25 string, benzene string")
    assert append_snapshot(first, hist, t)
    assert not append_snapshot(first.limit(0), hist, t)
    assert append_snapshot(second, hist, t)
    rows = read_snapshots(spark, hist).collect()
    assert len(rows) == 2 and {r.city_slug for r in rows} == {"pune"}
    assert sorted((r.pm25, r.benzene) for r in rows) == [("20", None), ("21", "3")]


def test_strict_station_matching_raises_on_unknown_ids(spark):
    from airshed.operators import spatial
    reg = spark.createDataFrame([("A", 1.0, 2.0)], "station_id string, latitude double, longitude double")
    seen = spark.createDataFrame([("A",), ("Z",)], "station_id string")
    assert [r.station_id for r in spatial.match_stations(reg, seen).collect()] == ["A"]
    with pytest.raises(spatial.MissingSpatialMetadataError):
        spatial.match_stations(reg, seen, strict=True)


def test_city_match_ignores_case_but_not_spaces(spark):
    from airshed.operators.spatial import filter_city
    df = spark.createDataFrame([("Pune",), ("PUNE",), ("pune ",), (" Pune",), (None,), ("Delhi",)], "city string")
    assert sorted(r.city for r in filter_city(df, "pune").collect()) == ["PUNE", "Pune"]
    assert [r.city for r in filter_city(df, "pune ").collect()] == ["pune "]
