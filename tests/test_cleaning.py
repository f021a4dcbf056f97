"""Cleaning rules: order of drops, first arrival wins, negatives, reports."""

from datetime import datetime


from airshed.operators import cleaning
from airshed.schema import READINGS


def _rows(spark, rows):
    full = []
    for r in rows:
        seq, sid, ts, pm25 = r[:4]
        rest = list(r[4:]) + [None] * (12 - len(r[4:]))
        full.append((seq, sid, ts, pm25, *rest, "Good"))
    return spark.createDataFrame(full, READINGS)


T0, T1, T2 = datetime(2023, 1, 1, 0), datetime(2023, 1, 1, 1), datetime(2023, 1, 1, 2)


def test_negative_becomes_null_and_zero_stays(spark):
    df = _rows(spark, [(1, "A", T0, 10.0), (2, "A", T1, -5.0), (3, "A", T2, 0.0)])
    out = {r.seq: r.pm25 for r in cleaning.clean_readings(df).collect()}
    assert out == {1: 10.0, 2: None, 3: 0.0}
    neg = {r.column_name: r.negative_count for r in cleaning.negative_value_counts(cleaning.dedup_readings(df)).collect()}
    assert neg["pm25"] == 1


def test_first_arrival_wins_even_when_null_or_negative(spark):
    df = _rows(spark, [(5, "A", T0, None), (7, "A", T0, 12.0), (9, "A", T1, -1.0), (8, "A", T1, 3.0),
                       (10, None, T2, 1.0), (11, None, T2, 2.0)])
    out = {r.seq: r.pm25 for r in cleaning.clean_readings(df).collect()}
    assert out == {5: None, 8: 3.0, 10: 1.0}


def test_report_counts_each_drop_reason(spark):
    df = _rows(spark, [
        (1, "A", T0, 1.0), (2, "A", T0, 1.0),          # exact copy of seq 1
        (3, "A", T1, 2.0), (4, "A", T1, 5.0),          # same key, other value
        (5, "A", None, 3.0),                           # no time
        (6, "B", T0, None), (7, "B", T0, None), (8, "B", T0, 4.0)])
    r = cleaning.cleaning_report(df).first().asDict()
    assert r == {"raw_rows": 8, "invalid_timestamps": 1, "exact_duplicates": 2, "logical_duplicates": 2,
                 "final_rows": 3, "rows_removed": 5}
    assert cleaning.clean_readings(df).count() == 3


def test_rows_never_grow_and_rerun_is_stable(spark, small_dir):
    from airshed.sources.tables import read_readings
    raw = read_readings(spark, small_dir)
    once = cleaning.clean_readings(raw)
    twice = cleaning.clean_readings(once)
    assert once.count() <= raw.count()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_missing_report_and_profile(spark):
    df = _rows(spark, [(1, "A", T0, None), (2, None, T1, 1.0)])
    miss = {r.column_name: (r.missing_count, r.missing_pct) for r in cleaning.missing_report(df).collect()}
    assert miss["pm25"] == (1, 50.0) and miss["toluene"] == (2, 100.0) and miss["seq"] == (0, 0.0)
    prof = cleaning.profile_table(df).collect()
    assert [r.column_name for r in prof][:3] == ["seq", "station_id", "ts"]
    assert prof[2].data_type == "timestamp_ntz" and prof[0].total_columns == 17
    assert prof[0].distinct_stations == 1


def test_head_tail_small_table(spark):
    df = _rows(spark, [(i, "A", T0, float(i)) for i in range(1, 4)])
    out = cleaning.head_tail(df, 5).collect()
    assert len(out) == 6
    assert [(r.end, r.rank, r.seq) for r in out if r.end == "tail"][0] == ("tail", 1, 3)


def test_audit_coordinates_bounds_are_valid(spark):
    st = spark.createDataFrame([("A", -90.0, 180.0), ("B", 90.5, None), ("C", None, -181.0)],
                               "station_id string, latitude double, longitude double")
    r = cleaning.audit_coordinates(st).first()
    assert (r.total_rows, r.missing_latitude, r.missing_longitude, r.invalid_latitude, r.invalid_longitude) == \
        (3, 1, 1, 1, 1)
    assert r.has_lat_lon


def test_clean_filter_reaches_scan(spark, small_dir):
    from airshed.sources.tables import read_readings
    plan = cleaning.clean_series(read_readings(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(station_id)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_station_counts_skip_null_station(spark):
    df = _rows(spark, [(1, "A", T0, 1.0), (2, "A", T1, 1.0), (3, None, T0, 1.0), (4, "B", T0, None)])
    got = {r.station_id: (r.rows, r.stations) for r in cleaning.station_counts(cleaning.clean_readings(df)).collect()}
    assert got == {"A": (2, 2), "B": (1, 2)}


def test_whole_rows_stay_where_they_were_read(spark, monkeypatch):
    """Only arrival numbers of repeats reach the rows; beyond the limit a join gives the same rows."""
    df = _rows(spark, [(k, "AB"[k % 2], T0 if k < 90 else T1, float(k)) for k in range(100)])
    few = cleaning.keep_first_per_key(df)
    assert "Exchange hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    monkeypatch.setattr(cleaning, "REPEATS_LIMIT", 10)
    many = cleaning.keep_first_per_key(df)
    assert sorted(r.seq for r in few.collect()) == sorted(r.seq for r in many.collect()) == [0, 1, 90, 91]
