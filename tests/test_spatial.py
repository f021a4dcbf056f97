"""Registry checks and neighbourhood features: golden values and brute force."""

import math
import random

import pytest

from airshed.operators import spatial

# Six stations with known nearest neighbours and distances (a real six-station city network).
GOLDEN = [("MH007", 19.1008, 72.8746), ("MH008", 18.9100, 72.8200), ("MH009", 19.0863, 72.8888),
          ("MH010", 19.1375, 72.9151), ("MH011", 19.0418, 72.8652), ("MH014", 18.9936, 72.8128)]
GOLDEN_NEAREST = {"MH007": ("MH009", 2.196811), "MH008": ("MH014", 9.326697),
                  "MH009": ("MH007", 2.196811), "MH010": ("MH007", 5.895622),
                  "MH011": ("MH009", 5.535004), "MH014": ("MH011", 7.685697)}
GOLDEN_NEARBY = {"MH007": 1, "MH008": 0, "MH009": 1, "MH010": 0, "MH011": 0, "MH014": 0}


def _valid(spark, rows):
    return spark.createDataFrame(rows, "station_id string, latitude double, longitude double")


def test_golden_geometry(spark):
    v = _valid(spark, GOLDEN)
    near = {r.station_id: (r.nearest_station_id, r.nearest_station_distance_km)
            for r in spatial.nearest_station(v).collect()}
    for k, (nid, d) in GOLDEN_NEAREST.items():
        assert near[k][0] == nid
        assert abs(near[k][1] - d) < 1e-6
    cnt = {r.station_id: r.nearby_station_count for r in spatial.nearby_station_counts(v, 5.0).collect()}
    assert cnt == GOLDEN_NEARBY
    d = sorted(r.distance_km for r in spatial.station_distances(v).collect())
    assert len(d) == 15
    assert abs(d[0] - 2.196811) < 1e-6 and abs(d[-1] - 27.200626) < 1e-6
    assert abs(sum(d) / 15 - 12.456087) < 1e-6 and abs(d[7] - 11.863097) < 1e-6


def test_three_station_case(spark):
    v = _valid(spark, [("A", 19.0, 72.0), ("B", 19.0, 72.05), ("C", 19.05, 72.0)])
    assert {r.station_id: r.nearby_station_count for r in spatial.nearby_station_counts(v, 6.0).collect()} \
        == {"A": 2, "B": 1, "C": 1}
    pairs = spatial.station_distances(v).collect()
    assert {(r.station_a, r.station_b) for r in pairs} == {("A", "B"), ("A", "C"), ("B", "C")}
    with pytest.raises(ValueError):
        spatial.nearby_station_counts(v, -1.0)


def test_lone_station_has_no_nearest(spark):
    out = spatial.nearest_station(_valid(spark, [("ONLY", 10.0, 10.0)])).collect()
    assert out[0].nearest_station_id is None and out[0].nearest_station_distance_km is None


def test_validate_stations(spark):
    df = spark.createDataFrame(
        [("A", "a", "x", "s", 19.0, 72.0), ("B", "b", "x", "s", 91.0, 72.0),
         ("C", "c", "x", "s", None, 72.0), ("D", "d", "x", "s", 1.0, 1.0), ("D", "d", "x", "s", 1.0, 1.0),
         ("E", "e", "x", "s", -90.0, 180.0)],
        "station_id string, station_name string, city string, state string, latitude double, longitude double")
    got = {(r.station_id, r.violation): r.offending_rows for r in spatial.validate_stations(df).collect()}
    assert got == {("B", "coordinate_out_of_range"): 1, ("C", "missing_coordinate"): 1, ("D", "duplicate_id"): 2}
    assert sorted(r.station_id for r in spatial.valid_stations(df).collect()) == ["A", "E"]
    with pytest.raises(spatial.MissingSpatialMetadataError):
        spatial.require_valid_registry(df)


def test_nearest_ties_go_to_the_smaller_id(spark):
    v = _valid(spark, [("A", 0.0, 0.0), ("C", 0.0, -1.0), ("B", 0.0, 1.0),
                       ("Z", 10.0, 10.0), ("X", 10.0, 10.0), ("Y", 10.0, 10.0)])
    near = {r.station_id: (r.nearest_station_id, r.nearest_station_distance_km)
            for r in spatial.nearest_station(v).collect()}
    assert near["A"][0] == "B"
    assert near["X"] == ("Y", 0.0) and near["Y"] == ("X", 0.0) and near["Z"] == ("X", 0.0)
    counts = {r.station_id: r.nearby_station_count for r in spatial.nearby_station_counts(v, 0.0).collect()}
    assert counts == {"A": 0, "B": 0, "C": 0, "X": 2, "Y": 2, "Z": 2}
