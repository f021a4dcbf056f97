"""Feed flattening against a plain-Python reading of the same JSON bodies."""

import json
import math
import os
import tempfile
from datetime import datetime, timezone

import pytest

from airshed.functions.text import slug
from airshed.plans import feeds as feed_jobs
from airshed.schema import FEED_PAYLOADS
from airshed.sources import feeds
from airshed.sources.tables import read_payloads


def _payload_rows(spark, base):
    return [r.asDict() for r in read_payloads(spark, base).collect()]


def _json(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _good(rows, feed):
    return [r for r in rows if r["feed"] == feed and r["http_status"] == 200]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _records(r):
    body = _json(r["body"])
    recs = body.get("records") if isinstance(body, dict) else None
    return recs if isinstance(recs, list) else []


def _text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def test_cpcb_records_match_python(spark, base):
    rows = _payload_rows(spark, base)
    want = []
    for r in _good(rows, "cpcb"):
        for i, rec in enumerate(_records(r)):
            want.append((r["payload_id"], i, _text(rec.get("station")), _text(rec.get("avg_value"))))
    got = [(x.payload_id, x.pos, x.station, x.avg_value) for x in feeds.cpcb_records(read_payloads(spark, base)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_cpcb_records_filter_and_cap(spark, base):
    rows = _payload_rows(spark, base)
    recs = [rec for r in _good(rows, "cpcb") for rec in _records(r)]
    if not recs:
        pytest.skip("no records")
    state, city = recs[0].get("state"), recs[0].get("city")
    want = []
    for r in _good(rows, "cpcb"):
        kept = [(i, rec) for i, rec in enumerate(_records(r)) if rec.get("state") == state and rec.get("city") == city]
        want += [(r["payload_id"], i) for i, _ in kept[:2]]
    got = [(x.payload_id, x.pos) for x in
           feeds.cpcb_records(read_payloads(spark, base), state=state, city=city, limit=2).collect()]
    assert sorted(got) == sorted(want)


def test_cpcb_wide_first_attributes_last_value(spark, base):
    rows = _payload_rows(spark, base)
    want = {}
    for r in _good(rows, "cpcb"):
        for rec in _records(r):
            key = (r["payload_id"], rec.get("station"))
            entry = want.setdefault(key, {"city": rec.get("city"), "values": {}})
            if rec.get("pollutant_id"):
                entry["values"][slug(rec["pollutant_id"])] = _text(rec.get("avg_value"))
    wide = feeds.cpcb_wide(feeds.cpcb_long(read_payloads(spark, base)))
    pollutants = [c for c in wide.columns if c not in feed_jobs.CPCB_WIDE_FIXED]
    got = {(x.payload_id, x.station): x for x in wide.collect()}
    assert set(got) == set(want)
    for key, entry in want.items():
        assert got[key].city == entry["city"]
        for p in pollutants:
            assert got[key][p] == entry["values"].get(p), (key, p)


def test_weather_archive_rejects_malformed(spark, base):
    rows = [r for r in _payload_rows(spark, base) if r["feed"] == "weather_archive"]
    fields = ["time"] + [f for f, _ in feeds.ARCHIVE_FIELDS]
    want_rows, want_rejected = 0, set()
    for r in rows:
        body = _json(r["body"])
        hourly = body.get("hourly") if isinstance(body, dict) else None
        arrays = [hourly.get(f) if isinstance(hourly, dict) else None for f in fields]
        if r["http_status"] != 200 or hourly is None or any(a is None for a in arrays) \
                or len({len(a) for a in arrays}) != 1:
            want_rejected.add(r["payload_id"])
        else:
            want_rows += len(arrays[0])
    table, rejected = feeds.weather_archive(read_payloads(spark, base))
    assert table.count() == want_rows
    assert {x.payload_id for x in rejected.collect()} == want_rejected


def test_openaq_names_and_unknown_sensors(spark, base):
    rows = _payload_rows(spark, base)
    locs = {}
    for r in _good(rows, "openaq_locations"):
        body = _json(r["body"]) or {}
        for loc in body.get("results") or []:
            sensors = {}
            for s in loc.get("sensors") or []:
                sensors[s.get("id")] = (s.get("parameter") or {}).get("name")
            locs[(r["city"], r["fetched_at"], loc.get("id"))] = (loc.get("name"), sensors)
    want = []
    for r in _good(rows, "openaq_latest"):
        body = _json(r["body"]) or {}
        for i, e in enumerate(body.get("results") or []):
            name, sensors = locs.get((r["city"], r["fetched_at"], r["location_id"]), (None, {}))
            sid = e.get("sensorsId")
            param = sensors[sid] if sid in sensors else f"unknown_sensor_{sid}"
            want.append((r["payload_id"], i, name, param, e.get("value")))
    p = read_payloads(spark, base)
    got = [(x.payload_id, x.pos, x.location_name, x.parameter, x.value)
           for x in feeds.name_openaq(feeds.openaq_latest(p), feeds.openaq_locations(p)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_locations_in_radius_brute_force(spark, base):
    from airshed.operators.spatial import locations_in_radius
    locs = feeds.latest_locations(read_payloads(spark, base))
    pts = [(r.location_id, r.latitude, r.longitude) for r in locs.collect() if r.latitude is not None]
    if not pts:
        pytest.skip("no locations")
    lat, lon = pts[0][1], pts[0][2]

    def hav(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))
    want = sorted((hav(lat, lon, la, lo), i) for i, la, lo in pts if hav(lat, lon, la, lo) <= 25.0)[:3]
    got = [(r.distance_km, r.location_id) for r in locations_in_radius(locs, lat, lon, 25.0, 3).orderBy("rank").collect()]
    assert [g[1] for g in got] == [w[1] for w in want]


def test_stream_restart_adds_nothing_and_new_pollutant_adds_a_column(spark):
    """Made-up CPCB responses landed in two files; the second adds a pollutant."""
    landing = tempfile.mkdtemp(prefix="airshed-landing-")
    out = tempfile.mkdtemp(prefix="airshed-history-")
    t = datetime(2023, 3, 16, 11, 0, tzinfo=timezone.utc)

    def body(records):
        return json.dumps({"records": records})

    rec = {"station": "S1", "city": "C", "state": "X", "last_update": "16-03-2023 17:00:00",
           "latitude": "1.0", "longitude": "2.0", "pollutant_id": "PM2.5", "avg_value": "NA"}
    first = [(1, "cpcb", "C", t, None, 200, body([rec, dict(rec, avg_value="20")])),
             (2, "cpcb", "C", t, None, 200, body([])),
             (3, "cpcb", "C", t, None, 502, "<html>bad gateway</html>")]
    spark.createDataFrame(first, FEED_PAYLOADS).coalesce(1).write.parquet(f"{landing}/a")
    from airshed.streaming import ingest
    hist, ckpt = f"{out}/wide", f"{out}/ckpt"
    ingest.ingest(spark, landing + "/*", hist, ckpt, "cpcb_wide")
    assert ingest.read_history(spark, hist).count() == 1
    ingest.ingest(spark, landing + "/*", hist, ckpt, "cpcb_wide")
    assert ingest.read_history(spark, hist).count() == 1
    second = [(4, "cpcb", "C", t, None, 200, body([dict(rec, pollutant_id="BENZENE", avg_value="3")]))]
    spark.createDataFrame(second, FEED_PAYLOADS).coalesce(1).write.parquet(f"{landing}/b")
    ingest.ingest(spark, landing + "/*", hist, ckpt, "cpcb_wide")
    h = ingest.read_history(spark, hist)
    got = {r.payload_id: (r.pm25, r.benzene) for r in h.collect()}
    assert got == {1: ("20", None), 4: (None, "3")}


def test_replayed_batch_replaces_its_rows(spark):
    """Made-up CPCB response; the last commit of the stream is removed so Spark replays the batch."""
    landing = tempfile.mkdtemp(prefix="airshed-landing-")
    out = tempfile.mkdtemp(prefix="airshed-history-")
    t = datetime(2023, 3, 16, 11, 0, tzinfo=timezone.utc)
    rec = {"station": "S1", "city": "C", "state": "X", "last_update": "16-03-2023 17:00:00",
           "latitude": "1.0", "longitude": "2.0", "pollutant_id": "NO2", "avg_value": "7"}
    rows = [(1, "cpcb", "C", t, None, 200, json.dumps({"records": [rec, dict(rec, pollutant_id="CO")]}))]
    spark.createDataFrame(rows, FEED_PAYLOADS).coalesce(1).write.parquet(f"{landing}/a")
    from airshed.streaming import ingest
    hist, ckpt = f"{out}/long", f"{out}/ckpt"
    ingest.ingest(spark, landing + "/*", hist, ckpt, "cpcb_long")
    before = sorted(map(tuple, ingest.read_history(spark, hist).collect()), key=str)
    last = sorted(c for c in os.listdir(f"{ckpt}/commits") if not c.startswith("."))[-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    ingest.ingest(spark, landing + "/*", hist, ckpt, "cpcb_long")
    after = sorted(map(tuple, ingest.read_history(spark, hist).collect()), key=str)
    assert len(before) == 2 and after == before
