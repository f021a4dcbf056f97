"""Live readings and the cross-check of feeds against plain Python over the same responses."""

import json
import math
import os
import re
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from airshed.operators.live import CHECKED_POLLUTANTS, LIVE_POLLUTANTS, cross_check
from airshed.plans.live import run_cross_check_feeds, run_live_readings
from airshed.schema import FEED_PAYLOADS
from airshed.sources.tables import read_payloads

READINGS = "source string, station_id string, ts timestamp_ntz, latitude double, longitude double, " + \
    ", ".join(f"{p} double" for p in LIVE_POLLUTANTS)


def number(v):
    try:
        v = float(v)
    except (TypeError, ValueError):
        return None
    return v if 0 <= v < math.inf else None


def name(text):
    slug = re.sub("[^a-z0-9]", "", (text or "").lower())
    return "o3" if slug == "ozone" else slug


def body(r):
    try:
        out = json.loads(r["body"])
    except ValueError:
        return {}
    return out if isinstance(out, dict) else {}


def plain_readings(rows):
    once = {}
    for r in sorted(rows, key=lambda r: r["payload_id"]):
        once.setdefault((r["feed"], r["city"], r["fetched_at"], r["location_id"], r["http_status"], r["body"]), r)
    rows = [r for r in once.values() if r["http_status"] == 200]
    sensors = {}
    for r in rows:
        for loc in (body(r).get("results") or []) if r["feed"] == "openaq_locations" else []:
            for s in loc.get("sensors") or []:
                sensors[r["city"], r["fetched_at"], loc["id"], s["id"]] = (s.get("parameter") or {}).get("name")
    found = []
    for r in rows:
        place = r["fetched_at"], r["payload_id"]
        if r["feed"] == "cpcb":
            for k, x in enumerate(body(r).get("records") or []):
                try:
                    ts = datetime.strptime(x["last_update"], "%d-%m-%Y %H:%M:%S")
                except (KeyError, TypeError, ValueError):
                    continue
                found.append((*place, k, "cpcb", x.get("station"), ts, number(x.get("latitude")), number(x.get("longitude")),
                              name(x.get("pollutant_id")), number(x.get("avg_value"))))
        elif r["feed"] == "openaq_latest":
            for k, x in enumerate(body(r).get("results") or []):
                utc = datetime.fromisoformat(x["datetime"]["utc"]).replace(tzinfo=None)
                if r["fetched_at"] - utc <= timedelta(hours=24) and x["datetime"].get("local"):
                    at = x.get("coordinates") or {}
                    p = sensors.get((r["city"], r["fetched_at"], r["location_id"], x["sensorsId"]), "unknown")
                    found.append((*place, k, "openaq", str(r["location_id"]), datetime.fromisoformat(x["datetime"]["local"]).replace(tzinfo=None),
                                  at.get("latitude"), at.get("longitude"), name(p), number(x.get("value"))))
    out = {}
    for *_, source, station, ts, lat, lon, p, value in sorted(found, key=lambda f: f[:3]):
        if p in LIVE_POLLUTANTS and station is not None:
            row = out.setdefault((source, station, ts), {})
            row |= {"latitude": lat, "longitude": lon, p: value}
    return {(*k, r["latitude"], r["longitude"], *[r.get(p) for p in LIVE_POLLUTANTS]) for k, r in out.items()}


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def plain_check(rows):
    known = lambda r: r[3] is not None and r[4] is not None and abs(r[3]) <= 90 and abs(r[4]) <= 180
    out = {}
    for r in (r for r in rows if r[0] == "cpcb"):
        for k, p in enumerate(LIVE_POLLUTANTS, 5):
            if p in CHECKED_POLLUTANTS:
                latest = {}
                for o in sorted((o for o in rows if o[0] == "openaq" and o[k] is not None and o[2].replace(minute=0, second=0, microsecond=0)
                                 == r[2].replace(minute=0, second=0, microsecond=0)), key=lambda o: o[2]):
                    latest[o[1]] = o
                near = [(km(r[3], r[4], o[3], o[4]), o[1], o[k]) for o in latest.values() if known(r) and known(o)]
                d, station, value = min((n for n in near if n[0] <= 25), default=(None, None, None))
                out[r[1], r[2], p] = (r[k], station, d and round(d, 6), value, r[k] if r[k] is not None else value)
    return out


def checked_rows(checked):
    return {(r.station_id, r.ts, r.pollutant): (r.value, r.backup_station_id, r.backup_distance_km and round(r.backup_distance_km, 6), r.backup_value,
                                                r.best_value) for r in checked.collect()}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_jobs_match_plain_python(spark, data_dir, size):
    base = os.path.join(data_dir, size)
    rows = [r.asDict() | {"fetched_at": datetime.fromtimestamp(r.us / 1e6, timezone.utc).replace(tzinfo=None)} for r in
            read_payloads(spark, base).withColumn("us", F.unix_micros("fetched_at")).collect()]
    out = tempfile.mkdtemp(prefix="airshed-live-") + "/run"
    checked = run_cross_check_feeds(spark, base, out)
    readings = {tuple(r) for r in spark.read.parquet(out + "/readings").collect()}
    assert readings and readings == plain_readings(rows)
    assert checked_rows(checked) == plain_check(readings)
    report = {r.pollutant: r for r in spark.read.parquet(out + "/report").collect()}
    assert sum(r.compared for r in report.values()) == checked.where("difference IS NOT NULL").count()
    stale = spark.read.parquet(out + "/stale_sensors")
    assert stale.where("last_utc < last_fetched - INTERVAL 1 DAY").count() == stale.count() > (0 if size == "sf0.01" else -1)


def test_a_response_landed_twice_changes_nothing(spark, small_dir):
    """The copies get new ids; one of two responses of the same moment is copied."""
    payloads = read_payloads(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="airshed-live-")
    body = '{"records": [{"station": "S", "last_update": "01-02-2023 03:00:00", "pollutant_id": "PM2.5", "avg_value": "%d"}]}'
    made = spark.createDataFrame([(10 ** 9 + k, "cpcb", "X", datetime(2023, 2, 1), None, 200, body % v) for k, v in enumerate([5, 7])], FEED_PAYLOADS)
    once = payloads.unionByName(made)
    twice = once.unionByName(once.where("payload_id % 2 = 0").withColumn("payload_id", F.col("payload_id") + 2 * 10 ** 9))
    results = []
    for k, df in enumerate((once, twice)):
        df.write.parquet(f"{folder}/{k}/feed_payloads.parquet")
        results.append(sorted(map(str, run_live_readings(spark, f"{folder}/{k}").collect())))
    assert results[0] == results[1] and any("'S'" in r and "pm25=7.0" in r for r in results[0])


def test_cross_check_ties_hours_and_bad_coordinates(spark):
    """Made-up stations: equal places, the rim of the radius, the date line, and missing coordinates."""
    at = lambda minute: datetime(2023, 5, 1, 7, minute)
    row = lambda source, station, minute, lat, lon, pm25=None, no2=None: (source, station, at(minute), lat, lon, pm25, None, no2, *[None] * 5)
    rows = [row("cpcb", "a", 5, 10.0, 20.0, 3.0), row("cpcb", "b", 59, 10.0, 20.0), row("cpcb", "c", 0, None, 20.0, 1.0), row("cpcb", "d", 0, 0.0, 180.0, 2.0),
            row("cpcb", "e", 0, 95.0, 20.0, 1.0), row("openaq", "9", 10, 10.0, 20.1, 4.0, 5.0), row("openaq", "10", 10, 10.0, 20.1, 6.0),
            row("openaq", "10", 40, 10.0, 20.1, 8.0), row("openaq", "10", 50, 10.0, 20.1, None, 1.0), row("openaq", "11", 1, 10.0, 20.0, None, 7.0),
            row("openaq", "12", 1, 0.0, -179.9, 9.0), row("openaq", "13", 1, 10.3, 20.0, 9.0), row("openaq", "14", 1, 95.0, 20.0, 9.0)]
    assert checked_rows(cross_check(spark.createDataFrame(rows, READINGS))) == plain_check(rows)
    counts = Counter(r.backup_station_id for r in cross_check(spark.createDataFrame(rows, READINGS)).collect())
    assert counts["10"] == 2 and counts["12"] == 1


def test_no_responses_give_no_readings(spark):
    folder = tempfile.mkdtemp(prefix="airshed-live-")
    spark.createDataFrame([], FEED_PAYLOADS).write.parquet(folder + "/feed_payloads.parquet")
    assert run_cross_check_feeds(spark, folder).count() == 0
