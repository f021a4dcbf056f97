"""Feed jobs: CPCB records, the weather archive, the city-day export and streaming ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import integrate
from airshed.operators.spatial import filter_city
from airshed.session import run_dir
from airshed.sources import feeds
from airshed.sources.tables import read_city_day, read_payloads, table_path
from airshed.streaming import ingest

CPCB_WIDE_FIXED = ["payload_id", "fetched_at", "last_update", "station", "city", "state", "latitude", "longitude"]
CPCB_LONG_COLUMNS = ["payload_id", "fetched_at", "city", "pos", "station", "record_city", "state", "last_update",
                     "latitude", "longitude", "pollutant_id", "min_value", "max_value", "avg_value"]
WEATHER_CURRENT_FIXED = ["payload_id", "city", "fetched_at"]


def run_cpcb_records(spark, base_dir, state=None, city=None, limit=1000):
    return feeds.cpcb_records(read_payloads(spark, base_dir), state, city, limit)


def weather_archive_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the archive weather table, the rejected responses and the audit."""
    table, rejected = feeds.weather_archive(read_payloads(spark, base_dir))
    paths = {n: f"{out_dir}/{n}" for n in ["weather", "rejected", "audit"]}
    table.write.mode("overwrite").parquet(paths["weather"])
    rejected.write.mode("overwrite").parquet(paths["rejected"])
    integrate.weather_audit(spark.read.parquet(paths["weather"])).write.mode("overwrite").parquet(paths["audit"])
    return paths


def run_weather_archive_load(spark, base_dir, out_dir=None):
    paths = weather_archive_job(spark, base_dir, out_dir or run_dir(spark, "weather_archive_load"))
    return spark.read.parquet(paths["weather"])


def default_city_day_city(city_day: DataFrame) -> str | None:
    """The most frequent lower-cased city name, ties to the smaller name."""
    row = (city_day.groupBy(F.lower("city").alias("c")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("c").asc()).first())
    return row["c"] if row else None


def run_export_city_day(spark, base_dir, city=None, out_dir=None):
    out = out_dir or run_dir(spark, "export_city_day")
    cd = read_city_day(spark, base_dir)
    chosen = city if city is not None else default_city_day_city(cd)
    filter_city(cd, chosen).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*cd.columns)


def _stream(spark, base_dir, kind, out):
    """Ingest the landed table, one file or a folder of part files, and read its history."""
    history, ckpt = f"{out}/{kind}", f"{out}/_checkpoints/{kind}"
    ingest.ingest(spark, ingest.watched(table_path(base_dir, "feed_payloads")), history, ckpt, kind)
    return ingest.read_history(spark, history, kind)


def run_ingest_cpcb_wide(spark, base_dir, out_dir=None):
    out = out_dir or run_dir(spark, "ingest_cpcb_wide")
    hist = _stream(spark, base_dir, "cpcb_wide", out)
    pollutants = sorted(c for c in hist.columns if c not in CPCB_WIDE_FIXED and c != ingest.BATCH_COLUMN)
    return hist.select(*CPCB_WIDE_FIXED, *pollutants)


def run_ingest_cpcb_long(spark, base_dir, out_dir=None):
    out = out_dir or run_dir(spark, "ingest_cpcb_long")
    hist = _stream(spark, base_dir, "cpcb_long", out)
    return hist.select(*CPCB_LONG_COLUMNS)


def run_ingest_openaq(spark, base_dir, out_dir=None):
    """Latest readings and location lists stream into separate histories; names
    are resolved when the history is read, so arrival order does not matter."""
    out = out_dir or run_dir(spark, "ingest_openaq")
    latest = _stream(spark, base_dir, "openaq_latest", out)
    locations = _stream(spark, base_dir, "openaq_locations", out)
    named = feeds.name_openaq(latest.drop(ingest.BATCH_COLUMN), locations.drop(ingest.BATCH_COLUMN))
    return named.drop("datetime_local")


def run_ingest_weather_current(spark, base_dir, out_dir=None):
    out = out_dir or run_dir(spark, "ingest_weather_current")
    hist = _stream(spark, base_dir, "weather_current", out)
    fields = [c for c in hist.columns if c not in WEATHER_CURRENT_FIXED and c != ingest.BATCH_COLUMN]
    known = [f for f in feeds.CURRENT_FIELD_ORDER if f in fields]
    return hist.select(*WEATHER_CURRENT_FIXED, *known, *sorted(set(fields) - set(known)))


# Reference SQL of the jobs above, stated directly over the landed tables.

EXPORT_CITY_DAY_SQL = (
    "WITH c AS (SELECT lower(city) AS c, count(*) AS n FROM city_day GROUP BY 1 ORDER BY n DESC, c LIMIT 1) "
    "SELECT * FROM city_day WHERE lower(city) = (SELECT c FROM c)")

_CPCB_FLAT = (
    "good AS (SELECT payload_id, fetched_at, city, json_extract(body, '$.records') AS r FROM feed_payloads "
    "WHERE feed = 'cpcb' AND http_status = 200 AND json_valid(body) "
    "AND json_type(json_extract(body, '$.records')) = 'ARRAY'), "
    "flat AS (SELECT payload_id, fetched_at, city, i::INT AS pos, json_extract(r, '$[' || i || ']') AS e "
    "FROM good, range(0::BIGINT, json_array_length(r)::BIGINT) t(i))")


def _field(name: str, alias: str | None = None) -> str:
    return f"json_extract_string(e, '$.{name}') AS {alias or name}"


CPCB_RECORDS_SQL = (
    f"WITH {_CPCB_FLAT} SELECT payload_id, fetched_at, pos, "
    + ", ".join(_field(f) for f in ["station", "state", "city", "last_update", "latitude", "longitude",
                                     "pollutant_id", "avg_value"])
    + " FROM flat WHERE pos < 1000")

INGEST_CPCB_LONG_SQL = (
    f"WITH {_CPCB_FLAT} SELECT payload_id, fetched_at, city, pos, {_field('station')}, "
    f"{_field('city', 'record_city')}, "
    + ", ".join(_field(f) for f in ["state", "last_update", "latitude", "longitude", "pollutant_id",
                                     "min_value", "max_value", "avg_value"])
    + " FROM flat")

_ARCHIVE_ARRAYS = ["time"] + [f for f, _ in feeds.ARCHIVE_FIELDS]
WEATHER_ARCHIVE_LOAD_SQL = (
    "WITH a AS (SELECT payload_id, city, json_extract(body, '$.hourly') AS h FROM feed_payloads "
    "WHERE feed = 'weather_archive' AND http_status = 200 AND json_valid(body) "
    "AND json_type(json_extract(body, '$.hourly')) = 'OBJECT'), "
    "ok AS (SELECT * FROM a WHERE "
    + " AND ".join(f"json_type(json_extract(h, '$.{f}')) = 'ARRAY'" for f in _ARCHIVE_ARRAYS) + " AND "
    + " AND ".join(f"json_array_length(json_extract(h, '$.{f}')) = json_array_length(json_extract(h, '$.time'))"
                   for f in _ARCHIVE_ARRAYS[1:])
    + ") SELECT payload_id, city, strptime(json_extract_string(h, '$.time[' || i || ']'), '%Y-%m-%dT%H:%M') AS ts, "
    + ", ".join(f"json_extract_string(h, '$.{f}[' || i || ']')::DOUBLE AS {name}" for f, name in feeds.ARCHIVE_FIELDS)
    + " FROM ok, range(0::BIGINT, json_array_length(json_extract(h, '$.time'))::BIGINT) t(i)")

# Pollutant columns of the wide history for the responses at hand (slugs of pollutant_id).
WIDE_POLLUTANTS = ["benzene", "co", "nh3", "no2", "ozone", "pm10", "pm25", "so2"]
_SLUG = "regexp_replace(lower(json_extract_string(e, '$.pollutant_id')), '[^a-z0-9]', '', 'g')"

INGEST_CPCB_WIDE_SQL = (
    f"WITH {_CPCB_FLAT} SELECT payload_id, any_value(fetched_at) AS fetched_at, "
    "arg_min(json_extract_string(e, '$.last_update'), pos) AS last_update, "
    "json_extract_string(e, '$.station') AS station, "
    + ", ".join(f"arg_min(json_extract_string(e, '$.{f}'), pos) AS {f}" for f in ["city", "state", "latitude",
                                                                                   "longitude"])
    + ", " + ", ".join(f"arg_max(json_extract_string(e, '$.avg_value'), pos) FILTER (WHERE {_SLUG} = '{p}') AS {p}"
                       for p in WIDE_POLLUTANTS)
    + " FROM flat GROUP BY payload_id, json_extract_string(e, '$.station')")

INGEST_WEATHER_CURRENT_SQL = (
    "WITH c AS (SELECT payload_id, city, fetched_at, json_extract(body, '$.current') AS cur FROM feed_payloads "
    "WHERE feed = 'weather_current' AND http_status = 200 AND json_valid(body) "
    "AND json_type(json_extract(body, '$.current')) = 'OBJECT') "
    "SELECT payload_id, city, fetched_at, json_extract_string(cur, '$.time') AS time, "
    + ", ".join(f"TRY_CAST(json_extract_string(cur, '$.{f}') AS DOUBLE) AS {f}"
                for f in feeds.CURRENT_FIELD_ORDER[1:] + ["is_day"])
    + " FROM c")

_LOCATIONS = (
    "locs AS (SELECT p.payload_id, p.city, p.fetched_at, json_extract(l.value, '$.id')::BIGINT AS location_id, "
    "json_extract_string(l.value, '$.name') AS name, json_extract(l.value, '$.coordinates.latitude')::DOUBLE "
    "AS latitude, json_extract(l.value, '$.coordinates.longitude')::DOUBLE AS longitude, "
    "json_extract(l.value, '$.sensors') AS sensors FROM feed_payloads p, "
    "json_each(json_extract(p.body, '$.results')) l WHERE p.feed = 'openaq_locations' AND p.http_status = 200 "
    "AND json_valid(p.body))")

INGEST_OPENAQ_SQL = (
    f"WITH {_LOCATIONS}, "
    "names AS (SELECT city, fetched_at, location_id, arg_max(name, payload_id) AS location_name FROM locs "
    "GROUP BY ALL), "
    "sens AS (SELECT city, fetched_at, location_id, json_extract(s.value, '$.id')::BIGINT AS sensor_id, "
    "arg_max(json_extract_string(s.value, '$.parameter.name'), s.key::INT) AS parameter FROM locs, "
    "json_each(sensors) s GROUP BY ALL), "
    "latest AS (SELECT p.payload_id, e.key::INT AS pos, p.city, p.fetched_at, p.location_id, "
    "json_extract(e.value, '$.sensorsId')::BIGINT AS sensor_id, "
    "json_extract(e.value, '$.coordinates.latitude')::DOUBLE AS latitude, "
    "json_extract(e.value, '$.coordinates.longitude')::DOUBLE AS longitude, "
    "json_extract(e.value, '$.value')::DOUBLE AS value, "
    "TRY_CAST(json_extract_string(e.value, '$.datetime.utc') AS TIMESTAMPTZ) AS datetime_utc "
    "FROM feed_payloads p, json_each(json_extract(p.body, '$.results')) e "
    "WHERE p.feed = 'openaq_latest' AND p.http_status = 200 AND json_valid(p.body)) "
    "SELECT l.payload_id, l.pos, l.fetched_at, l.location_id, n.location_name, l.latitude, l.longitude, "
    "CASE WHEN s.sensor_id IS NULL THEN 'unknown_sensor_' || l.sensor_id ELSE s.parameter END AS parameter, "
    "l.value, l.datetime_utc FROM latest l "
    "LEFT JOIN names n ON l.city = n.city AND l.fetched_at = n.fetched_at AND l.location_id = n.location_id "
    "LEFT JOIN sens s ON l.city = s.city AND l.fetched_at = s.fetched_at AND l.location_id = s.location_id "
    "AND l.sensor_id = s.sensor_id")
