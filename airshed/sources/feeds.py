"""Flattening landed JSON feed responses into tables.

Each landed row is one HTTP response ``(payload_id, feed, city, fetched_at,
location_id, http_status, body)``.  Bodies are parsed with ``from_json``
against the fields the feed documents; malformed or error bodies parse to
null and yield no rows.  Lists inside one body are flattened with array
functions on that row, so no shuffle is needed to number or cap records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import column_slug

CPCB_FIELDS = ["station", "city", "state", "last_update", "latitude", "longitude",
               "pollutant_id", "min_value", "max_value", "avg_value"]
CPCB_SCHEMA = "struct<records: array<struct<" + ", ".join(f"{f}: string" for f in CPCB_FIELDS) + ">>>"

OPENAQ_LOCATIONS_SCHEMA = ("struct<results: array<struct<id: bigint, name: string, "
                           "sensors: array<struct<id: bigint, parameter: struct<name: string>>>, "
                           "coordinates: struct<latitude: double, longitude: double>>>>")
OPENAQ_LATEST_SCHEMA = ("struct<results: array<struct<sensorsId: bigint, locationsId: bigint, value: double, "
                        "coordinates: struct<latitude: double, longitude: double>, "
                        "datetime: struct<utc: string, local: string>>>>")

# Archive arrays: feed field name and the weather column it becomes.
ARCHIVE_FIELDS = [("temperature_2m", "temperature"), ("relative_humidity_2m", "humidity"),
                  ("precipitation", "rainfall"), ("surface_pressure", "pressure"),
                  ("wind_speed_10m", "wind_speed"), ("wind_direction_10m", "wind_direction"),
                  ("cloud_cover", "cloud_cover")]
ARCHIVE_SCHEMA = ("struct<hourly: struct<time: array<string>, "
                  + ", ".join(f"{f}: array<double>" for f, _ in ARCHIVE_FIELDS) + ">>")

# Field order of the current-weather object as the feed documents it; other
# fields follow in name order.
CURRENT_FIELD_ORDER = ["time", "interval", "temperature_2m", "relative_humidity_2m", "precipitation",
                       "wind_speed_10m", "wind_direction_10m", "surface_pressure", "cloud_cover"]


def good_responses(payloads: DataFrame, feed: str) -> DataFrame:
    return payloads.where((F.col("feed") == feed) & (F.col("http_status") == 200))


def landed_once(payloads: DataFrame) -> DataFrame:
    """Each response once: of equal ones that landed under several ids, the smallest id."""
    same = [F.col(c) for c in payloads.columns if c not in ("payload_id", "body")] + [F.sha2("body", 256)]
    first = payloads.groupBy(*[c.alias(f"_{k}") for k, c in enumerate(same)]).agg(F.min("payload_id").alias("payload_id"))
    return payloads.join(first.select("payload_id"), "payload_id", "left_semi")


def _indexed(arr: Column) -> Column:
    """Pair each element with its zero-based place in the list."""
    return F.transform(arr, lambda x, i: F.struct(i.alias("pos"), x.alias("rec")))


def cpcb_long(payloads: DataFrame) -> DataFrame:
    """Every record of every good CPCB response, with its place in the list."""
    parsed = good_responses(payloads, "cpcb").select(
        "payload_id", "fetched_at", "city", F.from_json("body", CPCB_SCHEMA)["records"].alias("_recs"))
    flat = parsed.select("payload_id", "fetched_at", "city", F.inline(_indexed(F.col("_recs"))))
    return flat.select("payload_id", "fetched_at", "city", F.col("pos").cast("int").alias("pos"),
                       F.col("rec.station").alias("station"), F.col("rec.city").alias("record_city"),
                       *[F.col(f"rec.{f}").alias(f) for f in CPCB_FIELDS if f not in ("station", "city")])


def cpcb_records(payloads: DataFrame, state: str | None = None, city: str | None = None,
                 limit: int = 1000) -> DataFrame:
    """Records matching state and city exactly, the first ``limit`` per response."""
    recs = _indexed(F.from_json("body", CPCB_SCHEMA)["records"])

    def keep(x):
        cond = F.lit(True)
        if state is not None:
            cond = cond & (x["rec"]["state"] == F.lit(state))
        if city is not None:
            cond = cond & (x["rec"]["city"] == F.lit(city))
        return F.coalesce(cond, F.lit(False))

    capped = F.slice(F.filter(recs, keep), 1, int(limit))
    flat = good_responses(payloads, "cpcb").select("payload_id", "fetched_at", F.inline(capped))
    return flat.select("payload_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                       *[F.col(f"rec.{f}").alias(f) for f in
                         ["station", "state", "city", "last_update", "latitude", "longitude",
                          "pollutant_id", "avg_value"]])


def cpcb_pollutants(long: DataFrame) -> list[str]:
    """Column names of the pollutants present (a small distinct set)."""
    return sorted(r["p"] for r in long.select(column_slug(F.col("pollutant_id")).alias("p"))
                  .where(F.col("p").isNotNull() & (F.col("p") != "")).distinct().collect())


def cpcb_wide(long: DataFrame, pollutants: list[str] | None = None) -> DataFrame:
    """One row per response and station; one text column per pollutant.

    Station attributes come from the station's first record in list order;
    each pollutant column holds the avg_value of the station's last record
    for that pollutant.
    """
    names = cpcb_pollutants(long) if pollutants is None else list(pollutants)
    slug = column_slug(F.col("pollutant_id"))
    first = F.min(F.struct("pos", "last_update", "record_city", "state", "latitude", "longitude"))
    aggs = [F.first("fetched_at").alias("fetched_at"), first.alias("_first")]
    for p in names:
        aggs.append(F.max(F.when(slug == p, F.struct("pos", "avg_value")))["avg_value"].alias(p))
    wide = long.groupBy("payload_id", "station").agg(*aggs)
    return wide.select("payload_id", "fetched_at", F.col("_first.last_update").alias("last_update"), "station",
                       F.col("_first.record_city").alias("city"), F.col("_first.state").alias("state"),
                       F.col("_first.latitude").alias("latitude"), F.col("_first.longitude").alias("longitude"),
                       *names)


def openaq_locations(payloads: DataFrame) -> DataFrame:
    """Locations of good location responses, with the response's city and time."""
    parsed = good_responses(payloads, "openaq_locations").select(
        "payload_id", "city", "fetched_at", F.from_json("body", OPENAQ_LOCATIONS_SCHEMA)["results"].alias("_r"))
    return parsed.select("payload_id", "city", "fetched_at", F.explode("_r").alias("loc")).select(
        "payload_id", "city", "fetched_at", F.col("loc.id").alias("location_id"), F.col("loc.name").alias("name"),
        F.col("loc.coordinates.latitude").alias("latitude"), F.col("loc.coordinates.longitude").alias("longitude"),
        F.col("loc.sensors").alias("sensors"))


def latest_locations(payloads: DataFrame) -> DataFrame:
    """Each location id once: from the latest response, then the largest payload id."""
    locs = openaq_locations(payloads)
    best = locs.groupBy("location_id").agg(
        F.max(F.struct("fetched_at", "payload_id", "name", "latitude", "longitude")).alias("_b"))
    return best.select("location_id", F.col("_b.name").alias("name"), F.col("_b.latitude").alias("latitude"),
                       F.col("_b.longitude").alias("longitude"))


def openaq_sensors(locations: DataFrame) -> DataFrame:
    """Sensor to parameter lookup per (city, time, location); the last listing wins."""
    flat = locations.select("city", "fetched_at", "location_id", F.posexplode("sensors").alias("spos", "s"))
    return flat.groupBy("city", "fetched_at", "location_id", F.col("s.id").alias("sensor_id")).agg(
        F.max(F.struct("spos", F.col("s.parameter.name").alias("name")))["name"].alias("parameter"))


def openaq_latest(payloads: DataFrame) -> DataFrame:
    """Elements of good latest responses, before naming their sensors."""
    parsed = good_responses(payloads, "openaq_latest").select(
        "payload_id", "city", "fetched_at", "location_id",
        F.from_json("body", OPENAQ_LATEST_SCHEMA)["results"].alias("_r"))
    flat = parsed.select("payload_id", "city", "fetched_at", "location_id", F.posexplode("_r").alias("pos", "e"))
    return flat.select("payload_id", F.col("pos").cast("int").alias("pos"), "city", "fetched_at", "location_id",
                       F.col("e.sensorsId").alias("sensor_id"),
                       F.col("e.coordinates.latitude").alias("latitude"),
                       F.col("e.coordinates.longitude").alias("longitude"),
                       F.col("e.value").alias("value"),
                       F.col("e.datetime.utc").try_cast("timestamp").alias("datetime_utc"),
                       F.regexp_replace("e.datetime.local", r"(Z|[+-]\d\d:?\d\d)$", "").try_cast("timestamp_ntz").alias("datetime_local"))


def name_openaq(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach location names and sensor parameters from the matching location response.

    Histories written before ``datetime_local`` existed give no such column.
    """
    names = locations.groupBy("city", "fetched_at", "location_id").agg(
        F.max(F.struct("payload_id", "name"))["name"].alias("location_name"))
    sensors = openaq_sensors(locations).withColumn("_listed", F.lit(True))
    j = latest.join(names, ["city", "fetched_at", "location_id"], "left") \
        .join(sensors, ["city", "fetched_at", "location_id", "sensor_id"], "left")
    parameter = F.when(F.col("_listed"), F.col("parameter")).otherwise(
        F.concat(F.lit("unknown_sensor_"), F.col("sensor_id").cast("string")))
    return j.select("payload_id", "pos", "fetched_at", "location_id", "location_name", "latitude", "longitude",
                    parameter.alias("parameter"), "value", "datetime_utc", *[c for c in ["datetime_local"] if c in latest.columns])


def weather_current_fields(payloads: DataFrame) -> DataFrame:
    """Good current-weather responses as a map of field name to text."""
    parsed = good_responses(payloads, "weather_current").select(
        "payload_id", "city", "fetched_at",
        F.from_json("body", "struct<current: map<string, string>>")["current"].alias("current"))
    return parsed.where(F.col("current").isNotNull())


def current_field_names(fields: DataFrame) -> list[str]:
    present = {r["k"] for r in fields.select(F.explode(F.map_keys("current")).alias("k")).distinct().collect()}
    known = [f for f in CURRENT_FIELD_ORDER if f in present]
    return known + sorted(present - set(known))


def weather_current(fields: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per response; ``time`` stays text, every other field is a number."""
    cols = current_field_names(fields) if names is None else names
    out = [F.col("current")[n].alias(n) if n == "time" else F.col("current")[n].try_cast("double").alias(n)
           for n in cols]
    return fields.select("payload_id", "city", "fetched_at", *out)


def weather_archive(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hourly rows of accepted archive responses, and the rejected responses with a reason."""
    arch = payloads.where(F.col("feed") == "weather_archive").select(
        "payload_id", "city", "fetched_at", "http_status",
        F.from_json("body", ARCHIVE_SCHEMA)["hourly"].alias("h"))
    arrays = ["time"] + [f for f, _ in ARCHIVE_FIELDS]
    sizes = [F.size(F.col("h")[a]) for a in arrays]
    missing_array = F.lit(False)
    for a in arrays:
        missing_array = missing_array | F.col("h")[a].isNull()
    ragged = F.lit(False)
    for s in sizes[1:]:
        ragged = ragged | (s != sizes[0])
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(F.col("h").isNull(), "no_hourly")
              .when(missing_array, "missing_array")
              .when(ragged, "unequal_lengths"))
    tagged = arch.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select("payload_id", "city", "fetched_at", "reason")
    ok = tagged.where(F.col("reason").isNull())
    zipped = F.arrays_zip(*[F.col("h")[a].alias(a) for a in arrays])
    rows = ok.select("payload_id", "city", F.inline(zipped))
    table = rows.select("payload_id", "city", F.col("time").try_cast("timestamp_ntz").alias("ts"),
                        *[F.col(f).alias(name) for f, name in ARCHIVE_FIELDS])
    return table, rejected
