"""Clean readings from the live feeds, and a check of one feed against the other.

Both feeds report single measurements: a station, a time, a pollutant and a value.  They are
brought into one long form, and the last measurement of each pollutant makes the reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import column_slug
from airshed.functions.timecols import hour_start
from airshed.operators.spatial import LAT, LON, points_within

LIVE_POLLUTANTS = ["pm25", "pm10", "no2", "nh3", "co", "so2", "o3", "benzene"]
CHECKED_POLLUTANTS = ["pm25", "pm10", "no2", "so2", "co", "o3"]
#: An OpenAQ sensor whose last time is older than this at fetching is no longer running.
STALE_HOURS = 24
_PLACE = ["fetched_at", "payload_id", "pos"]
_KEY = ["source", "station_id", "ts"]


def _pollutant(name: Column) -> Column:
    slug = column_slug(name)
    return F.when(slug == "ozone", "o3").otherwise(slug)


def _number(value: Column) -> Column:
    """A finite value of at least 0, else null."""
    number = value.try_cast("double")
    return F.when((number >= 0) & (number < float("inf")), number)


def cpcb_measurements(long: DataFrame) -> DataFrame:
    """CPCB records as measurements; their times are day-first text on the local clock."""
    iso = F.regexp_replace("last_update", r"^\s*(\d{2})-(\d{2})-(\d{4}) (\d{2}:\d{2}:\d{2})\s*$", "$3-$2-$1 $4")
    ts = F.when(F.col("last_update").rlike(r"^\s*\d{2}-\d{2}-\d{4} "), iso.try_cast("timestamp_ntz"))
    return long.select(F.lit("cpcb").alias("source"), F.col("station").alias("station_id"), ts.alias("ts"), *_PLACE,
                       F.col(LAT).try_cast("double").alias(LAT), F.col(LON).try_cast("double").alias(LON),
                       _pollutant(F.col("pollutant_id")).alias("pollutant"), _number(F.col("avg_value")).alias("value"))


def openaq_measurements(named: DataFrame, stale_hours: float = STALE_HOURS) -> DataFrame:
    """OpenAQ elements with named sensors as measurements; ``stale`` marks sensors that stopped."""
    age = F.unix_micros("fetched_at") - F.unix_micros("datetime_utc")
    return named.select(F.lit("openaq").alias("source"), F.col("location_id").cast("string").alias("station_id"),
                        F.col("datetime_local").alias("ts"), *_PLACE, LAT, LON, _pollutant(F.col("parameter")).alias("pollutant"),
                        _number(F.col("value")).alias("value"), "datetime_utc",
                        F.coalesce(age > stale_hours * 3_600_000_000, F.lit(False)).alias("stale"))


def stale_sensors(openaq: DataFrame) -> DataFrame:
    """(station_id, pollutant, last_utc, last_fetched): stale sensors with their last time."""
    return openaq.where("stale").groupBy("station_id", "pollutant").agg(
        F.max("datetime_utc").alias("last_utc"), F.max("fetched_at").alias("last_fetched"))


def live_readings(measurements: DataFrame) -> DataFrame:
    """One row per (source, station_id, ts) with a column per pollutant.

    Each value is that of the pollutant's last measurement, by fetch time, response and place in
    the response, also where that is missing; coordinates are those of the row's last one.
    Measurements of other pollutants, or without station or time, are left out.
    """
    known = measurements.where(F.col("pollutant").isin(LIVE_POLLUTANTS) & F.col("station_id").isNotNull() & F.col("ts").isNotNull())
    last = F.max(F.struct(*_PLACE, LAT, LON))
    values = [F.max(F.when(F.col("pollutant") == p, F.struct(*_PLACE, "value")))["value"].alias(p) for p in LIVE_POLLUTANTS]
    return known.groupBy(*_KEY).agg(last.alias("_last"), *values).select(
        *_KEY, F.col(f"_last.{LAT}").alias(LAT), F.col(f"_last.{LON}").alias(LON), *LIVE_POLLUTANTS)


def _unpivot(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hour", hour_start(F.col("ts"))) \
        .unpivot(["station_id", "ts", "hour", LAT, LON], CHECKED_POLLUTANTS, "pollutant", "value")


def cross_check(readings: DataFrame, max_km: float = 25.0) -> DataFrame:
    """CPCB values beside those of the nearest OpenAQ station that has one in the same clock hour.

    Of an OpenAQ station's rows in an hour the latest with a value counts.  Ties in distance go
    to the smaller ``station_id``.  Distances are computed once per pair of coordinates, found
    on the cube grid, not per reading.
    """
    own = _unpivot(readings.where("source = 'cpcb'"))
    others = _unpivot(readings.where("source = 'openaq'")).where("value IS NOT NULL").groupBy("station_id", "hour", "pollutant") \
        .agg(F.max(F.struct("ts", LAT, LON, "value")).alias("r")) \
        .select("hour", "pollutant", F.col("station_id").alias("backup_station_id"), F.col(f"r.{LAT}").alias("b_latitude"),
                F.col(f"r.{LON}").alias("b_longitude"), F.col("r.value").alias("backup_value"))
    near = points_within(readings.where("source = 'cpcb'"), readings.where("source = 'openaq'"), max_km) \
        .withColumnsRenamed({"a_latitude": LAT, "a_longitude": LON})
    asked = own.select("hour", "pollutant", LAT, LON).distinct()  # stations report an hour several times
    backup = asked.join(near, [LAT, LON]).join(others, ["hour", "pollutant", "b_latitude", "b_longitude"]) \
        .groupBy("hour", "pollutant", LAT, LON).agg(F.min(F.struct("distance_km", "backup_station_id", "backup_value")).alias("b"))
    return own.join(backup, ["hour", "pollutant", LAT, LON], "left").select(
        "station_id", "ts", "pollutant", "value", "b.backup_station_id", F.col("b.distance_km").alias("backup_distance_km"), "b.backup_value",
        (F.col("value") - F.col("b.backup_value")).alias("difference"), F.coalesce("value", "b.backup_value").alias("best_value"))


def cross_check_report(checked: DataFrame) -> DataFrame:
    """Per pollutant: compared values, their mean difference, and values that only the backup has."""
    return checked.groupBy("pollutant").agg(
        F.count("difference").alias("compared"), F.avg("difference").alias("mean_difference"),
        F.count_if(F.col("value").isNull() & F.col("backup_value").isNotNull()).alias("only_backup"))
