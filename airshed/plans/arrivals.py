"""Jobs that keep results current while readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.plans import sqlparts
from airshed.session import run_dir
from airshed.sources.tables import read_stations, table_path
from airshed.streaming import clean, silence
from airshed.streaming.ingest import watched


def run_incremental_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream all readings into the clean table and return the daily city averages."""
    out = out_dir or run_dir(spark, "incremental_clean")
    clean.clean_stream(spark, watched(table_path(base_dir, "aq_readings")), out, read_stations(spark, base_dir))
    return clean.city_days_table(spark, out).read()


def run_silent_station_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream all readings and return the alerts of stations silent for over six hours."""
    out = out_dir or run_dir(spark, "silent_station_alerts")
    silence.watch_silence(spark, watched(table_path(base_dir, "aq_readings")), out)
    return silence.current_alerts(spark, out)


# Reference SQL of the jobs above, stated directly over the landed tables.

INCREMENTAL_CLEAN_SQL = (
    f"WITH {sqlparts.CLEAN_CTE}, homes AS (SELECT station_id, lower(trim(any_value(city))) AS city FROM stations GROUP BY station_id "
    "HAVING count(*) = 1 AND bool_and(coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false))) "
    "SELECT city, ts::DATE AS date, count(*)::BIGINT AS readings, count(DISTINCT station_id)::BIGINT AS stations, "
    + ", ".join(f"avg({m}) AS {m}" for m in clean.CITY_MEASURES) +
    " FROM clean JOIN homes USING (station_id) WHERE city <> '' GROUP BY ALL")

SILENT_STATION_ALERTS_SQL = (
    "WITH heard AS (SELECT DISTINCT station_id, ts FROM aq_readings WHERE station_id IS NOT NULL AND ts IS NOT NULL AND coalesce("
    + ", ".join(silence.MEASURES) + ") IS NOT NULL), steps AS (SELECT station_id, ts, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS next_ts FROM heard) "
    "SELECT station_id, ts AS last_ts, ts + INTERVAL 6 HOURS AS alert_ts, next_ts AS back_ts FROM steps "
    "WHERE coalesce(next_ts, (SELECT max(ts) FROM heard)) > ts + INTERVAL 6 HOURS")
