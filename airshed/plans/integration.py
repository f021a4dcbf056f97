"""Weather integration job, its report, and the analyses of the integrated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import integrate, profiles
from airshed.plans import sqlparts
from airshed.schema import WEATHER_MEASURES
from airshed.plans.inputs import Series, load_series
from airshed.session import run_dir
from airshed.sources.tables import read_weather

CORR_COLUMNS = ["pm25", "pm10", "no2", "temperature", "humidity", "wind_speed", "pressure"]
TARGET_COLUMNS = ["pm25", "pm10", "no2", "no", "nox", "nh3", "co", "so2", "o3", "temperature", "humidity",
                  "rainfall", "pressure", "wind_speed", "cloud_cover"]
TREND_COLUMNS = ["temperature", "humidity", "wind_speed"]


def with_weather(s: Series, weather: DataFrame) -> DataFrame:
    """Clean readings joined to the weather of their date range."""
    return integrate.join_weather(s.clean, integrate.restrict_weather(weather, s.keys), bound=weather)


def master_table(s: Series, weather: DataFrame) -> DataFrame:
    """Clean readings with weather and look-ahead targets."""
    return integrate.weather_and_targets(s.clean, integrate.restrict_weather(weather, s.keys), bound=weather, sizing=s.sizing)


def integrate_weather_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    s = load_series(spark, base_dir)
    weather = read_weather(spark, base_dir)
    paths = {"master": f"{out_dir}/master", "report": f"{out_dir}/integration_report"}
    master_table(s, weather).write.mode("overwrite").parquet(paths["master"])
    master = spark.read.parquet(paths["master"])
    integrate.integration_report(master, s.clean, weather).write.mode("overwrite").parquet(paths["report"])
    return paths


def run_integrate_weather(spark, base_dir, out_dir=None):
    paths = integrate_weather_job(spark, base_dir, out_dir or run_dir(spark, "integrate_weather"))
    return spark.read.parquet(paths["master"])


def _joined(spark, base_dir):
    return with_weather(load_series(spark, base_dir), read_weather(spark, base_dir))


def run_integration_report(spark, base_dir):
    s = load_series(spark, base_dir)
    weather = read_weather(spark, base_dir)
    return integrate.integration_report(master_table(s, weather), s.clean, weather)


def run_date_bounds(spark, base_dir):
    return integrate.date_bounds(load_series(spark, base_dir).keys)


def run_timestamp_overlap(spark, base_dir):
    return integrate.timestamp_overlap(load_series(spark, base_dir).keys, read_weather(spark, base_dir))


def run_weather_audit(spark, base_dir):
    return integrate.weather_audit(read_weather(spark, base_dir))


def run_corr_matrix(spark, base_dir):
    return profiles.corr_matrix(_joined(spark, base_dir), CORR_COLUMNS)


def run_corr_with_target(spark, base_dir):
    return profiles.corr_with_target(_joined(spark, base_dir), "pm25", TARGET_COLUMNS)


def run_linear_trend(spark, base_dir):
    return profiles.linear_trend(_joined(spark, base_dir), "pm25", TREND_COLUMNS)


# Reference SQL of the jobs above, stated directly over the landed tables.

_W = ", ".join(WEATHER_MEASURES)
_ORDER = "ts, " + ", ".join(f"{m} ASC NULLS FIRST" for m in WEATHER_MEASURES)
MASTER_CTE = (
    f"{sqlparts.CLEAN_CTE}, joined AS (SELECT s.*, {', '.join('w.' + m for m in WEATHER_MEASURES)} "
    "FROM series s LEFT JOIN weather_hourly w ON s.ts = w.ts), "
    "master AS (SELECT *, " + ", ".join(
        f"lead(pm25, {h}) OVER (PARTITION BY station_id ORDER BY {_ORDER}) AS pm25_t_plus_{h}" for h in (1, 3, 6))
    + " FROM joined)")

INTEGRATE_WEATHER_SQL = f"WITH {MASTER_CTE} SELECT * FROM master"

INTEGRATION_REPORT_SQL = (
    f"WITH {MASTER_CTE} SELECT count(*)::BIGINT AS rows, 27 AS columns, "
    "(SELECT count(*) FROM series)::BIGINT AS reading_rows, (SELECT count(*) FROM weather_hourly)::BIGINT "
    "AS weather_rows, " + ", ".join(f"count(*) FILTER (WHERE pm25_t_plus_{h} IS NULL)::BIGINT AS null_t_plus_{h}"
                                     for h in (1, 3, 6))
    + ", count(*) FILTER (WHERE temperature IS NULL)::BIGINT AS rows_without_weather FROM master")

DATE_BOUNDS_SQL = (f"WITH {sqlparts.CLEAN_CTE} SELECT strftime(min(ts), '%Y-%m-%d') AS start_date, "
                   "strftime(max(ts), '%Y-%m-%d') AS end_date FROM series")

TIMESTAMP_OVERLAP_SQL = (
    f"WITH {sqlparts.CLEAN_CTE} SELECT (SELECT count(DISTINCT ts) FROM series)::BIGINT AS reading_timestamps, "
    "(SELECT count(DISTINCT ts) FROM weather_hourly)::BIGINT AS weather_timestamps, "
    "(SELECT count(*) FROM (SELECT DISTINCT ts FROM series INTERSECT SELECT DISTINCT ts FROM weather_hourly))"
    "::BIGINT AS common_timestamps")

WEATHER_AUDIT_SQL = (
    "SELECT count(*)::BIGINT AS rows, min(ts) AS first_ts, max(ts) AS last_ts, "
    "(count(*) - count(DISTINCT ts))::BIGINT AS duplicate_timestamps, "
    + ", ".join(f"count(*) FILTER (WHERE {m} IS NULL)::BIGINT AS null_{m}" for m in WEATHER_MEASURES)
    + " FROM weather_hourly")


def _corr_sql(a: str, b: str) -> str:
    c = f"corr({b}, {a})"
    return f"CASE WHEN regr_count({b}, {a}) < 2 OR isnan({c}) THEN NULL ELSE {c} END"


CORR_MATRIX_SQL = f"WITH {MASTER_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_corr_sql(a, b)} AS corr, "
    f"regr_count({b}, {a})::BIGINT AS pairs FROM master" for a in CORR_COLUMNS for b in CORR_COLUMNS)

CORR_WITH_TARGET_SQL = (
    f"WITH {MASTER_CTE}, c AS (" + " UNION ALL ".join(
        f"SELECT '{x}' AS column_name, {_corr_sql(x, 'pm25')} AS corr FROM master" for x in TARGET_COLUMNS)
    + ") SELECT column_name, corr, row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name)::INT AS rank "
    "FROM c")

LINEAR_TREND_SQL = f"WITH {MASTER_CTE} " + " UNION ALL ".join(
    f"SELECT '{x}' AS x, regr_count(pm25, {x})::BIGINT AS n, "
    f"CASE WHEN regr_count(pm25, {x}) >= 2 AND regr_sxx(pm25, {x}) > 0 THEN regr_slope(pm25, {x}) END AS slope, "
    f"CASE WHEN regr_count(pm25, {x}) >= 2 AND regr_sxx(pm25, {x}) > 0 THEN regr_intercept(pm25, {x}) END "
    "AS intercept FROM master" for x in TREND_COLUMNS)
