"""Profiles, station statistics, peaks and event flags over the clean series."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators import peaks, periods, profiles
from airshed.plans import sqlparts
from airshed.plans.inputs import load_series
from airshed.session import run_dir, work_dir
from airshed.schema import MEASURES
from airshed.sources.tables import read_flagged_events


def _clean(spark, base_dir):
    return load_series(spark, base_dir).clean


def run_calendar_features(spark, base_dir):
    return profiles.calendar_features(_clean(spark, base_dir))


def run_station_coverage(spark, base_dir):
    return profiles.station_coverage(_clean(spark, base_dir))


def run_station_stats(spark, base_dir):
    s = load_series(spark, base_dir)
    return profiles.station_stats(s.clean, bound=s.raw)


def run_describe_columns(spark, base_dir):
    s = load_series(spark, base_dir)
    return profiles.describe_columns(s.clean, MEASURES, bound=s.raw)


def run_describe_by_station(spark, base_dir):
    s = load_series(spark, base_dir)
    return profiles.describe_by_station(s.clean, bound=s.raw)


def run_approx_station_quantiles(spark, base_dir):
    return profiles.approx_station_quantiles(_clean(spark, base_dir))


def add_daily_summaries(clean: DataFrame, path: str) -> DataFrame:
    """Add summaries of days that ``path`` has none of yet; return all summaries."""
    spark = clean.sparkSession
    schema = "station_id string, date date, n bigint, sketch binary"
    try:
        known = spark.read.schema(schema).parquet(path).select("date").distinct().checkpoint()
        clean = clean.withColumn("date", F.to_date("ts")).join(F.broadcast(known), "date", "left_anti")  # a row per calendar day
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    periods.daily_summaries(clean).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def run_period_quantiles(spark, base_dir, out_dir=None, days: int = 30):
    """What PM2.5 was usual at each station over the last ``days`` days, for every day.

    With the ``out_dir`` of an earlier run, only days it had no readings of are summarised.
    """
    work_dir(spark)
    return periods.period_quantiles(add_daily_summaries(_clean(spark, base_dir), out_dir or run_dir(spark, "daily_summaries")), days)


def run_network_mean(spark, base_dir):
    return profiles.network_mean(_clean(spark, base_dir))


def run_hourly_profile(spark, base_dir):
    return profiles.hourly_profile(_clean(spark, base_dir))


def run_weekday_profile(spark, base_dir):
    return profiles.weekday_profile(_clean(spark, base_dir))


def run_monthly_profile(spark, base_dir):
    return profiles.monthly_profile(_clean(spark, base_dir))


def run_month_hour_matrix(spark, base_dir):
    return profiles.month_hour_matrix(_clean(spark, base_dir))


def run_weekend_contrast(spark, base_dir):
    return profiles.weekend_contrast(_clean(spark, base_dir))


def run_peak_hours(spark, base_dir):
    return profiles.peak_hours(_clean(spark, base_dir))


def run_top_readings(spark, base_dir):
    return peaks.top_readings(_clean(spark, base_dir), "pm25", 10)


def run_peak_context(spark, base_dir):
    clean = _clean(spark, base_dir)
    return peaks.peak_context(clean, peaks.top_readings(clean, "pm25", 10), 3)


def flagged_readings(spark, base_dir):
    return peaks.flag_events(_clean(spark, base_dir), read_flagged_events(spark, base_dir))


def run_flag_events(spark, base_dir, out_dir=None):
    """Write the flagged rows and the number of rows per flag value; return the rows."""
    out = out_dir or run_dir(spark, "flag_events")
    flagged_readings(spark, base_dir).write.mode("overwrite").parquet(f"{out}/flagged")
    rows = spark.read.parquet(f"{out}/flagged")
    peaks.flag_counts(rows).orderBy(F.col("pm25_outlier_flag")).write.mode("overwrite").parquet(f"{out}/flag_counts")
    return rows


# Reference SQL of the jobs above, stated directly over the landed tables.

_S = f"WITH {sqlparts.CLEAN_CTE}"

CALENDAR_FEATURES_SQL = (f"{_S} SELECT seq, station_id, ts, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT "
                         "AS day_of_week, month(ts)::INT AS month FROM series")

STATION_COVERAGE_SQL = (f"{_S} SELECT station_id, count(*)::BIGINT AS records, min(ts) AS first_ts, max(ts) AS last_ts, "
                        "100.0 * count(*) FILTER (WHERE pm25 IS NULL) / count(*) AS pm25_missing_pct FROM series "
                        "GROUP BY station_id")


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


STATION_STATS_SQL = (f"{_S} SELECT station_id, count(pm25)::BIGINT AS count, {_r2('avg(pm25)')} AS mean, "
                     f"{_r2('quantile_cont(pm25, 0.5)')} AS median, {_r2('stddev_samp(pm25)')} AS std, "
                     f"{_r2('min(pm25)')} AS min, {_r2('max(pm25)')} AS max FROM series GROUP BY station_id")


def _describe(x: str) -> str:
    return (f"count({x})::BIGINT AS count, avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, "
            f"quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, "
            f"max({x}) AS max")


DESCRIBE_COLUMNS_SQL = f"{_S} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_describe(c + '::DOUBLE')} FROM series" for c in MEASURES)

DESCRIBE_BY_STATION_SQL = f"{_S} SELECT station_id, {_describe('pm25')} FROM series GROUP BY station_id"

NETWORK_MEAN_SQL = f"{_S} SELECT ts, avg(pm25) AS mean_pm25, count(*)::BIGINT AS stations FROM series GROUP BY ts"

HOURLY_PROFILE_SQL = (f"{_S} SELECT hour(ts)::INT AS hour, avg(pm25) AS mean_pm25, count(pm25)::BIGINT AS values "
                      "FROM series GROUP BY 1")

WEEKDAY_PROFILE_SQL = (f"{_S} SELECT (isodow(ts) - 1)::INT AS day_of_week, min(dayname(ts)) AS day_name, "
                       "avg(pm25) AS mean_pm25 FROM series GROUP BY 1")

MONTHLY_PROFILE_SQL = (f"{_S} SELECT month(ts)::INT AS month, min(monthname(ts)) AS month_name, avg(pm25) AS mean_pm25, "
                       "(SELECT avg(pm25) FROM series) AS overall_mean_pm25 FROM series GROUP BY 1")

MONTH_HOUR_MATRIX_SQL = (f"{_S} SELECT month(ts)::INT AS month, " + ", ".join(
    f"avg(pm25) FILTER (WHERE hour(ts) = {h}) AS h{h:02d}" for h in range(24)) + " FROM series GROUP BY 1")

WEEKEND_CONTRAST_SQL = (f"{_S} SELECT avg(pm25) FILTER (WHERE isodow(ts) <= 5) AS weekday_mean, "
                        "avg(pm25) FILTER (WHERE isodow(ts) >= 6) AS weekend_mean FROM series")

PEAK_HOURS_SQL = (
    f"{_S}, h AS (SELECT hour(ts)::INT AS hour, avg(pm25) AS m FROM series GROUP BY 1 HAVING avg(pm25) IS NOT NULL) "
    "SELECT (SELECT hour FROM h ORDER BY m DESC, hour LIMIT 1) AS max_hour, (SELECT max(m) FROM h) AS max_mean, "
    "(SELECT hour FROM h ORDER BY m, hour LIMIT 1) AS min_hour, (SELECT min(m) FROM h) AS min_mean")

_PEAK = ", ".join(peaks.PEAK_POLLUTANTS)
TOP_CTE = (f"{sqlparts.CLEAN_CTE}, top AS (SELECT * FROM (SELECT row_number() OVER "
           f"(ORDER BY pm25 DESC, station_id, ts)::INT AS rank, station_id, ts, {_PEAK} FROM series "
           "WHERE pm25 IS NOT NULL) WHERE rank <= 10)")

TOP_READINGS_SQL = f"WITH {TOP_CTE} SELECT * FROM top"

PEAK_CONTEXT_SQL = (f"WITH {TOP_CTE} SELECT t.rank AS peak_rank, s.station_id, s.ts, s.pm25 FROM top t "
                    "JOIN series s ON s.station_id = t.station_id AND s.ts BETWEEN t.ts - INTERVAL 3 HOUR "
                    "AND t.ts + INTERVAL 3 HOUR")

FLAG_EVENTS_SQL = (f"{_S}, ev AS (SELECT DISTINCT station_id, ts FROM flagged_events) SELECT s.seq, s.station_id, "
                   "s.ts, s.pm25, (CASE WHEN e.ts IS NULL THEN 0 ELSE 1 END)::INT AS pm25_outlier_flag FROM series s "
                   "LEFT JOIN ev e ON s.station_id = e.station_id AND s.ts = e.ts")
