"""Gap, cadence and interpolation jobs over the clean station series."""

from __future__ import annotations

from airshed.operators import gaps, interpolation
from airshed.plans import sqlparts
from airshed.plans.inputs import load_series
from airshed.schema import FORECAST_POLLUTANTS, GAP_POLLUTANTS


def run_cadence_histogram(spark, base_dir):
    s = load_series(spark, base_dir)
    return gaps.cadence_histogram(s.clean, 5, sizing=s.sizing)


def run_annotate_gaps(spark, base_dir):
    s = load_series(spark, base_dir)
    return gaps.annotate_gaps(s.clean, "pm25", sizing=s.sizing)


def run_missing_runs(spark, base_dir):
    s = load_series(spark, base_dir)
    return gaps.missing_runs(s.clean, "pm25", sizing=s.sizing)


def run_gap_histogram(spark, base_dir):
    return gaps.gap_histogram(run_missing_runs(spark, base_dir))


def run_gap_stats(spark, base_dir):
    s = load_series(spark, base_dir)
    return gaps.gap_stats(gaps.missing_runs(s.clean, "pm25", sizing=s.sizing), bound=s.raw)


def run_longest_gaps(spark, base_dir):
    return gaps.longest_gaps(run_missing_runs(spark, base_dir), 20)


def run_pollutant_gaps(spark, base_dir):
    s = load_series(spark, base_dir)
    return gaps.pollutant_gaps(s.clean, sizing=s.sizing)


def run_interpolate_limited(spark, base_dir):
    s = load_series(spark, base_dir)
    return interpolation.interpolate_limited(s.clean, "pm25", 3, sizing=s.sizing)


def run_interpolate_short_gaps(spark, base_dir):
    s = load_series(spark, base_dir)
    return interpolation.interpolate_short_gaps(s.clean, "pm25", 6, sizing=s.sizing)


def run_interpolate_columns(spark, base_dir):
    s = load_series(spark, base_dir)
    return interpolation.interpolate_columns(s.clean, limit=6, sizing=s.sizing)


def run_fill_report(spark, base_dir):
    s = load_series(spark, base_dir)
    return interpolation.fill_report(s.clean, "pm25", 6, sizing=s.sizing)


# Reference SQL of the jobs above, stated directly over the landed tables.

_SERIES = f"WITH {sqlparts.CLEAN_CTE}"

CADENCE_HISTOGRAM_SQL = (
    f"{_SERIES}, steps AS (SELECT station_id, floor((epoch_us(ts) - epoch_us(lag(ts) OVER "
    "(PARTITION BY station_id ORDER BY ts))) / 1000000)::BIGINT AS step_seconds FROM series), "
    "counts AS (SELECT station_id, step_seconds, count(*)::BIGINT AS occurrences FROM steps "
    "WHERE step_seconds IS NOT NULL GROUP BY ALL), "
    "top_steps AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY occurrences DESC, step_seconds) "
    "AS rank FROM counts) SELECT station_id, rank::INT AS rank, step_seconds, occurrences FROM top_steps WHERE rank <= 5")

ANNOTATE_GAPS_SQL = (
    f"{_SERIES}, f AS (SELECT seq, station_id, ts, pm25, pm25 IS NULL AS is_missing FROM series), "
    "c AS (SELECT *, CASE WHEN lag(is_missing) OVER w IS NULL OR lag(is_missing) OVER w <> is_missing "
    "THEN 1 ELSE 0 END AS start FROM f WINDOW w AS (PARTITION BY station_id ORDER BY ts)), "
    "r AS (SELECT *, sum(start) OVER (PARTITION BY station_id ORDER BY ts ROWS UNBOUNDED PRECEDING)::BIGINT AS run_id "
    "FROM c) SELECT seq, station_id, ts, pm25, is_missing, run_id, "
    "(CASE WHEN is_missing THEN count(*) OVER (PARTITION BY station_id, run_id) ELSE 0 END)::BIGINT AS gap_length "
    "FROM r")

MISSING_RUNS_SQL = f"WITH {sqlparts.gap_runs_cte()} SELECT station_id, start_ts, end_ts, length FROM runs"

GAP_HISTOGRAM_SQL = f"WITH {sqlparts.gap_runs_cte()} SELECT length, count(*)::BIGINT AS gaps FROM runs GROUP BY length"

GAP_STATS_SQL = (
    f"WITH {sqlparts.gap_runs_cte()} SELECT count(length)::BIGINT AS count, avg(length) AS mean, "
    "stddev_samp(length) AS std, min(length)::DOUBLE AS min, quantile_cont(length, 0.25) AS p25, "
    "quantile_cont(length, 0.5) AS p50, quantile_cont(length, 0.75) AS p75, max(length)::DOUBLE AS max FROM runs")

LONGEST_GAPS_SQL = (
    f"WITH {sqlparts.gap_runs_cte()} SELECT * FROM (SELECT row_number() OVER "
    "(ORDER BY length DESC, station_id, start_ts)::INT AS rank, station_id, start_ts, end_ts, length FROM runs) "
    "WHERE rank <= 20")

_GAP_COLS = list(GAP_POLLUTANTS)
POLLUTANT_GAPS_SQL = (
    f"{_SERIES}, {sqlparts.anchors_cte(_GAP_COLS)} " + " UNION ALL ".join(
        f"SELECT station_id, '{c}' AS pollutant, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing_values, "
        f"count(*) FILTER (WHERE {c} IS NULL AND coalesce(p_{c}, 0) = pos - 1)::BIGINT AS gaps, "
        f"coalesce(max(CASE WHEN {c} IS NULL THEN coalesce(q_{c}, len + 1) - coalesce(p_{c}, 0) - 1 END), 0)"
        "::BIGINT AS largest_gap FROM anchored GROUP BY station_id" for c in _GAP_COLS))


def _filled_sql(c: str, limit=None, max_gap=None) -> str:
    cond = f"{c} IS NULL AND p_{c} IS NOT NULL AND q_{c} IS NOT NULL"
    if limit is not None:
        cond += f" AND pos - p_{c} <= {limit}"
    if max_gap is not None:
        cond += f" AND q_{c} - p_{c} - 1 <= {max_gap}"
    return (f"CASE WHEN {cond} THEN vp_{c} + (vq_{c} - vp_{c}) * (pos - p_{c}) / (q_{c} - p_{c}) "
            f"ELSE {c} END")


INTERPOLATE_LIMITED_SQL = (f"{_SERIES}, {sqlparts.anchors_cte(['pm25'])} SELECT seq, station_id, ts, pm25, "
                           f"{_filled_sql('pm25', limit=3)} AS pm25_filled FROM anchored")

INTERPOLATE_SHORT_GAPS_SQL = (f"{_SERIES}, {sqlparts.anchors_cte(['pm25'])} SELECT seq, station_id, ts, pm25, "
                              f"{_filled_sql('pm25', max_gap=6)} AS pm25_filled FROM anchored")

INTERPOLATE_COLUMNS_SQL = (f"{_SERIES}, {sqlparts.anchors_cte(FORECAST_POLLUTANTS)} SELECT seq, station_id, ts, "
                           + ", ".join(f"{_filled_sql(c, limit=6)} AS {c}" for c in FORECAST_POLLUTANTS)
                           + " FROM anchored")

FILL_REPORT_SQL = (
    f"{_SERIES}, {sqlparts.anchors_cte(['pm25'])}, f AS (SELECT *, {_filled_sql('pm25', max_gap=6)} AS filled "
    "FROM anchored) SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE pm25 IS NULL)::BIGINT AS missing_before, "
    "count(*) FILTER (WHERE pm25 IS NULL AND coalesce(q_pm25, len + 1) - coalesce(p_pm25, 0) - 1 <= 6)::BIGINT "
    "AS short_gap_rows, count(*) FILTER (WHERE filled IS NULL)::BIGINT AS missing_after, "
    "(count(*) FILTER (WHERE pm25 IS NULL) - count(*) FILTER (WHERE filled IS NULL))::BIGINT AS filled, "
    "100.0 * count(*) FILTER (WHERE filled IS NULL) / count(*) AS pct_missing_after FROM f")
