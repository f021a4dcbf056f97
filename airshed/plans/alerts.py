"""Health-risk alerts and warnings over the clean station series."""

from __future__ import annotations

from pyspark.sql import functions as F

from airshed.operators.alerts import LIMITS, MAX_STEP_MINUTES, risk_alerts
from airshed.operators.warnings import WarningModel, fit_warnings, readings_with_outcomes, warn, warning_report
from airshed.plans import sqlparts
from airshed.plans.datasets import cutoffs
from airshed.plans.inputs import load_series
from airshed.session import run_dir


def run_risk_alerts(spark, base_dir, limits=LIMITS):
    s = load_series(spark, base_dir)
    return risk_alerts(s.clean, limits, sizing=s.sizing)


def run_risk_warnings(spark, base_dir, out_dir=None, model_dir=None):
    """The chance that the index passes each group's limit within six hours, for every test reading.

    With ``model_dir`` a saved model is used and nothing is learned.  Otherwise one is learned from
    earlier readings and saved under ``out_dir`` as ``model``.  Also writes ``warnings`` and ``report``.
    """
    out = out_dir or run_dir(spark, "risk_warnings")
    s = load_series(spark, base_dir)
    start, end = (F.lit(None if t is None else t.isoformat(sep=" ")).cast("timestamp_ntz") for t in cutoffs(s)[1:])
    rows = readings_with_outcomes(s.clean, sizing=s.sizing)
    if model_dir is None:
        rows.write.mode("overwrite").parquet(f"{out}/known")  # the fit reads it several times
        rows, model_dir = spark.read.schema(rows.schema).parquet(f"{out}/known"), f"{out}/model"
        fit_warnings(rows, start, end).save(model_dir)
    found = warn(rows.where(F.col("ts") >= end), WarningModel.load(spark, model_dir))
    found.write.mode("overwrite").parquet(f"{out}/warnings")
    found = spark.read.schema(found.schema).parquet(f"{out}/warnings")
    warning_report(found).write.mode("overwrite").parquet(f"{out}/report")
    return found.drop("constant")


RISK_ALERTS_SQL = (
    f"WITH {sqlparts.CLEAN_CTE}, limits(risk_group, lim) AS (VALUES "
    + ", ".join(f"('{group}', {limit})" for group, limit in LIMITS.items())
    + "), above AS (SELECT risk_group, station_id, ts, aqi, coalesce(aqi > lim, false) AS high FROM series, limits), "
    "steps AS (SELECT *, CASE WHEN high AND lag(high) OVER w "
    f"AND ts - lag(ts) OVER w <= INTERVAL {MAX_STEP_MINUTES} MINUTE THEN 0 ELSE 1 END AS start "
    "FROM above WINDOW w AS (PARTITION BY risk_group, station_id ORDER BY ts)), "
    "runs AS (SELECT *, sum(start) OVER (PARTITION BY risk_group, station_id ORDER BY ts) AS run FROM steps) "
    "SELECT risk_group, station_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS readings, "
    "max(aqi) AS peak_aqi, min(struct_pack(a := -aqi, t := ts)).t AS peak_ts "
    "FROM runs WHERE high GROUP BY risk_group, station_id, run")
