"""The side outputs of the writing jobs: reports, quarantines and counts."""

import tempfile

from pyspark.sql import functions as F

from airshed.plans import analysis, feeds, integration, quality
from airshed.sources.tables import read_readings


def _out(name):
    return tempfile.mkdtemp(prefix=f"airshed-{name}-") + "/run"


def test_clean_job_writes_its_reports(spark, small_dir):
    out = _out("clean")
    paths = quality.clean_readings_job(spark, read_readings(spark, small_dir), out)
    report = spark.read.parquet(paths["cleaning_report"]).first()
    assert tuple(report) == tuple(quality.run_cleaning_report(spark, small_dir).first())
    clean = spark.read.parquet(paths["clean"])
    assert report.final_rows == clean.count()
    before = {r.column_name: r.missing_count for r in spark.read.parquet(paths["missing_before"]).collect()}
    after = {r.column_name: r.missing_count for r in spark.read.parquet(paths["missing_after"]).collect()}
    neg = {r.column_name: r.negative_count for r in spark.read.parquet(paths["negative_counts"]).collect()}
    for c, n in neg.items():
        assert after[c] == before[c] + n
    counts = spark.read.parquet(paths["station_counts"]).agg(F.sum("rows")).first()[0]
    assert counts == clean.where(F.col("station_id").isNotNull()).count()


def test_integration_job_writes_its_report(spark, small_dir):
    paths = integration.integrate_weather_job(spark, small_dir, _out("master"))
    rep = spark.read.parquet(paths["report"]).first()
    master = spark.read.parquet(paths["master"])
    assert rep.rows == master.count() and rep.columns == 27
    assert rep.null_t_plus_6 == master.where(F.col("pm25_t_plus_6").isNull()).count()


def test_archive_job_quarantines_rejected_responses(spark, small_dir):
    paths = feeds.weather_archive_job(spark, small_dir, _out("archive"))
    rejected = spark.read.parquet(paths["rejected"])
    weather = spark.read.parquet(paths["weather"])
    assert weather.join(rejected, "payload_id", "left_semi").count() == 0
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert spark.read.parquet(paths["audit"]).first()["rows"] == weather.count()


def test_flag_job_writes_counts(spark, small_dir):
    out = _out("flags")
    rows = analysis.run_flag_events(spark, small_dir, out_dir=out)
    counts = {r.pm25_outlier_flag: r.rows for r in spark.read.parquet(f"{out}/flag_counts").collect()}
    assert sum(counts.values()) == rows.count()
    assert counts.get(1, 0) == rows.where(F.col("pm25_outlier_flag") == 1).count()
