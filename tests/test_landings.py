"""Landings in other shapes: folders, feeds without a good response, files without arrival numbers."""

import pytest
from pyspark.sql import functions as F

from airshed.operators import cleaning, profiles
from airshed.operators.sequence import series_positions
from airshed.plans import feeds
from airshed.schema import READINGS
from airshed.session import run_dir
from airshed.sources.csv import scan_csv, sink_csv
from airshed.sources.tables import read_payloads

JOBS = [feeds.run_ingest_cpcb_long, feeds.run_ingest_cpcb_wide, feeds.run_ingest_openaq, feeds.run_ingest_weather_current]


@pytest.mark.parametrize("job", JOBS)
def test_a_folder_gives_the_rows_of_a_file(spark, small_dir, job):
    base = run_dir(spark, "landing")
    read_payloads(spark, small_dir).repartition(3).write.parquet(f"{base}/feed_payloads.parquet")
    of_file, of_folder = job(spark, small_dir), job(spark, base)
    assert of_file.columns == of_folder.columns
    assert sorted(map(str, of_file.collect())) == sorted(map(str, of_folder.collect()))


@pytest.mark.parametrize("job", JOBS)
def test_without_a_good_response_there_are_no_rows(spark, small_dir, job):
    base = run_dir(spark, "landing")
    read_payloads(spark, small_dir).withColumn("http_status", F.lit(502)).write.parquet(f"{base}/feed_payloads.parquet")
    out = job(spark, base)
    assert out.count() == 0 and out.columns[0] == "payload_id"


def test_csv_without_arrival_numbers_is_cleaned_in_file_order(spark, small_dir):
    """Invented readings; the second one repeats the first one's key."""
    rows = [("A", "2023-01-01 00:00:00", "5"), ("A", "2023-01-01 00:00:00", "7"), ("B", "2023-01-01 00:00:00", "-1")]
    source, target = run_dir(spark, "csv-in"), run_dir(spark, "csv-out")
    spark.createDataFrame(rows, "station_id string, ts string, pm25 string").coalesce(1).write.option("header", "true").csv(source)
    clean = cleaning.clean_readings(scan_csv(spark, source, READINGS))
    sink_csv(clean, target)
    back = {r.station_id: r.pm25 for r in scan_csv(spark, target, READINGS).collect()}
    assert back == {"A": 5.0, "B": None}


def test_a_missing_arrival_number_raises(spark):
    frame = spark.createDataFrame([("A", None, None), ("B", None, 1)], "station_id string, ts timestamp_ntz, seq long")
    with pytest.raises(Exception, match="seq must not be null"):
        cleaning.keep_first_per_key(frame).collect()


def test_rows_without_a_station_stay_in_both_plans(spark):
    frame = spark.range(12).select(F.when(F.col("id") % 2 == 0, "A").alias("station_id"), F.col("id").alias("seq"), F.col("id").cast("double").alias("v"),
                                   F.timestamp_seconds("id").cast("timestamp_ntz").alias("ts"))
    plans = [series_positions(frame, "station_id", "ts", anchors=["v"], rows_per_chunk=n) for n in (100, 3)]
    one, many = (sorted(map(str, p.collect())) for p in plans)
    assert one == many and len(one) == 12


def test_the_row_limit_setting_takes_effect(spark):
    frame = spark.createDataFrame([(1.0,), (float("inf"),), (float("inf"),)], "v double")
    plain = profiles.describe_columns(frame, ["v"]).collect()
    spark.conf.set("airshed.quantiles.smallRows", "0")
    try:
        ranked = profiles.describe_columns(frame, ["v"])
        assert "percentile" not in ranked._jdf.queryExecution().optimizedPlan().toString()
        assert str(ranked.collect()) == str(plain)
    finally:
        spark.conf.unset("airshed.quantiles.smallRows")
