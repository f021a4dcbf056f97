"""Jobs over the live feeds: clean readings, and the check of one feed against the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.frames import write_all
from airshed.operators import live
from airshed.session import run_dir
from airshed.sources import feeds
from airshed.sources.tables import read_payloads


def run_live_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``readings`` and ``stale_sensors`` under ``out_dir``, replacing earlier output."""
    out = out_dir or run_dir(spark, "live_readings")
    payloads = feeds.landed_once(read_payloads(spark, base_dir))
    openaq = live.openaq_measurements(feeds.name_openaq(feeds.openaq_latest(payloads), feeds.openaq_locations(payloads)))
    running = openaq.where("NOT stale").drop("datetime_utc", "stale")
    readings = live.live_readings(live.cpcb_measurements(feeds.cpcb_long(payloads)).unionByName(running))
    write_all([lambda: readings.write.mode("overwrite").parquet(f"{out}/readings"),
               lambda: live.stale_sensors(openaq).write.mode("overwrite").parquet(f"{out}/stale_sensors")])
    return spark.read.schema(readings.schema).parquet(f"{out}/readings")


def run_cross_check_feeds(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``checked`` and its ``report`` beside the live readings under ``out_dir``."""
    out = out_dir or run_dir(spark, "cross_check_feeds")
    checked = live.cross_check(run_live_readings(spark, base_dir, out))
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    written = spark.read.schema(checked.schema).parquet(f"{out}/checked")
    live.cross_check_report(written).write.mode("overwrite").parquet(f"{out}/report")
    return written
