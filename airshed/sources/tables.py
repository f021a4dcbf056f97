"""Reading the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.schema import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one landed table; a declared schema avoids inference and fixes types."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "aq_readings")


def read_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stations")


def read_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_hourly")


def read_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_payloads")


def read_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_day")


def read_flagged_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flagged_events")
