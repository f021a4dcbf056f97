"""Keep the clean table and the daily city averages current while readings land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.operators.cleaning import KEY, ORDER, drop_invalid_timestamps, null_negatives
from airshed.operators.spatial import valid_stations
from airshed.schema import READINGS
from airshed.streaming.versions import VersionedTable

CITY_MEASURES = ["pm25", "pm10", "no2", "so2", "co", "o3", "aqi"]
CITY_DAYS = T.StructType([T.StructField("city", T.StringType()), T.StructField("date", T.DateType()),
                          T.StructField("readings", T.LongType()), T.StructField("stations", T.LongType()),
                          *[T.StructField(m, T.DoubleType()) for m in CITY_MEASURES]])


def clean_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/clean", "day", READINGS)


def city_days_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/city_days", "day", CITY_DAYS)


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The row with the smallest arrival number per (station, time), also where rows repeat whole.

    Merging this way gives the same rows in any order of batches.
    """
    others = [c for c in rows.columns if c not in KEY]
    first = F.min(F.struct(ORDER, *[c for c in others if c != ORDER])).alias("_first")
    return rows.groupBy(*KEY).agg(first).select(*[c if c in KEY else F.col(f"_first.{c}").alias(c) for c in rows.columns])


def city_days(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily means per city over the clean readings of valid stations; cities match without case and outer spaces."""
    city = F.lower(F.trim("city"))
    homes = valid_stations(stations).select("station_id", city.alias("city")).where(F.col("city") != "")
    return clean.join(homes, "station_id").groupBy("city", F.to_date("ts").alias("date")).agg(
        F.count("*").alias("readings"), F.count_distinct("station_id").alias("stations"), *[F.avg(m).alias(m) for m in CITY_MEASURES])


def merge_readings(batch: DataFrame, batch_id: int, path: str, stations: DataFrame) -> None:
    """Merge newly landed readings into the days they touch, and redo these days' city averages."""
    spark = batch.sparkSession
    day = F.date_format(F.to_date("ts"), "yyyy-MM-dd").alias("day")
    landed = null_negatives(drop_invalid_timestamps(batch))
    days = sorted(r.day for r in landed.select(day).distinct().collect())  # as many as the batch has dates
    clean, daily = clean_table(spark, path), city_days_table(spark, path)
    merged = first_arrivals(clean.read(days, before=batch_id).unionByName(landed))
    clean.write(merged.select("*", day), days, batch_id)
    averages = city_days(clean.read(days, before=batch_id + 1), stations)
    daily.write(averages.withColumn("day", F.date_format("date", "yyyy-MM-dd")), days, batch_id)


def clean_stream(spark: SparkSession, landing: str, path: str, stations: DataFrame, files_per_batch: int = 1000, available_now: bool = True):
    """Merge readings that land in ``landing`` into the tables under ``path``.

    The stream's progress is kept under ``path`` too, since the tables' versions count its
    batches.  With ``available_now`` it works off what has landed and stops.
    """
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.option("checkpointLocation", f"{path}/progress").foreachBatch(
        lambda batch, batch_id: merge_readings(batch, batch_id, path, stations))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query
