"""Alerts for stations that fall silent, kept right while readings arrive late or twice.

The state of a station is its runs: stretches in which no two successive times lie further apart
than the allowed silence.  Between two runs there was a silence.  New times extend runs, join
them or add new ones, whatever their order, and a run costs one row however many readings it
has.  So late readings shorten, split or withdraw alerts without looking at earlier readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.timecols import epoch_micros
from airshed.schema import MEASURES, READINGS
from airshed.streaming.versions import VersionedTable

RUNS = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("first_ts", T.TimestampNTZType()), T.StructField("last_ts", T.TimestampNTZType())])
ALERTS = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("last_ts", T.TimestampNTZType()),
                       T.StructField("alert_ts", T.TimestampNTZType()), T.StructField("back_ts", T.TimestampNTZType())])
#: Stations are dealt into this many parts; a batch rewrites those it hears from.
PARTS = 64


def runs_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/runs", "bucket", RUNS)


def alerts_folder(path: str, batch_id: int) -> str:
    return f"{path}/alerts/batch={batch_id}"


def heard_runs(readings: DataFrame, silence_s: int) -> DataFrame:
    """Short runs of a batch: first and last time per station and slice of time.

    A slice is no longer than the silence, so its times belong together.  Counting them up per
    slice leaves little of a station that reports every second.
    """
    heard = F.coalesce(*[F.col(m) for m in MEASURES]).isNotNull()
    slice_us = max(1, min(silence_s, 3600)) * 1_000_000
    return readings.where(F.col("station_id").isNotNull() & F.col("ts").isNotNull() & heard) \
        .groupBy("station_id", F.floor(epoch_micros(F.col("ts")) / slice_us).alias("_slice")) \
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).drop("_slice")


def joined_runs(runs: DataFrame, silence_s: int) -> DataFrame:
    """Runs that overlap or lie no further apart than the silence become one."""
    order = Window.partitionBy("station_id").orderBy("first_ts", "last_ts")
    past = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = epoch_micros(F.col("first_ts")) - epoch_micros(F.col("_past")) > silence_s * 1_000_000
    return runs.withColumn("_past", past).withColumn("_run", F.count_if(F.col("_past").isNull() | apart).over(order)) \
        .groupBy("station_id", "_run").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).drop("_run")


def silence_alerts(runs: DataFrame, silence_s: int) -> DataFrame:
    """(station_id, last_ts, alert_ts, back_ts): every silence; ``back_ts`` is null while it lasts."""
    back = F.lead("first_ts").over(Window.partitionBy("station_id").orderBy("first_ts"))
    alert = F.col("last_ts") + F.expr(f"INTERVAL {int(silence_s)} SECONDS")
    latest = runs.agg(F.max("last_ts")).scalar()
    return runs.select("station_id", "last_ts", alert.alias("alert_ts"), back.alias("back_ts")) \
        .where(F.col("back_ts").isNotNull() | (F.col("alert_ts") < latest))


def update_alerts(batch: DataFrame, batch_id: int, path: str, silence_s: int) -> None:
    """Merge a batch into the stations' runs and write all alerts as they stand now."""
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("station_id"), F.lit(PARTS)).cast("string").alias("bucket")
    table, heard = runs_table(spark, path), heard_runs(batch, silence_s)
    touched = sorted(r.bucket for r in heard.select(bucket).distinct().collect())
    merged = joined_runs(table.read(touched, before=batch_id).unionByName(heard), silence_s)
    table.write(merged.select("*", bucket), touched, batch_id)
    silence_alerts(table.read(before=batch_id + 1), silence_s).write.mode("overwrite").parquet(alerts_folder(path, batch_id))


def watch_silence(spark: SparkSession, landing: str, path: str, silence_s: int = 6 * 3600, files_per_batch: int = 1000, available_now: bool = True):
    """Write alerts under ``path`` after every batch of readings; ``current_alerts`` reads the latest.

    Progress and state are kept under ``path``, so a restarted stream goes on where it stopped.
    """
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.option("checkpointLocation", f"{path}/progress").foreachBatch(
        lambda batch, batch_id: update_alerts(batch, batch_id, path, silence_s))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def current_alerts(spark: SparkSession, path: str, silence_s: int = 6 * 3600) -> DataFrame:
    """Alerts as of the last batch that ended; they follow from the stations' runs."""
    return silence_alerts(runs_table(spark, path).read(), silence_s)
