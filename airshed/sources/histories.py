"""Append-only snapshot histories kept as Parquet, one folder per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def city_slug(col: str = "city"):
    """Folder-safe city key: trimmed, lower-case, runs of other characters as '_'."""
    return F.regexp_replace(F.lower(F.trim(F.col(col))), "[^a-z0-9]+", "_")


def append_snapshot(batch: DataFrame, history: str, fetched_at=None, city: str = "city") -> bool:
    """Stamp a batch with its fetch time and append it to the per-city history.

    ``fetched_at`` (a timestamp) is added when the batch has no such column.
    An empty batch writes nothing and returns False.  Rows are not
    de-duplicated: a history keeps what was landed.
    """
    if batch.isEmpty():
        return False
    out = batch
    if "fetched_at" not in out.columns:
        out = out.withColumn("fetched_at", F.lit(fetched_at).cast("timestamp"))
    out.withColumn("city_slug", city_slug(city)).write.mode("append").partitionBy("city_slug").parquet(history)
    return True


def read_snapshots(spark: SparkSession, history: str) -> DataFrame:
    """The whole history; columns are aligned by name across batches."""
    return spark.read.option("mergeSchema", "true").parquet(history)
