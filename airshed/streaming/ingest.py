"""Stream landed feed responses into Parquet histories.

Each feed runs as its own streaming query over the landing folder, so one
feed failing never blocks another.  A micro-batch is normalised with the
batch functions of ``airshed.sources.feeds`` inside ``foreachBatch`` and
written to the partition of its batch id with dynamic partition overwrite:
the checkpoint makes progress exactly-once across restarts, and a replayed
batch rewrites its own partition instead of adding rows.  Histories are read
with ``mergeSchema`` so columns align by name when a feed adds a field.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.schema import FEED_PAYLOADS
from airshed.sources import feeds
from airshed.sources.histories import city_slug

BATCH_COLUMN = "batch_id"


def _cpcb_wide(batch: DataFrame) -> DataFrame:
    return feeds.cpcb_wide(feeds.cpcb_long(batch))


def _cpcb_long(batch: DataFrame) -> DataFrame:
    return feeds.cpcb_long(batch).withColumn("city_slug", city_slug("city"))


def _openaq_latest(batch: DataFrame) -> DataFrame:
    return feeds.openaq_latest(batch)


def _openaq_locations(batch: DataFrame) -> DataFrame:
    return feeds.openaq_locations(batch).select("payload_id", "city", "fetched_at", "location_id", "name",
                                                "latitude", "longitude", "sensors")


def _weather_current(batch: DataFrame) -> DataFrame:
    return feeds.weather_current(feeds.weather_current_fields(batch))


# Normaliser per history and the extra partition columns of its table.
NORMALISERS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "cpcb_wide": (_cpcb_wide, []),
    "cpcb_long": (_cpcb_long, ["city_slug"]),
    "openaq_latest": (_openaq_latest, []),
    "openaq_locations": (_openaq_locations, []),
    "weather_current": (_weather_current, []),
}


def watched(path: str) -> str:
    """A path that a stream can read, be it a folder or one file.

    A stream takes a single file only by a pattern, so the name is given as one.
    """
    return re.sub("(.)$", r"[\1]", path)


def ingest(spark: SparkSession, landing: str, history: str, checkpoint: str, kind: str,
           pattern: str | None = None, available_now: bool = True, interval: str = "1 hour",
           files_per_batch: int = 1000):
    """Run one feed's streaming query; returns the query after it stops or starts.

    ``landing`` is the folder that responses land in; ``pattern`` restricts
    the files watched (a glob on file names).  With ``available_now`` the
    query processes everything landed so far and stops (a scheduled run);
    otherwise it polls at ``interval``.  A backlog is worked off in batches of
    ``files_per_batch`` files.
    """
    normalise, parts = NORMALISERS[kind]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = normalise(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts, BATCH_COLUMN).parquet(history))

    reader = spark.readStream.schema(FEED_PAYLOADS).option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.queryName(f"ingest_{kind}_{abs(hash((history, checkpoint))) % 10**8}").start()
    if available_now:
        query.awaitTermination()
    return query


def read_history(spark: SparkSession, history: str, kind: str | None = None) -> DataFrame:
    """A feed's history.  With ``kind``, a history that no good response has reached has no rows
    but the fixed columns; otherwise it raises."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(history)
    except AnalysisException as error:
        if kind is None or error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
    normalise, _ = NORMALISERS[kind]
    return normalise(spark.createDataFrame([], FEED_PAYLOADS)).withColumn(BATCH_COLUMN, F.lit(0).cast("long"))
