"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.frames import written

#: The column by which ``numbered`` tells rows apart.
ROW = "__row"


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder (``documents``, ``pages``, ``embeddings`` ...)."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique integer per row in column ``ROW``, whatever its own ids hold.

    The numbers depend on how the rows are split into tasks, so they are written once and read
    from there.
    """
    return written(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
