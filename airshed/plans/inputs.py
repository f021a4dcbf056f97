"""Shared inputs of the jobs: clean series and the frame used to size them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.cleaning import clean_series
from airshed.operators.integrate import reading_keys
from airshed.sources.tables import read_readings


@dataclass
class Series:
    raw: DataFrame
    keys: DataFrame

    @cached_property
    def clean(self) -> DataFrame:
        """The clean readings; finding repeats takes a Spark job, so only jobs that need them pay for it."""
        return clean_series(self.raw)

    @property
    def sizing(self) -> DataFrame:
        """Raw (station, time) columns: size station chunks without de-duplicating rows."""
        return self.raw.select("station_id", "ts")


def load_series(spark: SparkSession, base_dir: str) -> Series:
    raw = read_readings(spark, base_dir)
    return Series(raw=raw, keys=reading_keys(raw))
