"""Health-risk alerts: unbroken periods in which the air-quality index stays above a limit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.timecols import epoch_micros
from airshed.operators.sequence import series_positions

#: The index above which each group of people is at risk.
LIMITS = {"sensitive": 100.0, "general": 200.0}
MAX_STEP_MINUTES = 60


def risk_alerts(series: DataFrame, limits: Mapping[str, float] = LIMITS, max_step_minutes: int = MAX_STEP_MINUTES,
                key: str = "station_id", ts: str = "ts", index: str = "aqi",
                rows_per_chunk: int | None = None, sizing: DataFrame | None = None) -> DataFrame:
    """One row per risk group and alert: first and last reading, their number and the peak.

    A reading at or below the limit or without an index ends an alert, and so does a step of
    more than ``max_step_minutes`` to the next reading.  Ties of the peak go to the earliest.

    Each reading that starts an alert carries its time; the nearest such time at or before a
    reading names its alert.  So alerts are ordinary groups that Spark combines map-side.
    """
    chunking = dict(rows_per_chunk=rows_per_chunk, sizing=sizing)
    steps = series_positions(series.select(key, ts, index), key, ts, lags=[(ts, 1), (index, 1)], **chunking)
    gap = epoch_micros(F.col(ts)) - epoch_micros(F.col(f"_lag1__{ts}")) > max_step_minutes * 60_000_000
    follows = lambda limit: F.coalesce((F.col(f"_lag1__{index}") > limit) & ~gap, F.lit(False))
    starts = {f"_start{i}": F.when((F.col(index) > limit) & ~follows(limit), F.col(ts))
              for i, limit in enumerate(limits.values())}
    marked = series_positions(steps.select(key, ts, index, *[x.alias(name) for name, x in starts.items()]),
                              key, ts, anchors=list(starts), **chunking)
    groups = F.array(*[F.when(F.col(index) > limit, F.struct(F.lit(group).alias("risk_group"),
                                                             F.col(f"_prev_val___start{i}").alias("start_ts")))
                       for i, (group, limit) in enumerate(limits.items())])
    at_risk = marked.where(F.col(index) > min(limits.values())).select(
        F.explode(F.array_compact(groups)).alias("g"), key, ts, index)
    return (at_risk.groupBy("g.risk_group", key, "g.start_ts")
            .agg(F.max(ts).alias("end_ts"), F.count(F.lit(1)).alias("readings"), F.max(index).alias(f"peak_{index}"),
                 F.min(F.struct(-F.col(index), F.col(ts).alias("at")))["at"].alias("peak_ts")))
