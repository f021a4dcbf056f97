"""Quantiles over moving periods from one stored summary per station and day.

A summary is a KLL sketch of the day's values.  Sketches merge, so any period is answered from
its days' summaries without reading the readings again, and new days need no earlier reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The sketch's size.  Ranks are off by about 0.25 percent of the values at most; fewer values are kept whole.
SKETCH_K = 2048


def daily_summaries(clean: DataFrame, value: str = "pm25") -> DataFrame:
    """(station_id, date, n, sketch) for every day with a reading; ``sketch`` is null where ``n`` is 0."""
    return clean.groupBy("station_id", F.to_date("ts").alias("date")).agg(
        F.count(value).alias("n"), F.kll_sketch_agg_double(value, SKETCH_K).alias("sketch")) \
        .withColumn("sketch", F.when(F.col("n") > 0, F.col("sketch")))


def period_quantiles(summaries: DataFrame, days: int = 30, quantiles: dict[str, float] | None = None) -> DataFrame:
    """Per station and date with a summary, quantiles over that date and the ``days - 1`` before it.

    Each is one of the period's values.  All are null when the period has none.
    """
    quantiles = quantiles or {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    period = Window.partitionBy("station_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    merged = summaries.select("station_id", "date", F.sum("n").over(period).alias("n"),
                              F.kll_merge_agg_double("sketch", SKETCH_K).over(period).alias("_all"))
    known = F.when(F.col("n") > 0, F.col("_all"))
    return merged.select("station_id", "date", "n", *[F.kll_sketch_get_quantile_double(known, F.lit(q)).alias(name) for name, q in quantiles.items()])
