"""Gaps in station series: annotation, runs of missing values, histograms, cadence.

Positions count rows, not hours: a missing hour is no gap, a null value is.
A gap's identity is the position of the last present row before it (0 for a
gap at the start), so gaps are grouped with an ordinary aggregate that Spark
combines map-side, however long a gap is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.stats import sample_std
from airshed.functions.timecols import epoch_micros
from airshed.operators.quantiles import needs_rank, with_quantiles
from airshed.operators.sequence import series_positions
from airshed.schema import GAP_POLLUTANTS


def _gap_bounds(c: str):
    prev = F.coalesce(F.col(f"_prev_pos__{c}"), F.lit(0))
    nxt = F.coalesce(F.col(f"_next_pos__{c}"), F.col("_len") + 1)
    return prev, nxt


def annotate_gaps(series: DataFrame, value: str = "pm25", key: str = "station_id",
                  ts: str = "ts", rows_per_chunk: int | None = None,
                  sizing: DataFrame | None = None) -> DataFrame:
    """Missing flag, run number (present and missing runs alike) and gap length."""
    base = series.select("seq", key, ts, value)
    s = series_positions(base, key, ts, anchors=[value],
                         runs=[("missing", F.col(value).isNull())],
                         rows_per_chunk=rows_per_chunk, sizing=sizing)
    prev, nxt = _gap_bounds(value)
    missing = F.col(value).isNull()
    return s.select("seq", key, ts, value, missing.alias("is_missing"),
                    F.col("_run__missing").alias("run_id"),
                    F.when(missing, nxt - prev - 1).otherwise(0).cast("bigint").alias("gap_length"))


def missing_runs(series: DataFrame, value: str = "pm25", key: str = "station_id",
                 ts: str = "ts", rows_per_chunk: int | None = None,
                 sizing: DataFrame | None = None) -> DataFrame:
    """One row per maximal run of nulls, edge runs included: start, end, length."""
    s = series_positions(series.select(key, ts, value), key, ts, anchors=[value],
                         rows_per_chunk=rows_per_chunk, sizing=sizing)
    prev, _ = _gap_bounds(value)
    return (s.where(F.col(value).isNull())
            .groupBy(key, prev.alias("_gap"))
            .agg(F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
                 F.count(F.lit(1)).alias("length"))
            .select(key, "start_ts", "end_ts", "length"))


def gap_histogram(runs: DataFrame) -> DataFrame:
    return runs.groupBy("length").agg(F.count(F.lit(1)).alias("gaps"))


def length_summary(df: DataFrame, col: str, small_rows: int | None = None,
                   bound: DataFrame | None = None) -> DataFrame:
    """count, mean, sample std, min, exact linear quartiles and max of one column."""
    x = F.col(col).cast("double")
    base = [F.count(x).alias("count"), F.avg(x).alias("mean"), sample_std(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max")]
    out = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    if not needs_rank(df, small_rows, bound):
        row = df.agg(*base, F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"))
        row = row.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])
        return row.select(*out)
    return with_quantiles(df.agg(*base), df, [], col, [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).select(*out)


def gap_stats(runs: DataFrame, small_rows: int | None = None, bound: DataFrame | None = None) -> DataFrame:
    """Describe statistics of gap lengths over all stations.

    ``bound`` may be the readings: a series never has more gaps than rows.
    """
    return length_summary(runs, "length", small_rows, bound)


def longest_gaps(runs: DataFrame, k: int = 20, key: str = "station_id") -> DataFrame:
    """The k longest gaps; ties to the smaller station, then the earlier start."""
    order = [F.col("length").desc(), F.col(key).asc(), F.col("start_ts").asc()]
    top = runs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      key, "start_ts", "end_ts", "length")


def pollutant_gaps(series: DataFrame, columns=tuple(GAP_POLLUTANTS), key: str = "station_id",
                   ts: str = "ts", rows_per_chunk: int | None = None,
                   sizing: DataFrame | None = None) -> DataFrame:
    """Per station and pollutant: nulls, number of null runs, longest run (0 if none).

    Only whether a value is there matters, so no value leaves the task that read it.
    """
    cols = list(columns)
    present = [F.when(F.col(c).isNotNull(), F.lit(True)).alias(c) for c in cols]
    s = series_positions(series.select(key, ts, *present), key, ts, anchors=cols,
                         rows_per_chunk=rows_per_chunk, sizing=sizing)
    aggs = []
    for c in cols:
        prev, nxt = _gap_bounds(c)
        missing = F.col(c).isNull()
        aggs += [F.count_if(missing).alias(f"_m__{c}"),
                 F.count_if(missing & (prev == F.col("_pos") - 1)).alias(f"_g__{c}"),
                 F.coalesce(F.max(F.when(missing, nxt - prev - 1)), F.lit(0)).alias(f"_l__{c}")]
    per = s.groupBy(key).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("pollutant"),
                        F.col(f"_m__{c}").cast("bigint").alias("missing_values"),
                        F.col(f"_g__{c}").cast("bigint").alias("gaps"),
                        F.col(f"_l__{c}").cast("bigint").alias("largest_gap")) for c in cols]
    return per.select(key, F.inline(F.array(*entries)))


def cadence_histogram(series: DataFrame, k: int = 5, key: str = "station_id", ts: str = "ts",
                      rows_per_chunk: int | None = None,
                      sizing: DataFrame | None = None) -> DataFrame:
    """Per station, the k most frequent steps between consecutive times, in seconds.

    Steps are counted with a map-side combined aggregate; only the small
    (station, step) table is ranked.
    """
    s = series_positions(series.select(key, ts), key, ts, lags=[(ts, 1)],
                         rows_per_chunk=rows_per_chunk, sizing=sizing)
    step = F.floor((epoch_micros(F.col(ts)) - epoch_micros(F.col(f"_lag1__{ts}"))) / 1_000_000)
    counts = (s.where(F.col(f"_lag1__{ts}").isNotNull())
              .groupBy(key, step.cast("bigint").alias("step_seconds"))
              .agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy(key).orderBy(F.col("occurrences").desc(), F.col("step_seconds").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(key, "rank", "step_seconds", "occurrences"))
