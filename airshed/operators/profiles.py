"""Station statistics, time profiles and correlations of the clean readings.

Every statistic is one aggregate that Spark computes partially per partition
and merges.  Exact quantiles use ``percentile``, whose buffer holds one entry
per distinct value of the group; measures are recorded at fixed precision, so
that buffer is bounded by the value range rather than by the row count.
``approx_station_quantiles`` gives a fixed-size sketch for any data.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.stats import ols_intercept, ols_slope, pearson, round_half_even, sample_std
from airshed.functions.timecols import calendar_columns, day_name, day_of_week, month_name
from airshed.operators.quantiles import needs_rank, row_limit, with_quantiles
from airshed.schema import MEASURES


def calendar_features(series: DataFrame, ts: str = "ts") -> DataFrame:
    return series.select("seq", "station_id", ts, *calendar_columns(F.col(ts)))


def station_coverage(series: DataFrame, value: str = "pm25", key: str = "station_id",
                     ts: str = "ts") -> DataFrame:
    return series.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        (F.count_if(F.col(value).isNull()) * 100.0 / F.count(F.lit(1))).alias(f"{value}_missing_pct"))


def station_summary(series: DataFrame, value: str = "pm25", key: str = "station_id",
                    small_rows: int | None = None, bound: DataFrame | None = None) -> DataFrame:
    """Non-null count, mean, exact median, max and min per station."""
    x = F.col(value)
    cols = ["observation_count", f"mean_{value}", f"median_{value}", f"max_{value}", f"min_{value}"]
    base = [F.count(x).alias("observation_count"), F.avg(x).alias(f"mean_{value}")]
    rest = [F.max(x).alias(f"max_{value}"), F.min(x).alias(f"min_{value}")]
    if not needs_rank(series, small_rows, bound):
        return series.groupBy(key).agg(*base, F.percentile(x, 0.5).alias(f"median_{value}"), *rest)
    stats = series.groupBy(key).agg(*base, *rest)
    return with_quantiles(stats, series, [key], value, [0.5], [f"median_{value}"]).select(key, *cols)


def station_stats(series: DataFrame, value: str = "pm25", key: str = "station_id",
                  small_rows: int | None = None, bound: DataFrame | None = None) -> DataFrame:
    """Count, mean, median, sample deviation, min and max, rounded half-even to 2 places."""
    x = F.col(value)
    aggs = [F.count(x).alias("count"), F.avg(x).alias("mean"), sample_std(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max")]
    if not needs_rank(series, small_rows, bound):
        per = series.groupBy(key).agg(*aggs, F.percentile(x, 0.5).alias("median"))
    else:
        per = with_quantiles(series.groupBy(key).agg(*aggs), series, [key], value, [0.5], ["median"])
    return per.select(key, "count", *[round_half_even(F.col(c)).alias(c)
                                      for c in ["mean", "median", "std", "min", "max"]])


def _describe_aggs(x, prefix="", exact: bool = True):
    aggs = [F.count(x).alias(prefix + "count"), F.avg(x).alias(prefix + "mean"),
            sample_std(x).alias(prefix + "std"), F.min(x).alias(prefix + "min"), F.max(x).alias(prefix + "max")]
    if exact:
        aggs.append(F.percentile(x, [0.25, 0.5, 0.75]).alias(prefix + "q"))
    return aggs


_DESCRIBE = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _describe(df: DataFrame, keys, value: str, small_rows: int | None, bound: DataFrame | None) -> DataFrame:
    """Describe statistics of ``value`` per ``keys``, exact quantiles either way."""
    x = F.col(value).cast("double")
    if not needs_rank(df, small_rows, bound):
        per = df.groupBy(*keys).agg(*_describe_aggs(x))
        per = per.select(*keys, *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
                         "count", "mean", "std", "min", "max")
    else:
        per = with_quantiles(df.groupBy(*keys).agg(*_describe_aggs(x, exact=False)), df, keys, value,
                             [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return per.select(*keys, *_DESCRIBE)


def _long(df: DataFrame, entries) -> DataFrame:
    """One row per input row and entry: entries are (key, column, ...) structs."""
    return df.select(F.inline(F.array(*entries)))


def describe_columns(series: DataFrame, columns=tuple(MEASURES), small_rows: int | None = None,
                     bound: DataFrame | None = None) -> DataFrame:
    """Describe statistics of each column.

    Each row is unpivoted to (column, value) inside its task and grouped by
    column; aggregates are combined map-side, and large inputs take the
    rank-based exact quantiles, so no column's values meet in one task.
    """
    cols = list(columns)
    long = _long(series, [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                          for c in cols])
    # The unpivoted frame has len(cols) rows per input row.
    return _describe(long, ["column_name"], "v", row_limit(series, small_rows) // max(len(cols), 1),
                     bound if bound is not None else series)


def describe_by_station(series: DataFrame, value: str = "pm25", key: str = "station_id",
                        small_rows: int | None = None, bound: DataFrame | None = None) -> DataFrame:
    return _describe(series, [key], value, small_rows, bound)


def approx_station_quantiles(series: DataFrame, value: str = "pm25", key: str = "station_id",
                             accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile from a mergeable sketch of fixed size per group.

    With ``accuracy`` a, the rank error is at most n / a, so the default keeps
    every answer within 0.01% of n of its exact rank.
    """
    x = F.col(value)
    q = F.percentile_approx(x, [0.25, 0.5, 0.75, 0.9], accuracy)
    per = series.groupBy(key).agg(F.count(x).alias("n"), q.alias("q"))
    return per.select(key, "n", *[F.when(F.col("n") > 0, F.col("q")[i]).alias(name)
                                  for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def network_mean(series: DataFrame, value: str = "pm25", ts: str = "ts", key: str = "station_id") -> DataFrame:
    """Mean across stations at each time; clean series hold one row per
    (station, time), so the row count is the number of stations."""
    return series.groupBy(ts).agg(F.avg(value).alias(f"mean_{value}"),
                                  F.count(F.lit(1)).alias("stations"))


def hourly_profile(series: DataFrame, value: str = "pm25", ts: str = "ts") -> DataFrame:
    return series.groupBy(F.hour(ts).alias("hour")).agg(
        F.avg(value).alias(f"mean_{value}"), F.count(F.col(value)).alias("values"))


def weekday_profile(series: DataFrame, value: str = "pm25", ts: str = "ts") -> DataFrame:
    return series.groupBy(day_of_week(F.col(ts)).alias("day_of_week")).agg(
        F.min(day_name(F.col(ts))).alias("day_name"), F.avg(value).alias(f"mean_{value}"))


def monthly_profile(series: DataFrame, value: str = "pm25", ts: str = "ts") -> DataFrame:
    """Mean by calendar month, years pooled, with the row-weighted overall mean."""
    per = series.groupBy(F.month(ts).alias("month")).agg(
        F.min(month_name(F.col(ts))).alias("month_name"),
        F.avg(value).alias(f"mean_{value}"), F.sum(value).alias("_sum"),
        F.count(F.col(value)).alias("_n"))
    overall = F.try_divide(F.sum("_sum").over(_all()), F.sum("_n").over(_all()))
    return per.select("month", "month_name", f"mean_{value}", overall.alias(f"overall_mean_{value}"))


def _all():
    from pyspark.sql import Window
    return Window.partitionBy()


def month_hour_matrix(series: DataFrame, value: str = "pm25", ts: str = "ts") -> DataFrame:
    """Month rows by hour columns h00-h23 of the mean; empty cells are null."""
    cells = series.groupBy(F.month(ts).alias("month"), F.hour(ts).alias("_h")).agg(
        F.avg(value).alias("_m"))
    wide = cells.groupBy("month").pivot("_h", list(range(24))).agg(F.first("_m"))
    return wide.select("month", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


def weekend_contrast(series: DataFrame, value: str = "pm25", ts: str = "ts") -> DataFrame:
    dow = day_of_week(F.col(ts))
    return series.agg(F.avg(F.when(dow < 5, F.col(value))).alias("weekday_mean"),
                      F.avg(F.when(dow >= 5, F.col(value))).alias("weekend_mean"))


def peak_hours(series: DataFrame, value: str = "pm25", ts: str = "ts") -> DataFrame:
    """Hours of the highest and lowest mean; ties to the smaller hour."""
    prof = hourly_profile(series, value, ts).where(F.col(f"mean_{value}").isNotNull())
    m = F.col(f"mean_{value}")
    hi = F.min(F.struct((-m).alias("k"), F.col("hour").alias("h"), m.alias("m")))
    lo = F.min(F.struct(m.alias("k"), F.col("hour").alias("h"), m.alias("m")))
    row = prof.agg(hi.alias("hi"), lo.alias("lo"))
    return row.select(F.col("hi.h").alias("max_hour"), F.col("hi.m").alias("max_mean"),
                      F.col("lo.h").alias("min_hour"), F.col("lo.m").alias("min_mean"))


def _pair_stats(df: DataFrame, pairs) -> DataFrame:
    """Correlation, row count, slope and intercept per (x, y) pair in one aggregate.

    Rows are unpivoted to one (pair, x, y) entry per pair and grouped by pair;
    the regression aggregates drop an entry when x or y is null, which is
    pairwise deletion.
    """
    long = _long(df, [F.struct(F.lit(i).alias("_k"), F.col(x).cast("double").alias("x"),
                               F.col(y).cast("double").alias("y")) for i, (x, y) in enumerate(pairs)])
    x, y = F.col("x"), F.col("y")
    return long.groupBy("_k").agg(pearson(x, y).alias("corr"), F.regr_count(y, x).alias("n"),
                                  ols_slope(x, y).alias("slope"), ols_intercept(x, y).alias("intercept"))


def corr_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson matrix with pairwise null deletion, computed for unordered pairs
    and mirrored, so it is exactly symmetric; the diagonal is 1 where defined."""
    cols = list(columns)
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    stats = _pair_stats(df, [(cols[i], cols[j]) for i, j in pairs])
    cells = []
    for k, (i, j) in enumerate(pairs):
        cells.append((k, cols[i], cols[j], i == j))
        if i != j:
            cells.append((k, cols[j], cols[i], False))
    spark = df.sparkSession
    layout = spark.createDataFrame(cells, "_k int, column_a string, column_b string, _diag boolean")
    out = F.broadcast(layout).join(stats, "_k")
    corr = F.when(F.col("_diag"), F.when(F.col("corr").isNotNull(), F.lit(1.0))).otherwise(F.col("corr"))
    return out.select("column_a", "column_b", corr.alias("corr"), F.col("n").cast("bigint").alias("pairs"))


def corr_with_target(df: DataFrame, target: str, columns) -> DataFrame:
    """Correlation of each column with the target, ranked descending, nulls last."""
    cols = list(columns)
    stats = _pair_stats(df, [(c, target) for c in cols])
    names = df.sparkSession.createDataFrame([(i, c, c == target) for i, c in enumerate(cols)],
                                            "_k int, column_name string, _self boolean")
    corr = F.when(F.col("_self"), F.when(F.col("corr").isNotNull(), F.lit(1.0))).otherwise(F.col("corr"))
    out = F.broadcast(names).join(stats, "_k").select("column_name", corr.alias("corr"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name").asc())
    return out.withColumn("rank", F.row_number().over(w))


def linear_trend(df: DataFrame, target: str, xs) -> DataFrame:
    """Least-squares line target = intercept + slope * x for each x."""
    xs = list(xs)
    stats = _pair_stats(df, [(x, target) for x in xs])
    names = df.sparkSession.createDataFrame(list(enumerate(xs)), "_k int, x string")
    ok = (F.col("n") >= 2) & F.col("slope").isNotNull()
    return F.broadcast(names).join(stats, "_k").select(
        "x", F.col("n").cast("bigint").alias("n"), F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"))
