"""Highest readings, the rows around them, and hand-flagged events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.frames import join_small

PEAK_POLLUTANTS = ["pm25", "pm10", "no", "no2", "nox", "nh3", "co", "so2", "o3"]


def top_readings(series: DataFrame, value: str = "pm25", k: int = 10, key: str = "station_id",
                 ts: str = "ts", columns=tuple(PEAK_POLLUTANTS)) -> DataFrame:
    """The k largest values; ties to the smaller station, then the earlier time.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by
    one merge of k rows per partition.
    """
    order = [F.col(value).desc(), F.col(key).asc(), F.col(ts).asc()]
    top = series.where(F.col(value).isNotNull()).select(key, ts, *columns).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, ts, *columns)


def peak_context(series: DataFrame, peaks: DataFrame, hours: int = 3, value: str = "pm25",
                 key: str = "station_id", ts: str = "ts") -> DataFrame:
    """Rows of the peak's station within +-hours of the peak, ends included.

    The peaks table has k rows, so it is broadcast and the join is an
    equi-join on the station with a range condition on time.
    """
    p = peaks.select(F.col("rank").alias("peak_rank"), F.col(key).alias("_pk"), F.col(ts).alias("_pts"))
    lo = F.col("_pts") - F.expr(f"INTERVAL {int(hours)} HOURS")
    hi = F.col("_pts") + F.expr(f"INTERVAL {int(hours)} HOURS")
    cond = (F.col(key) == F.col("_pk")) & (F.col(ts) >= lo) & (F.col(ts) <= hi)
    return series.join(F.broadcast(p), cond, "inner").select("peak_rank", key, ts, value)


def flag_events(series: DataFrame, events: DataFrame, value: str = "pm25", key: str = "station_id",
                ts: str = "ts", flag: str | None = None, columns=None) -> DataFrame:
    """0/1 flag for rows listed in ``events``; repeats in the list flag once.

    ``columns`` are the value columns carried along (``value`` by default).
    """
    name = flag or f"{value}_outlier_flag"
    carried = [value] if columns is None else list(columns)
    ev = events.select(key, ts).where(F.col(key).isNotNull() & F.col(ts).isNotNull()) \
        .distinct().withColumn("_hit", F.lit(1))
    joined = join_small(series.select("seq", key, ts, *carried), ev, [key, ts], "left")
    return joined.select("seq", key, ts, *carried,
                         F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias(name))


def flag_counts(flagged: DataFrame, flag: str = "pm25_outlier_flag") -> DataFrame:
    return flagged.groupBy(flag).agg(F.count(F.lit(1)).alias("rows"))
