"""Weather integration: date range, wall-clock join, look-ahead targets, reports.

The weather series is one row per hour for one point, so it is small next to
the readings; it is broadcast after its row count is checked and otherwise
joined by sort-merge.  Readings never move for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.frames import join_small, one_row
from airshed.operators.sequence import series_positions
from airshed.schema import WEATHER_MEASURES

HORIZONS = (1, 3, 6)


def reading_keys(raw: DataFrame, key: str = "station_id", ts: str = "ts") -> DataFrame:
    """(station, time) of raw rows that survive cleaning, repeats included.

    Cleaning keeps exactly one row per such key, so the distinct times and the
    time range of the clean readings equal those of these keys; a scan of two
    columns answers them without de-duplicating whole rows.
    """
    return raw.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts)


def date_bounds(keys: DataFrame, ts: str = "ts") -> DataFrame:
    return keys.agg(F.date_format(F.min(ts), "yyyy-MM-dd").alias("start_date"),
                    F.date_format(F.max(ts), "yyyy-MM-dd").alias("end_date"))


def restrict_weather(weather: DataFrame, keys: DataFrame, ts: str = "ts") -> DataFrame:
    """Weather rows whose date lies within the readings' first and last date."""
    b = keys.agg(F.to_date(F.min(ts)).alias("lo"), F.to_date(F.max(ts)).alias("hi"))
    day = F.to_date(F.col(ts))
    return weather.where((day >= b.select("lo").scalar()) & (day <= b.select("hi").scalar()))


def join_weather(readings: DataFrame, weather: DataFrame, ts: str = "ts",
                 bound: DataFrame | None = None) -> DataFrame:
    """Left join on exact wall-clock time; repeated weather hours repeat rows.

    ``bound`` is the weather before any filter, counted for the broadcast check.
    """
    w = weather.select(ts, *WEATHER_MEASURES)
    joined = join_small(readings, w, ts, "left", bound=bound)
    return joined.select(*readings.columns, *WEATHER_MEASURES)


def forecast_targets(joined: DataFrame, value: str = "pm25", horizons=HORIZONS,
                     key: str = "station_id", ts: str = "ts",
                     tie_order=tuple(WEATHER_MEASURES),
                     rows_per_chunk: int | None = None,
                     sizing: DataFrame | None = None) -> DataFrame:
    """The value h rows later in the station's series (not h hours); null past the end.

    Rows of one station are ordered by time, then by the weather columns
    ascending with nulls first, so repeated weather hours have a fixed order.
    """
    s = series_positions(joined, key, ts, tie_order=tie_order,
                         leads=[(value, h) for h in horizons],
                         rows_per_chunk=rows_per_chunk, sizing=sizing)
    return s.select(*joined.columns,
                    *[F.col(f"_lead{h}__{value}").alias(f"{value}_t_plus_{h}") for h in horizons])


def weather_and_targets(readings: DataFrame, weather: DataFrame, value: str = "pm25", horizons=HORIZONS,
                        key: str = "station_id", ts: str = "ts", bound: DataFrame | None = None,
                        rows_per_chunk: int | None = None, sizing: DataFrame | None = None) -> DataFrame:
    """The result of ``forecast_targets`` over ``join_weather``, with the weather kept out of the sort by station.

    The weather rows of an hour are numbered in the order of their measures.  Readings
    carry that number through the sort, and get the measures afterwards.
    """
    order = Window.partitionBy(ts).orderBy(*[F.col(m).asc_nulls_first() for m in WEATHER_MEASURES])
    w = weather.where(F.col(ts).isNotNull()).select(ts, *WEATHER_MEASURES, F.row_number().over(order).alias("_copy"))
    bound = weather if bound is None else bound
    copies = join_small(readings, w.select(ts, "_copy"), ts, "left", bound=bound).select(*readings.columns, "_copy")
    ahead = forecast_targets(copies, value, horizons, key, ts, ("_copy",), rows_per_chunk, sizing)
    joined = join_small(ahead, w, [ts, "_copy"], "left", bound=bound)
    return joined.select(*readings.columns, *WEATHER_MEASURES, *[f"{value}_t_plus_{h}" for h in horizons])


def integration_report(master: DataFrame, readings: DataFrame, weather: DataFrame,
                       value: str = "pm25", horizons=HORIZONS) -> DataFrame:
    m = master.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count_if(F.col(f"{value}_t_plus_{h}").isNull()).alias(f"null_t_plus_{h}")
                     for h in horizons],
                   F.count_if(F.col("temperature").isNull()).alias("rows_without_weather"))
    r = readings.agg(F.count(F.lit(1)).alias("reading_rows"))
    w = weather.agg(F.count(F.lit(1)).alias("weather_rows"))
    row = one_row(m, r, w)
    return row.select("rows", F.lit(len(master.columns)).alias("columns"), "reading_rows",
                      "weather_rows", *[f"null_t_plus_{h}" for h in horizons], "rows_without_weather")


def timestamp_overlap(keys: DataFrame, weather: DataFrame, ts: str = "ts") -> DataFrame:
    reading_ts = keys.select(ts).distinct()
    weather_ts = weather.select(ts).where(F.col(ts).isNotNull()).distinct()
    a = reading_ts.agg(F.count(F.lit(1)).alias("reading_timestamps"))
    b = weather_ts.agg(F.count(F.lit(1)).alias("weather_timestamps"))
    c = reading_ts.join(weather_ts, ts, "left_semi").agg(F.count(F.lit(1)).alias("common_timestamps"))
    return one_row(a, b, c)


def weather_audit(weather: DataFrame, ts: str = "ts") -> DataFrame:
    return weather.agg(
        F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        (F.count(F.lit(1)) - F.count_distinct(F.col(ts))).alias("duplicate_timestamps"),
        *[F.count_if(F.col(m).isNull()).alias(f"null_{m}") for m in WEATHER_MEASURES])
