"""Find when a station's level shifted against its neighbours'.

Each day, a station's median is compared with the median of the stations around it.  Weather and
season move both, so the logarithm of their ratio stays level until the sensor drifts, is moved
or is replaced.  Its days are cut into periods where the squared deviations from each period's
mean, plus a price per cut, are least.  The price follows from the day-to-day noise.

A station has one value per day, so the search over cuts, which needs a station's days in order,
runs as one small task per station.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.frames import written
from airshed.operators.quantiles import group_quantiles
from airshed.operators.spatial import ID, station_distances

MIN_DAYS = 14
PRICE = 5.0
PERIODS = "station_id string, period int, first_date date, last_date date, days bigint, ratio double"


def daily_ratios(clean: DataFrame, stations: DataFrame, value: str = "pm25", max_km: float = 25.0,
                 bound: DataFrame | None = None) -> DataFrame:
    """(station_id, date, x): the logarithm of a station's daily median over that of its neighbours.

    Days on which either is missing or not above 0 are left out.
    """
    days = group_quantiles(clean.join(stations.select(ID), ID, "left_semi").withColumn("date", F.to_date("ts")),
                           [ID, "date"], value, [0.5], ["level"], bound=bound).select(ID, "date", "level")
    days = written(days, "daily-levels")  # one row per station and day, read several times below
    pairs = station_distances(stations, max_km=max_km)
    near = pairs.select(F.explode(F.array(F.struct(F.col("station_a").alias(ID), F.col("station_b").alias("other")),
                                          F.struct(F.col("station_b").alias(ID), F.col("station_a").alias("other")))).alias("p")).select("p.*")
    around = near.join(days.select(F.col(ID).alias("other"), "date", F.col("level").alias("theirs")), "other")
    reference = group_quantiles(around, [ID, "date"], "theirs", [0.5], ["reference"], bound=bound).select(ID, "date", "reference")
    return days.join(reference, [ID, "date"]).where("level > 0 AND reference > 0") \
        .select(ID, "date", F.log(F.col("level") / F.col("reference")).alias("x"))


def cut_levels(x: np.ndarray, min_days: int = MIN_DAYS, price: float = PRICE) -> list[int]:
    """Where the periods of a series start, the first at 0; of equally good cuts the fewest."""
    n = len(x)
    if n < 2 * min_days:
        return [0]
    per_cut = price * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    x = x - x.mean()
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    slack = 1e-12 * (1 + squares[-1])  # totals this close are equal but for rounding
    best, cuts, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best[0], cuts[0] = -per_cut, -1
    for end in range(min_days, n + 1):
        first = np.arange(0, end - min_days + 1)
        inside = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = best[first] + per_cut + np.maximum(inside, 0)
        equal = first[total <= total.min() + slack]
        start[end] = equal[np.argmin(cuts[equal])]
        best[end], cuts[end] = total[start[end]], cuts[start[end]] + 1
    out, at = [], n
    while at > 0:
        at = int(start[at])
        out.append(at)
    return out[::-1]


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    x, dates = days["x"].to_numpy(float), days["date"].to_numpy()
    starts = cut_levels(x)
    return pd.DataFrame([(days["station_id"].iloc[0], k, dates[a], dates[b - 1], b - a, float(np.exp(x[a:b].mean())))
                         for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(x)]), 1)],
                        columns=["station_id", "period", "first_date", "last_date", "days", "ratio"])


def level_periods(ratios: DataFrame) -> DataFrame:
    """(station_id, period, first_date, last_date, days, ratio); a change of ``ratio`` is a shift."""
    return ratios.groupBy(ID).applyInPandas(_periods, PERIODS)
