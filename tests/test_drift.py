"""Level shifts against a plain search, planted shifts, and daily medians computed by hand."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from statistics import median

import numpy as np
import pytest

from airshed.operators.drift import cut_levels, daily_ratios, level_periods
from airshed.operators.spatial import valid_stations


def plain_cuts(x, least):
    n = len(x)
    if n < 2 * least:
        return [0]
    price = 5 * sum((a - b) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2 * math.log(n)

    @cache
    def spread(a, b):
        m = math.fsum(x[a:b]) / (b - a)
        return math.fsum((v - m) ** 2 for v in x[a:b])

    @cache
    def best(start):
        options = [(round(spread(start, n), 9), 0, [])]
        options += [(round(spread(start, k) + price + rest, 9), cuts + 1, [k, *more])
                    for k in range(start + least, n - least + 1) for rest, cuts, more in [best(k)]]
        return min(options)

    return [0, *best(0)[2]]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_match_a_plain_search(seed):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.normal(m, 0.2, rng.integers(3, 25)) for m in rng.normal(0, 0.6, 4)])
    assert cut_levels(x, 5) == plain_cuts(x.tolist(), 5)


def test_level_and_short_series_are_one_period():
    assert cut_levels(np.full(200, 0.37)) == [0] and cut_levels(np.arange(27.0)) == [0] and cut_levels(np.zeros(1)) == [0]
    assert cut_levels(np.repeat([0.0, 1.0], 14)) == [0, 14]


def test_planted_shift_is_found_and_untouched_stations_stay_whole(spark):
    """Four invented stations share the weather; one reads 40 percent high from day 60 on; another stands far away."""
    rng, start, rows = np.random.default_rng(1), datetime(2023, 1, 1), []
    for d in range(120):
        weather = 60 * math.exp(rng.normal(0, 0.5))
        for k, s in enumerate("abcde"):
            for h in range(3):
                rows.append((s, start + timedelta(days=d, hours=h), float(weather * math.exp(rng.normal(0, 0.1)) * (1.4 if s == "b" and d >= 60 else 1))))
    clean = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, pm25 double")
    places = spark.createDataFrame([(s, 10.0 + k / 100 + 5 * (s == "e"), 20.0) for k, s in enumerate("abcde")], "station_id string, latitude double, longitude double")
    found = defaultdict(list)
    for r in level_periods(daily_ratios(clean, places)).orderBy("station_id", "period").collect():
        found[r.station_id].append(r)
    assert set(found) == set("abcd") and [len(found[s]) for s in "acd"] == [1, 1, 1]
    assert [r.first_date for r in found["b"]] == [date(2023, 1, 1), date(2023, 3, 2)]
    assert abs(found["b"][1].ratio / found["b"][0].ratio - 1.4) < 0.1
