"""Linear interpolation by row position within each station's series.

For a null at position i between the nearest non-null rows p < i < q with
values vp and vq, the filled value is vp + (vq - vp) * (i - p) / (q - p).
Edges (no anchor on one side) are never filled.  Two eligibility rules:

* ``limit``: fill where i - p <= limit, so the first ``limit`` nulls of every
  interior gap are filled however long the gap is;
* ``max_gap``: fill a whole gap when it has at most ``max_gap`` nulls
  (q - p - 1 <= max_gap) and leave longer gaps untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.sequence import series_positions
from airshed.schema import FORECAST_POLLUTANTS


def _filled(c: str, limit: int | None, max_gap: int | None) -> Column:
    i = F.col("_pos")
    p, q = F.col(f"_prev_pos__{c}"), F.col(f"_next_pos__{c}")
    vp, vq = F.col(f"_prev_val__{c}"), F.col(f"_next_val__{c}")
    interior = F.col(c).isNull() & p.isNotNull() & q.isNotNull()
    ok = interior
    if limit is not None:
        ok = ok & (i - p <= limit)
    if max_gap is not None:
        ok = ok & (q - p - 1 <= max_gap)
    value = vp + (vq - vp) * (i - p) / (q - p)
    return F.when(ok, value).otherwise(F.col(c))


def interpolate(series: DataFrame, columns, *, limit: int | None = None,
                max_gap: int | None = None, key: str = "station_id", ts: str = "ts",
                keep: tuple[str, ...] = ("seq",), suffix: str = "",
                rows_per_chunk: int | None = None,
                sizing: DataFrame | None = None) -> DataFrame:
    """Fill each column independently; with no suffix the columns are replaced."""
    cols = list(columns)
    base = series.select(*keep, key, ts, *cols)
    s = series_positions(base, key, ts, anchors=cols, rows_per_chunk=rows_per_chunk, sizing=sizing)
    out = [F.col(k) for k in keep] + [F.col(key), F.col(ts)]
    if suffix:
        out += [F.col(c) for c in cols] + [_filled(c, limit, max_gap).alias(c + suffix) for c in cols]
    else:
        out += [_filled(c, limit, max_gap).alias(c) for c in cols]
    return s.select(*out)


def interpolate_limited(series: DataFrame, value: str = "pm25", limit: int = 3, **kw) -> DataFrame:
    return interpolate(series, [value], limit=limit, suffix="_filled", **kw)


def interpolate_short_gaps(series: DataFrame, value: str = "pm25", max_gap: int = 6, **kw) -> DataFrame:
    return interpolate(series, [value], max_gap=max_gap, suffix="_filled", **kw)


def interpolate_columns(series: DataFrame, columns=tuple(FORECAST_POLLUTANTS), limit: int = 6,
                        **kw) -> DataFrame:
    return interpolate(series, columns, limit=limit, **kw)


def fill_report(series: DataFrame, value: str = "pm25", max_gap: int = 6, key: str = "station_id",
                ts: str = "ts", rows_per_chunk: int | None = None,
                sizing: DataFrame | None = None) -> DataFrame:
    """Missing values before and after short-gap filling, and rows in short gaps.

    Short-gap rows include gaps at a series' edges, which cannot be filled.
    """
    s = series_positions(series.select(key, ts, value), key, ts, anchors=[value],
                         rows_per_chunk=rows_per_chunk, sizing=sizing)
    prev = F.coalesce(F.col(f"_prev_pos__{value}"), F.lit(0))
    nxt = F.coalesce(F.col(f"_next_pos__{value}"), F.col("_len") + 1)
    missing = F.col(value).isNull()
    filled = _filled(value, None, max_gap)
    row = s.agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(missing).alias("missing_before"),
                F.count_if(missing & (nxt - prev - 1 <= max_gap)).alias("short_gap_rows"),
                F.count_if(filled.isNull()).alias("missing_after"))
    return row.select("rows", "missing_before", "short_gap_rows", "missing_after",
                      (F.col("missing_before") - F.col("missing_after")).alias("filled"),
                      F.try_divide(F.col("missing_after") * 100.0, F.col("rows")).alias("pct_missing_after"))
