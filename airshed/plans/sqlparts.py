"""Reusable SQL fragments for the reference SQL of the jobs (DuckDB dialect).

The reference SQL states each job's result directly over the landed tables,
as an independent check of the DataFrame plans in the tests.
"""

from __future__ import annotations

from airshed.schema import MEASURES, checked_pollutants

CHECKED = checked_pollutants(MEASURES)


def _clean_value(c: str) -> str:
    return f"CASE WHEN {c} < 0 THEN NULL ELSE {c} END AS {c}" if c in CHECKED else c


# Clean readings: first arrival per (station_id, ts) among rows with a time,
# negative pollutant values nulled.
CLEAN_CTE = (
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY seq) AS _rn "
    "FROM aq_readings WHERE ts IS NOT NULL), "
    "clean AS (SELECT seq, station_id, ts, " + ", ".join(_clean_value(c) for c in MEASURES)
    + ", aqi_bucket FROM ranked WHERE _rn = 1), "
    "series AS (SELECT * FROM clean WHERE station_id IS NOT NULL)"
)

# Deduplicated rows before negative values are nulled.
DEDUP_CTE = (
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY seq) AS _rn "
    "FROM aq_readings WHERE ts IS NOT NULL), deduped AS (SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1)"
)

# Positions of the series rows and, per value column, the nearest non-null
# positions and values at or before and at or after each row.
def anchors_cte(columns, source: str = "series") -> str:
    parts = ["row_number() OVER (PARTITION BY station_id ORDER BY ts) AS pos",
             "count(*) OVER (PARTITION BY station_id) AS len"]
    pos = f"pos_{source}"
    inner = f"{pos} AS (SELECT *, " + ", ".join(parts) + f" FROM {source})"
    cols = []
    for c in columns:
        before = "PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        after = "PARTITION BY station_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
        cols += [f"max(CASE WHEN {c} IS NOT NULL THEN pos END) OVER ({before}) AS p_{c}",
                 f"last_value({c} IGNORE NULLS) OVER ({before}) AS vp_{c}",
                 f"min(CASE WHEN {c} IS NOT NULL THEN pos END) OVER ({after}) AS q_{c}",
                 f"first_value({c} IGNORE NULLS) OVER ({after}) AS vq_{c}"]
    return inner + f", anchored AS (SELECT *, " + ", ".join(cols) + f" FROM {pos})"


def gap_runs_cte(value: str = "pm25") -> str:
    """One row per maximal run of nulls of ``value`` per station."""
    return (CLEAN_CTE + ", " + anchors_cte([value]) + ", "
            f"runs AS (SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS length "
            f"FROM anchored WHERE {value} IS NULL GROUP BY station_id, coalesce(p_{value}, 0))")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2 * 6371.0088 * asin(least(1.0, sqrt({a}))))"


# Valid registry ids: exactly one row, coordinates present and in range.
VALID_CTE = (
    "valid AS (SELECT station_id, any_value(station_name) AS station_name, any_value(city) AS city, "
    "any_value(state) AS state, any_value(latitude) AS latitude, any_value(longitude) AS longitude "
    "FROM stations GROUP BY station_id HAVING count(*) = 1 AND count(*) FILTER (WHERE latitude IS NULL "
    "OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180) = 0)"
)
