"""Station registry checks and great-circle neighbourhood features.

Neighbour search never forms a cross join.  Points are mapped to Cartesian
coordinates on the sphere and bucketed into cubes whose side is the search
radius; since a chord never exceeds its arc, every pair within the radius lies
in the same or an adjacent cube, so one side is replicated to the 27 cubes
around it and joined on the cube.  Stations with identical coordinates are
first collapsed into one weighted point, so a pile of co-located stations
costs one row, not all of its pairs.

The pair list of ``station_distances`` is quadratic by definition; it is cut
into hash blocks joined block pair by block pair so the work spreads evenly,
and ``max_km`` bounds it through the cube grid instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.frames import BROADCAST_ROW_LIMIT, join_small, one_row
from airshed.functions.geo import MAX_ARC_KM, haversine_km, unit_xyz
from airshed.session import work_dir

ID, LAT, LON = "station_id", "latitude", "longitude"
REGISTRY_COLUMNS = [ID, "station_name", "city", "state", LAT, LON]

# Most distances around the median that are looked at one by one.
MEDIAN_LISTED = 100_000


class MissingSpatialMetadataError(ValueError):
    """The registry is unusable for spatial work, or observed ids lack metadata."""


def _missing(lat: str = LAT, lon: str = LON) -> Column:
    return F.col(lat).isNull() | F.col(lon).isNull()


def _out_of_range(lat: str = LAT, lon: str = LON) -> Column:
    return F.coalesce(~F.col(lat).between(-90.0, 90.0), F.lit(False)) | \
        F.coalesce(~F.col(lon).between(-180.0, 180.0), F.lit(False))


def validate_stations(stations: DataFrame) -> DataFrame:
    """One row per (station_id, violation) with the number of offending rows."""
    per = stations.groupBy(ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_missing()).alias("_missing"),
        F.count_if(_out_of_range()).alias("_range"))
    entries = F.array(
        F.struct(F.lit("missing_coordinate").alias("violation"), F.col("_missing").alias("offending_rows")),
        F.struct(F.lit("coordinate_out_of_range").alias("violation"), F.col("_range").alias("offending_rows")),
        F.struct(F.lit("duplicate_id").alias("violation"),
                 F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0).alias("offending_rows")))
    return (per.select(ID, F.inline(entries))
            .where(F.col("offending_rows") > 0)
            .select(ID, "violation", F.col("offending_rows").cast("bigint").alias("offending_rows")))


def require_valid_registry(stations: DataFrame) -> DataFrame:
    """Strict check: raise when any id breaks a rule, else return the registry."""
    bad = validate_stations(stations).limit(20).collect()
    if bad:
        listed = ", ".join(f"{r[ID]}:{r['violation']}" for r in bad)
        raise MissingSpatialMetadataError(f"invalid station metadata: {listed}")
    return stations


def valid_stations(stations: DataFrame) -> DataFrame:
    """Registry rows of ids with exactly one row and in-range, non-null coordinates."""
    others = [c for c in stations.columns if c != ID]
    per = stations.groupBy(ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_missing() | _out_of_range()).alias("_bad"),
        F.first(F.struct(*others)).alias("_r"))
    return per.where((F.col("_rows") == 1) & (F.col("_bad") == 0)) \
        .select(ID, *[F.col(f"_r.{c}").alias(c) for c in others])


def match_stations(registry: DataFrame, observed_ids: DataFrame, strict: bool = False) -> DataFrame:
    """Registry rows of observed stations; strict mode raises on observed ids without metadata."""
    if strict:
        lost = observed_ids.join(registry.select(ID), ID, "left_anti").limit(20).collect()
        if lost:
            raise MissingSpatialMetadataError(
                "observed stations without metadata: " + ", ".join(str(r[ID]) for r in lost))
    return registry.join(observed_ids, ID, "left_semi")


def station_set_diff(observed_ids: DataFrame, registered_ids: DataFrame) -> DataFrame:
    """Ids in exactly one of the two sets, with which side they come from."""
    obs = observed_ids.select(ID).where(F.col(ID).isNotNull()).distinct()
    reg = registered_ids.select(ID).where(F.col(ID).isNotNull()).distinct()
    missing = obs.join(reg, ID, "left_anti").withColumn("status", F.lit("missing_metadata"))
    unobserved = reg.join(obs, ID, "left_anti").withColumn("status", F.lit("unobserved"))
    return missing.unionByName(unobserved)


# ---------------------------------------------------------------------------
# Points and the cube grid


def _points(valid: DataFrame) -> DataFrame:
    """Distinct coordinates with their station count and smallest id."""
    return valid.groupBy(LAT, LON).agg(F.count(F.lit(1)).alias("_w"), F.min(ID).alias("_min_id"))


def _with_cells(df: DataFrame, side_km: float) -> DataFrame:
    x, y, z = unit_xyz(F.col(LAT), F.col(LON))
    s = F.lit(float(side_km))
    return df.withColumns({"_cx": F.floor(x / s), "_cy": F.floor(y / s), "_cz": F.floor(z / s)})


def _neighbour_cells(df: DataFrame) -> DataFrame:
    """Replicate each row to the 27 cubes around its own."""
    shifts = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    cells = F.array(*[F.struct((F.col("_cx") + dx).alias("cx"), (F.col("_cy") + dy).alias("cy"),
                               (F.col("_cz") + dz).alias("cz")) for dx, dy, dz in shifts])
    return df.select("*", F.inline(cells)).drop("_cx", "_cy", "_cz") \
        .withColumnsRenamed({"cx": "_cx", "cy": "_cy", "cz": "_cz"})


def _point_pairs(a: DataFrame, b: DataFrame, radius_km: float, broadcast_a: bool = False) -> DataFrame:
    """Pairs of distinct points (a side, b side) within ``radius_km``, with distance.

    ``broadcast_a`` is set by callers that counted the a side and found it small.
    """
    side = max(float(radius_km), 0.001)
    left = _with_cells(a.select(LAT, LON), side).withColumnsRenamed({LAT: "_alat", LON: "_alon"})
    if broadcast_a:
        left = F.broadcast(left)
    right = _neighbour_cells(_with_cells(b, side)).withColumnsRenamed({LAT: "_blat", LON: "_blon"})
    d = haversine_km(F.col("_alat"), F.col("_alon"), F.col("_blat"), F.col("_blon"))
    pairs = left.join(right, ["_cx", "_cy", "_cz"], "inner") \
        .where(~((F.col("_alat") == F.col("_blat")) & (F.col("_alon") == F.col("_blon"))))
    return pairs.select("*", d.alias("_d")).where(F.col("_d") <= float(radius_km))


def points_within(a: DataFrame, b: DataFrame, radius_km: float) -> DataFrame:
    """(a_latitude, a_longitude, b_latitude, b_longitude, distance_km) of distinct coordinates within the radius.

    Equal coordinates are a pair at distance 0.  Null and out-of-range coordinates have no partner.
    """
    side = max(float(radius_km), 0.001)
    left, right = (_with_cells(df.where(~_missing() & ~_out_of_range()).select(LAT, LON).distinct(), side) for df in (a, b))
    left = left.withColumnsRenamed({LAT: "a_latitude", LON: "a_longitude"})
    right = _neighbour_cells(right).withColumnsRenamed({LAT: "b_latitude", LON: "b_longitude"})
    ends = ["a_latitude", "a_longitude", "b_latitude", "b_longitude"]
    return left.join(right, ["_cx", "_cy", "_cz"]).select(*ends, haversine_km(*map(F.col, ends)).alias("distance_km")) \
        .where(F.col("distance_km") <= float(radius_km))


def nearby_station_counts(valid: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Other valid stations within ``radius_km`` of each station (self excluded)."""
    if radius_km is None or radius_km < 0:
        raise ValueError("radius_km must be a non-negative number")
    pts = _points(valid)
    small = pts.count() <= BROADCAST_ROW_LIMIT
    near = _point_pairs(pts, pts, radius_km, small).groupBy("_alat", "_alon").agg(F.sum("_w").alias("_others"))
    per_point = pts.join(near.withColumnsRenamed({"_alat": LAT, "_alon": LON}), [LAT, LON], "left") \
        .select(LAT, LON, (F.col("_w") - 1 + F.coalesce(F.col("_others"), F.lit(0))).alias("_count"))
    out = join_small(valid.select(ID, LAT, LON), per_point, [LAT, LON], "inner")
    return out.select(ID, F.col("_count").cast("bigint").alias("nearby_station_count"),
                      F.lit(float(radius_km)).alias("radius_km"))


def nearest_station(valid: DataFrame, start_km: float | None = None, growth: float = 8.0) -> DataFrame:
    """Nearest other valid station and its distance; ties to the smaller id.

    Co-located stations answer each other at distance 0.  Lone points search
    the cube grid with a radius that grows by ``growth`` each round over the
    points still unresolved; a match within the radius is exact because no
    closer point can lie outside it.  Each round's answers (one row per newly
    resolved point) are checkpointed, which keeps the plan of the next round
    flat, and counted, which tells when every lone point is resolved.  Without ``start_km`` the first radius is the
    typical spacing of the registry: the square root of its bounding-box area
    per point.
    """
    work_dir(valid.sparkSession)
    pts = _points(valid)
    cols = [ID, LAT, LON]
    base = valid.select(*cols)
    mins = base.join(pts.select(LAT, LON, "_min_id"), [LAT, LON], "inner")
    second = mins.where(F.col(ID) != F.col("_min_id")).groupBy(LAT, LON) \
        .agg(F.min(ID).alias("_second_id"))
    info = pts.join(second, [LAT, LON], "left")

    lone = pts.where(F.col("_w") == 1).select(LAT, LON)
    stats = pts.agg(F.count_if(F.col("_w") == 1).alias("lone"), F.count(F.lit(1)).alias("n"),
                    F.min(LAT).alias("lat0"), F.max(LAT).alias("lat1"),
                    F.min(LON).alias("lon0"), F.max(LON).alias("lon1")).first()
    remaining = stats["lone"]
    if start_km is None:
        start_km = _typical_spacing_km(stats)
    found = []
    radius = max(float(start_km), 0.001)
    unresolved = lone
    while remaining > 0 and stats["n"] > 1:
        pairs = _point_pairs(unresolved, pts, radius, remaining <= BROADCAST_ROW_LIMIT)
        best = pairs.groupBy("_alat", "_alon").agg(
            F.min(F.struct(F.col("_d").alias("d"), F.col("_min_id").alias("id"))).alias("_best"))
        best = best.select(F.col("_alat").alias(LAT), F.col("_alon").alias(LON),
                           F.col("_best.id").alias("_near_id"), F.col("_best.d").alias("_near_d"))
        best = best.checkpoint(eager=True)
        remaining -= best.count()
        found.append(best)
        if radius >= MAX_ARC_KM or remaining <= 0:
            break
        done = found[0].select(LAT, LON)
        for extra in found[1:]:
            done = done.unionByName(extra.select(LAT, LON))
        unresolved = lone.join(done, [LAT, LON], "left_anti")
        radius = min(radius * growth, MAX_ARC_KM)
    if not found:
        found.append(pts.limit(0).select(LAT, LON, F.lit(None).cast("string").alias("_near_id"),
                                         F.lit(None).cast("double").alias("_near_d")))
    answers = found[0]
    for extra in found[1:]:
        answers = answers.unionByName(extra)
    info = info.join(answers, [LAT, LON], "left")
    out = join_small(base, info, [LAT, LON], "inner")
    co = F.col("_w") >= 2
    near_id = F.when(co, F.when(F.col(ID) == F.col("_min_id"), F.col("_second_id"))
                     .otherwise(F.col("_min_id"))).otherwise(F.col("_near_id"))
    near_d = F.when(co, F.lit(0.0)).otherwise(F.col("_near_d"))
    return out.select(ID, near_id.alias("nearest_station_id"), near_d.alias("nearest_station_distance_km"))


def _typical_spacing_km(stats) -> float:
    if not stats["n"]:
        return 5.0
    mid = math.radians((stats["lat0"] + stats["lat1"]) / 2)
    km_per_deg = math.pi * 6371.0088 / 180
    height = (stats["lat1"] - stats["lat0"]) * km_per_deg
    width = (stats["lon1"] - stats["lon0"]) * km_per_deg * max(math.cos(mid), 0.01)
    return max(math.sqrt(max(height * width, 0.0) / stats["n"]), 0.1)


def station_distances(valid: DataFrame, max_km: float | None = None,
                      block_size: int = 2048) -> DataFrame:
    """Distance for every unordered pair of distinct stations (a < b as text).

    With ``max_km`` only pairs within that distance are produced, through the
    cube grid.  Otherwise stations are hashed into blocks of about
    ``block_size`` and each block pair is one join key, so each task handles
    one block pair's product.
    """
    pts = valid.select(ID, LAT, LON)
    if max_km is not None:
        side = max(float(max_km), 0.001)
        a = _with_cells(pts, side).withColumnsRenamed({ID: "_a", LAT: "_alat", LON: "_alon"})
        b = _neighbour_cells(_with_cells(pts, side)).withColumnsRenamed({ID: "_b", LAT: "_blat", LON: "_blon"})
        pairs = a.join(b, ["_cx", "_cy", "_cz"], "inner").where(F.col("_a") < F.col("_b"))
        d = haversine_km(F.col("_alat"), F.col("_alon"), F.col("_blat"), F.col("_blon"))
        return pairs.select(F.col("_a").alias("station_a"), F.col("_b").alias("station_b"),
                            d.alias("distance_km")).where(F.col("distance_km") <= float(max_km))
    n = pts.count()
    blocks = max(1, math.ceil(n / block_size))
    blk = F.pmod(F.xxhash64(F.col(ID)), F.lit(blocks))
    with_blk = pts.withColumn("_blk", blk)
    left = with_blk.select(F.col(ID).alias("_a"), F.col(LAT).alias("_alat"), F.col(LON).alias("_alon"),
                           F.col("_blk").alias("_x"),
                           F.explode(F.sequence(F.col("_blk"), F.lit(blocks - 1).cast("long"))).alias("_y"))
    right = with_blk.select(F.col(ID).alias("_b"), F.col(LAT).alias("_blat"), F.col(LON).alias("_blon"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blk"))).alias("_x"),
                            F.col("_blk").alias("_y"))
    pairs = left.join(right, ["_x", "_y"], "inner") \
        .where((F.col("_x") < F.col("_y")) | (F.col("_a") < F.col("_b")))
    d = haversine_km(F.col("_alat"), F.col("_alon"), F.col("_blat"), F.col("_blon"))
    return pairs.select(F.least("_a", "_b").alias("station_a"), F.greatest("_a", "_b").alias("station_b"),
                        d.alias("distance_km"))


def locations_in_radius(locations: DataFrame, latitude: float, longitude: float,
                        radius_km: float = 25.0, limit: int = 50, id_col: str = "location_id") -> DataFrame:
    """Locations within ``radius_km`` of a point, nearest first, at most ``limit``."""
    d = haversine_km(F.col(LAT), F.col(LON), F.lit(float(latitude)), F.lit(float(longitude)))
    near = locations.where(F.col(LAT).isNotNull() & F.col(LON).isNotNull()) \
        .withColumn("distance_km", d).where(F.col("distance_km") <= float(radius_km))
    from pyspark.sql import Window
    order = [F.col("distance_km").asc(), F.col(id_col).asc()]
    top = near.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), id_col, "name",
                      LAT, LON, "distance_km")


def filter_city(df: DataFrame, city: str, col: str = "city") -> DataFrame:
    """Rows whose city equals ``city`` ignoring case; surrounding spaces still matter."""
    return df.where(F.lower(F.col(col)) == F.lower(F.lit(city)))


# ---------------------------------------------------------------------------
# The spatial feature job


def spatial_features(stations: DataFrame, series: DataFrame, radius_km: float = 5.0,
                     value: str = "pm25", observed: DataFrame | None = None,
                     bound: DataFrame | None = None) -> dict[str, DataFrame]:
    """Validate the registry and build one feature row per valid observed station.

    ``observed`` holds the observed station ids when they are cheaper to get
    than from ``series`` (for instance from the raw keys); ``bound`` is a
    frame at least as large as ``series`` that is cheap to count.  Returns the
    features, the violations, the observed ids without valid metadata, the
    pairwise distances among feature stations and the report.
    """
    from airshed.operators.profiles import station_summary

    violations = validate_stations(stations)
    valid = valid_stations(stations)
    if observed is None:
        observed = series.select(ID)
    observed = observed.where(F.col(ID).isNotNull()).distinct()
    work_dir(stations.sparkSession)
    # Registry-sized and used by three searches: materialised once.
    valid_obs = valid.join(observed, ID, "left_semi").checkpoint(eager=True)
    summary = station_summary(series.join(valid_obs.select(ID), ID, "left_semi"), value, bound=bound)
    unmatched = observed.join(valid.select(ID), ID, "left_anti")
    nearby = nearby_station_counts(valid_obs, radius_km).withColumnRenamed("radius_km", "nearby_station_radius_km")
    nearest = nearest_station(valid_obs)
    features = (valid_obs.select(*REGISTRY_COLUMNS)
                .join(summary, ID, "left")
                .join(nearby, ID, "inner")
                .join(nearest, ID, "inner"))
    features = features.select(
        *REGISTRY_COLUMNS, F.coalesce(F.col("observation_count"), F.lit(0)).alias("observation_count"),
        f"mean_{value}", f"median_{value}", f"max_{value}", f"min_{value}",
        "nearby_station_count", "nearby_station_radius_km", "nearest_station_id", "nearest_station_distance_km")
    distances = station_distances(valid_obs)
    report = spatial_report(stations, violations, unmatched, features, distances, radius_km)
    return {"features": features, "violations": violations, "unmatched": unmatched,
            "distances": distances, "report": report}


def median_distance(distances: DataFrame, listed: int = MEDIAN_LISTED) -> float | None:
    """Exact median of ``distance_km``; None without pairs.

    Pairs are counted per kilometre (at most half the Earth's girth), and around the middle per
    metre, millimetre and micrometre, until at most ``listed`` are left to look at one by one.  The
    counts combine where the pairs are made, so pairs neither move nor are kept, however many there are.
    """
    d, below, middle = F.col("distance_km"), 0, None
    for parts_per_km in (1, 10 ** 3, 10 ** 6, 10 ** 9, None):
        place = d if parts_per_km is None else F.floor(d * parts_per_km)
        counts = sorted(tuple(row) for row in distances.groupBy(place.alias("_place")).agg(F.count(F.lit(1)).alias("_n")).collect())
        if middle is None:
            n = sum(c for _, c in counts)
            if not n:
                return None
            middle = ((n - 1) // 2, n // 2)
        ends = []
        for rank in middle:
            start = below
            for at, c in counts:
                if rank < start + c:
                    break
                start += c
            ends.append((at, start, start + c))
        (low, start, _), (high, _, end) = ends
        if parts_per_km is None:
            return (low + high) / 2
        distances, below = distances.where(place.between(low, high)), start
        if end - start <= listed:
            break
    values = sorted(row[0] for row in distances.select(d).collect())
    return sum(values[rank - below] for rank in middle) / 2


def spatial_report(stations: DataFrame, violations: DataFrame, unmatched: DataFrame,
                   features: DataFrame, distances: DataFrame, radius_km: float = 5.0) -> DataFrame:
    reg = stations.agg(F.count_distinct(F.col(ID)).alias("registry_ids"))
    viol = violations.agg(*[F.count_if(F.col("violation") == v).alias(name) for v, name in [
        ("missing_coordinate", "missing_coordinate_ids"),
        ("coordinate_out_of_range", "out_of_range_ids"),
        ("duplicate_id", "duplicate_ids")]])
    unm = unmatched.agg(F.count(F.lit(1)).alias("unmatched_observed_ids"))
    feat = features.agg(F.count(F.lit(1)).alias("total_stations"),
                        F.min("nearby_station_count").alias("min_nearby_count"),
                        F.max("nearby_station_count").alias("max_nearby_count"),
                        F.avg("nearby_station_count").alias("mean_nearby_count"))
    dist = distances.agg(F.min("distance_km").alias("min_distance_km"), F.max("distance_km").alias("max_distance_km"),
                         F.avg("distance_km").alias("mean_distance_km"),
                         F.lit(median_distance(distances)).cast("double").alias("median_distance_km"))
    row = one_row(reg, viol, unm, feat, dist)
    n = F.col("total_stations")
    return row.select(
        "registry_ids", *[F.col(c).cast("bigint").alias(c) for c in
                          ["missing_coordinate_ids", "out_of_range_ids", "duplicate_ids"]],
        "unmatched_observed_ids", "total_stations", (n * (n - 1) / 2).cast("bigint").alias("pair_count"),
        "min_distance_km", "max_distance_km", "mean_distance_km", "median_distance_km",
        F.lit(float(radius_km)).alias("radius_km"),
        F.col("min_nearby_count").cast("bigint").alias("min_nearby_count"),
        F.col("max_nearby_count").cast("bigint").alias("max_nearby_count"), "mean_nearby_count")
