"""Cleaning landed readings and reporting on what was removed.

Order of the rules: rows without a time go first, then exact repeats (equal in
every column but the arrival number ``seq``), then repeats of the key
(station, time); the first arrival always wins, even when its values are null
or negative.  Only then are negative pollutant values set to null.

Repeats are looked for among few rows only: a narrow ``groupBy`` counts hashes of
the keys, combined map-side, so even a key repeated in a third of all rows costs
one small partial row per partition.  Rows whose hash occurs once have no repeat.
Only the arrival numbers of later repeats are then sent to the rows, so whole rows
stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.frames import one_row, written
from airshed.schema import checked_pollutants

KEY = ("station_id", "ts")
ORDER = "seq"

# Most repeats whose arrival numbers are sent to every task (8 bytes each), and how many share a row then.
REPEATS_LIMIT = 5_000_000
REPEATS_PER_ROW = 64


def drop_invalid_timestamps(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.where(F.col(ts).isNotNull())


def clean_timestamps(df: DataFrame, ts: str = "ts") -> tuple[DataFrame, DataFrame]:
    """Parse the time column, drop rows whose time is missing or unparsable.

    Text times are parsed as wall-clock ``timestamp_ntz`` (any ISO form); a
    frame without the column passes through.  Returns the rows and a one-row
    report: rows before, invalid, removed and after.
    """
    if ts not in df.columns:
        empty = df.agg(F.count(F.lit(1)).alias("rows_before")).select(
            "rows_before", F.lit(0).cast("bigint").alias("invalid_timestamps"),
            F.lit(0).cast("bigint").alias("rows_removed"), F.col("rows_before").alias("rows_after"))
        return df, empty
    dtype = dict(df.dtypes)[ts]
    parsed = F.col(ts).try_cast("timestamp_ntz") if dtype == "string" else F.col(ts)
    typed = df.withColumn(ts, parsed)
    report = typed.agg(F.count(F.lit(1)).alias("rows_before"),
                       F.count_if(F.col(ts).isNull()).alias("invalid_timestamps"))
    report = report.select("rows_before", "invalid_timestamps",
                           F.col("invalid_timestamps").alias("rows_removed"),
                           (F.col("rows_before") - F.col("invalid_timestamps")).alias("rows_after"))
    return drop_invalid_timestamps(typed, ts), report


def dedup_exact(df: DataFrame, order: str = ORDER) -> DataFrame:
    """Drop rows equal to an earlier arrival in every column but ``order``; nulls are equal."""
    data = [c for c in df.columns if c != order]
    return keep_first_per_key(df, key=tuple(data), order=order)


def sort_series(df: DataFrame, key: str | None = "station_id", ts: str = "ts") -> DataFrame:
    """Order by station and time (or time alone), nulls last; for sinks only."""
    cols = ([F.col(key).asc_nulls_last()] if key else []) + [F.col(ts).asc_nulls_last()]
    return df.orderBy(*cols)


def _join_listed(df: DataFrame, value: Column, listed: DataFrame, n: int, how: str) -> DataFrame:
    """Semi or anti join of ``df`` by ``value`` with the ``n`` numbers of ``listed``, which go packed to every task."""
    part = lambda x: F.pmod(F.xxhash64(x), F.lit(n // REPEATS_PER_ROW + 1))
    number = F.col(listed.columns[0])
    packed = listed.groupBy(part(number).alias("_part")).agg(F.collect_list(number).alias("_listed"))
    return df.join(F.broadcast(packed), (part(value) == F.col("_part")) & F.array_contains("_listed", value), how)


def repeated_rows(df: DataFrame, key=KEY, counted: Column | None = None) -> DataFrame:
    """Rows whose key occurs more than once; null parts of a key are equal.

    Keys are counted by their hash, the only column that moves.  A rare row may be picked by a chance
    match, so callers still compare the keys themselves.  ``counted`` is evaluated, and not null, in every row.
    """
    hashed = F.xxhash64(*key)
    counts = df.groupBy(hashed.alias("_key")).agg(F.count(F.lit(1) if counted is None else counted).alias("_rows"))
    repeated = written(counts.where("_rows > 1").select("_key"), "repeated-keys")
    n = repeated.count()
    if n > REPEATS_LIMIT:
        return df.join(repeated, hashed == F.col("_key"), "left_semi")
    return _join_listed(df, hashed, repeated, n, "left_semi")


def repeat_counts(df: DataFrame, key=KEY, order: str = ORDER) -> DataFrame:
    """One row: ``exact_duplicates`` of earlier rows in all columns but ``order``, and ``logical_duplicates`` of the key alone.

    Only rows whose key repeats are compared in full.  All counts combine map-side, so large groups
    of copies never meet in one task.
    """
    versions = repeated_rows(df, key).groupBy(*[c for c in df.columns if c != order]).agg(F.count(F.lit(1)).alias("_copies"))
    keys = versions.groupBy(*key).agg(F.sum(F.col("_copies") - 1).alias("_exact"), (F.count(F.lit(1)) - 1).alias("_logical"))
    return keys.agg(*[F.coalesce(F.sum(f"_{kind}"), F.lit(0)).cast("bigint").alias(f"{kind}_duplicates") for kind in ("exact", "logical")])


def keep_first_per_key(df: DataFrame, key=KEY, order: str = ORDER) -> DataFrame:
    """One row per key: the one with the smallest ``order``; null keys are equal.

    ``order`` must be unique and filled (an arrival number); a null raises.  Keys and arrival numbers of
    repeated rows are written at once, and the smallest number per key is found among them.  Dropping
    the other rows moves no whole row, unless they are very many.
    """
    arrival = F.coalesce(F.col(order), F.raise_error(F.lit(f"{order} must not be null: it tells repeats apart")).cast(df.schema[order].dataType))
    repeated = written(repeated_rows(df.select(*key, order), key, arrival), "repeated-rows")
    first = repeated.groupBy(*key).agg(F.min(order).alias(order)).select(order)
    later = written(repeated.select(order).join(first, order, "left_anti"), "later-arrivals")
    n = later.count()
    if n > REPEATS_LIMIT:
        return df.join(later, order, "left_anti")
    return _join_listed(df, F.col(order), later, n, "left_anti")


def null_negatives(df: DataFrame, columns=None) -> DataFrame:
    """Negative values of the checked pollutant columns become null; zero stays."""
    cols = checked_pollutants(df.columns) if columns is None else list(columns)
    return df.withColumns({c: F.when(~(F.col(c) < 0), F.col(c)) for c in cols})


def dedup_readings(raw: DataFrame) -> DataFrame:
    """Steps 1-3 of cleaning: valid time, no exact or key repeats."""
    return keep_first_per_key(drop_invalid_timestamps(raw))


def clean_readings(raw: DataFrame) -> DataFrame:
    """The clean table: one row per (station_id, ts), negatives nulled."""
    return null_negatives(dedup_readings(raw))


def clean_series(raw: DataFrame) -> DataFrame:
    """Clean readings of known stations, the input of every series analysis.

    The station filter sits on a grouping key, so Catalyst pushes it below the
    aggregate and into the Parquet scan.
    """
    return clean_readings(raw.where(F.col("station_id").isNotNull()))


def cleaning_report(raw: DataFrame, order: str = ORDER, key=KEY) -> DataFrame:
    """One row of counts: raw rows, invalid times, exact and key repeats, rows kept.

    Only rows whose key occurs more than once are compared, as told at ``repeat_counts``.
    """
    totals = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                     F.count_if(F.col("ts").isNull()).alias("invalid_timestamps"))
    row = one_row(totals, repeat_counts(drop_invalid_timestamps(raw), key, order))
    removed = F.col("invalid_timestamps") + F.col("exact_duplicates") + F.col("logical_duplicates")
    return row.select(
        "raw_rows", "invalid_timestamps", "exact_duplicates", "logical_duplicates",
        (F.col("raw_rows") - removed).alias("final_rows"), removed.alias("rows_removed"))


def _unpivot_counts(row: DataFrame, names: list[str], fields: dict[str, str],
                    labels: list[str] | None = None) -> DataFrame:
    """Turn one row of ``{field}__{name}`` columns into one row per name."""
    labels = names if labels is None else labels
    structs = [F.struct(F.lit(label).alias("column_name"),
                        *[F.col(f"{f}__{n}").alias(f) for f in fields])
               for n, label in zip(names, labels)]
    out = row.select(F.inline(F.array(*structs)))
    return out.select("column_name", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def missing_report(df: DataFrame, columns=None) -> DataFrame:
    """Null count and percentage (0-100) per column, zero counts included."""
    cols = list(df.columns) if columns is None else list(columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"missing_count__{c}") for c in cols]
    row = df.agg(*aggs)
    for c in cols:
        row = row.withColumn(f"missing_pct__{c}",
                             F.try_divide(F.col(f"missing_count__{c}") * 100.0, F.col("_rows")))
    return _unpivot_counts(row, cols, {"missing_count": "bigint", "missing_pct": "double"})


def negative_value_counts(deduped: DataFrame) -> DataFrame:
    """Per checked pollutant: values below zero and non-numeric values.

    Typed double columns cannot hold text, so their non-numeric count is 0;
    the count is kept so that text-typed landings report the same shape.
    """
    cols = checked_pollutants([c for c in deduped.columns if c not in KEY and c != ORDER])
    aggs = []
    for c in cols:
        dtype = dict(deduped.dtypes)[c]
        if dtype == "string":
            num = F.col(c).try_cast("double")
            aggs.append(F.count_if(num < 0).alias(f"negative_count__{c}"))
            aggs.append(F.count_if(F.col(c).isNotNull() & num.isNull()).alias(f"non_numeric_count__{c}"))
        else:
            aggs.append(F.count_if(F.col(c) < 0).alias(f"negative_count__{c}"))
            aggs.append(F.lit(0).cast("bigint").alias(f"non_numeric_count__{c}"))
    row = deduped.agg(*aggs)
    return _unpivot_counts(row, cols, {"negative_count": "bigint", "non_numeric_count": "bigint"},
                           labels=[c.lower() for c in cols])


def station_counts(clean: DataFrame, station: str = "station_id") -> DataFrame:
    """Rows per non-null station, and the number of stations on every row."""
    per = clean.where(F.col(station).isNotNull()).groupBy(station).agg(
        F.count(F.lit(1)).alias("rows"))
    n = per.agg(F.count(F.lit(1)).alias("stations"))
    return one_row(per, n)


def distinct_stations(df: DataFrame, station: str = "station_id") -> DataFrame:
    return df.select(station).where(F.col(station).isNotNull()).distinct()


def profile_table(df: DataFrame, station: str = "station_id", ts: str = "ts") -> DataFrame:
    """One row per column (type, nulls) with the table's shape on every row."""
    cols = list(df.columns)
    aggs = [F.count(F.lit(1)).alias("total_rows"),
            F.count_distinct(F.col(station)).alias("distinct_stations"),
            F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    types = dict(df.dtypes)
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(types[c]).alias("data_type"),
                        F.col(f"_null_{i}").cast("bigint").alias("null_count"))
               for i, c in enumerate(cols)]
    return row.select(F.inline(F.array(*entries)), "total_rows",
                      F.lit(len(cols)).alias("total_columns"),
                      "distinct_stations", "first_ts", "last_ts")


def head_tail(df: DataFrame, n: int = 5, order: str = ORDER) -> DataFrame:
    """The n first and n last rows by arrival; both are top-k plans, not sorts."""
    head = (df.orderBy(F.col(order).asc()).limit(n)
            .withColumn("rank", F.row_number().over(_rank_window(order, True)))
            .withColumn("end", F.lit("head")))
    tail = (df.orderBy(F.col(order).desc()).limit(n)
            .withColumn("rank", F.row_number().over(_rank_window(order, False)))
            .withColumn("end", F.lit("tail")))
    cols = ["end", "rank"] + list(df.columns)
    return head.select(*cols).unionByName(tail.select(*cols))


def _rank_window(order: str, ascending: bool):
    from pyspark.sql import Window
    o = F.col(order).asc() if ascending else F.col(order).desc()
    return Window.orderBy(o)


def audit_coordinates(stations: DataFrame) -> DataFrame:
    """Soft audit: missing and out-of-range coordinates, nothing dropped.

    Coordinate columns are found by name (lat/latitude, lon/longitude/lng) and
    coerced to numbers, so text-typed registries are audited the same way.
    """
    lat = _first_present(stations.columns, ["lat", "latitude"])
    lon = _first_present(stations.columns, ["lon", "longitude", "lng"])
    if lat is None or lon is None:
        return stations.agg(F.count(F.lit(1)).alias("total_rows"),
                            *[F.lit(None).cast("bigint").alias(c) for c in
                              ["missing_latitude", "missing_longitude",
                               "invalid_latitude", "invalid_longitude"]],
                            F.lit(False).alias("has_lat_lon"))
    la = F.col(lat).try_cast("double")
    lo = F.col(lon).try_cast("double")
    return stations.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(la.isNull()).alias("missing_latitude"),
        F.count_if(lo.isNull()).alias("missing_longitude"),
        F.count_if(~la.between(-90.0, 90.0)).alias("invalid_latitude"),
        F.count_if(~lo.between(-180.0, 180.0)).alias("invalid_longitude"),
        F.lit(True).alias("has_lat_lon"))


def _first_present(columns, names) -> str | None:
    lower = {c.lower(): c for c in columns}
    for n in names:
        if n in lower:
            return lower[n]
    return None
