"""Side-by-side audits of the raw and the clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.frames import one_row
from airshed.operators.cleaning import repeat_counts
from airshed.schema import MEASURES, checked_pollutants


def reconcile_values(raw: DataFrame, clean: DataFrame, key: str = "seq", columns=tuple(MEASURES)) -> DataFrame:
    """Per measure, over rows paired by ``seq``: changed, filled and removed values.

    One left join on the unique arrival number pairs the rows; every count is
    then a column of a single aggregate.
    """
    cols = list(columns)
    r = raw.select(key, *[F.col(c).alias(f"_r_{i}") for i, c in enumerate(cols)])
    c = clean.select(key, F.lit(True).alias("_paired"),
                     *[F.col(col).alias(f"_c_{i}") for i, col in enumerate(cols)])
    j = r.join(c, key, "left")
    paired = F.coalesce(F.col("_paired"), F.lit(False))
    aggs = [F.count_if(paired).alias("compared_rows"), F.count_if(~paired).alias("rows_removed")]
    for i in range(len(cols)):
        rv, cv = F.col(f"_r_{i}"), F.col(f"_c_{i}")
        aggs += [F.count_if(paired & rv.isNotNull() & cv.isNotNull() & (rv != cv)).alias(f"_chg{i}"),
                 F.count_if(paired & rv.isNull() & cv.isNotNull()).alias(f"_fil{i}"),
                 F.count_if(paired & rv.isNotNull() & cv.isNull()).alias(f"_rem{i}"),
                 F.count_if(rv.isNull()).alias(f"_mr{i}"),
                 F.count_if(paired & cv.isNull()).alias(f"_mc{i}")]
    row = j.agg(*aggs)
    entries = [F.struct(F.lit(col).alias("column_name"), F.col("compared_rows"),
                        F.col(f"_chg{i}").alias("changed"), F.col(f"_fil{i}").alias("filled"),
                        F.col(f"_rem{i}").alias("removed"), F.col(f"_mr{i}").alias("missing_raw"),
                        F.col(f"_mc{i}").alias("missing_clean"), F.col("rows_removed"))
               for i, col in enumerate(cols)]
    return row.select(F.inline(F.array(*entries)))


def audit_table(df: DataFrame, source: str, order: str = "seq", station: str = "station_id", ts: str = "ts") -> DataFrame:
    """One audit row: rows, repeats, invalid times, negatives, missing PM2.5, stations, range.

    Rows are counted per station.  Only those whose (station, time) repeats are compared with each other.
    """
    negatives = sum((F.coalesce((F.col(c) < 0).cast("int"), F.lit(0)) for c in checked_pollutants([c for c in df.columns if c != order])), F.lit(0))
    stations = df.groupBy(station).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(ts).isNull()).alias("_invalid"), F.sum(negatives).alias("_negative"),
        F.count_if(F.col("pm25").isNull()).alias("_missing"), F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    totals = stations.agg(
        total("_rows").alias("rows"), total("_invalid").alias("invalid_timestamps"), total("_negative").alias("negative_values"),
        total("_missing").alias("missing_pm25"), F.count(station).alias("stations"), F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))
    return one_row(totals, repeat_counts(df, (station, ts), order)).select(
        F.lit(source).alias("source"), "rows", F.col("exact_duplicates").alias("duplicate_rows"),
        (F.col("exact_duplicates") + F.col("logical_duplicates")).alias("key_duplicates"), "invalid_timestamps",
        "negative_values", "missing_pm25", "stations", "first_ts", "last_ts")


def raw_clean_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    return audit_table(raw, "raw").unionByName(audit_table(clean, "clean"))
