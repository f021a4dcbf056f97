"""Every single change that cleaning made: removed rows with their reason, altered values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.cleaning import KEY, ORDER, drop_invalid_timestamps
from airshed.schema import MEASURES


def removed_rows(raw: DataFrame, order: str = ORDER) -> DataFrame:
    """The rows that cleaning drops: ``order``, key, reason and the row kept in their place.

    Only rows whose key repeats are compared in full.  Copies and keys are grouped by
    map-side combined aggregates, so one key may hold a large share of the rows.
    """
    station, ts = KEY
    valid = drop_invalid_timestamps(raw)
    repeated_keys = (valid.groupBy(*KEY).agg(F.min(order).alias("kept_seq"), F.count(F.lit(1)).alias("_n"))
                     .where("_n > 1").select(F.col(station).alias("_station"), F.col(ts).alias("_ts"), "kept_seq"))
    repeated = valid.join(repeated_keys, F.col(station).eqNullSafe(F.col("_station")) & (F.col(ts) == F.col("_ts")))
    versions = (repeated.groupBy(*[c for c in raw.columns if c != order])
                .agg(F.min(order).alias(order)).select(order, F.lit(True).alias("_new")))
    repeats = repeated.where(F.col(order) != F.col("kept_seq")).select(order, *KEY, "kept_seq").join(versions, order, "left")
    no_time = raw.where(F.col(ts).isNull()).select(
        order, *KEY, F.lit("no_time").alias("change"), F.lit(None).cast("long").alias("kept_seq"))
    return no_time.unionByName(repeats.select(
        order, *KEY, F.when(F.col("_new"), "repeated_key").otherwise("exact_copy").alias("change"), "kept_seq"))


def altered_values(raw: DataFrame, clean: DataFrame, columns=MEASURES, order: str = ORDER) -> DataFrame:
    """One row per value that differs between a raw row and its clean row."""
    pairs = raw.select(order, *KEY, *columns).join(
        clean.select(order, *[F.col(c).alias(f"_clean__{c}") for c in columns]), order)
    entries = []
    for c in columns:
        before, after = F.col(c), F.col(f"_clean__{c}")
        change = F.when(before.isNull(), "filled").when(after.isNull(), "removed").otherwise("changed")
        entries.append(F.when(~before.eqNullSafe(after), F.struct(
            F.lit(c).alias("column_name"), change.alias("change"), before.alias("raw_value"), after.alias("clean_value"))))
    return pairs.select(order, *KEY, F.inline(F.array_compact(F.array(*entries))))


def cleaning_changes(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """All changes; a removed row has ``*`` as its column and no values."""
    none = F.lit(None).cast("double")
    rows = removed_rows(raw).withColumns({"column_name": F.lit("*"), "raw_value": none, "clean_value": none})
    values = altered_values(raw, clean).withColumn("kept_seq", F.col(ORDER))
    return rows.unionByName(values).select(
        ORDER, "column_name", *KEY, "change", "raw_value", "clean_value", "kept_seq")


def column_differences(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Columns that only one of the two tables has, and which one."""
    rows = [(c, "raw") for c in raw.columns if c not in clean.columns]
    rows += [(c, "clean") for c in clean.columns if c not in raw.columns]
    return raw.sparkSession.createDataFrame(rows, "column_name string, only_in string")
