"""Cleaning job and the quality reports over landed readings."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from airshed.functions.frames import write_all
from airshed.operators import audit, changes, cleaning
from airshed.operators.integrate import reading_keys
from airshed.plans import sqlparts
from airshed.schema import MEASURES, READINGS
from airshed.session import run_dir
from airshed.sources.tables import read_readings


def clean_readings_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean table and its reports under ``out_dir``; return their paths.

    The de-duplicated rows stay persisted for the duration of the job so the
    table and its value reports come from one de-duplication.
    """
    paths = {name: f"{out_dir}/{name}" for name in
             ["clean", "cleaning_report", "missing_before", "missing_after", "negative_counts", "station_counts"]}
    deduped = cleaning.dedup_readings(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cleaning.null_negatives(deduped).write.mode("overwrite").parquet(paths["clean"])
        clean = spark.read.parquet(paths["clean"])
        reports = {
            "missing_before": cleaning.missing_report(deduped),
            "negative_counts": cleaning.negative_value_counts(deduped),
            "missing_after": cleaning.missing_report(clean),
            "station_counts": cleaning.station_counts(clean),
            "cleaning_report": cleaning.cleaning_report(raw),
        }
        write_all([lambda df=df, path=paths[name]: df.write.mode("overwrite").parquet(path)
                   for name, df in reports.items()])
    finally:
        deduped.unpersist()
    return paths


def run_clean_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "clean_readings")
    paths = clean_readings_job(spark, read_readings(spark, base_dir), out)
    return spark.read.parquet(paths["clean"])


def run_cleaning_report(spark, base_dir):
    return cleaning.cleaning_report(read_readings(spark, base_dir))


def run_negative_value_counts(spark, base_dir):
    return cleaning.negative_value_counts(cleaning.dedup_readings(read_readings(spark, base_dir)))


def run_missing_report(spark, base_dir):
    return cleaning.missing_report(read_readings(spark, base_dir))


def run_profile_table(spark, base_dir):
    return cleaning.profile_table(read_readings(spark, base_dir))


def run_station_counts(spark, base_dir):
    # Cleaning keeps one row per key, so the distinct keys count its rows.
    return cleaning.station_counts(reading_keys(read_readings(spark, base_dir)).distinct())


def run_distinct_stations(spark, base_dir):
    return cleaning.distinct_stations(read_readings(spark, base_dir))


def run_head_tail(spark, base_dir):
    return cleaning.head_tail(read_readings(spark, base_dir), 5)


def run_reconcile_values(spark, base_dir):
    raw = read_readings(spark, base_dir)
    return audit.reconcile_values(raw, cleaning.clean_readings(raw))


def run_raw_clean_audit(spark, base_dir):
    raw = read_readings(spark, base_dir)
    return audit.raw_clean_audit(raw, cleaning.clean_readings(raw))


def run_cleaning_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """List every change of the cleaning job; differing columns are reported beside it."""
    out = out_dir or run_dir(spark, "cleaning_changes")
    raw = read_readings(spark, base_dir)
    clean = cleaning.clean_readings(raw)
    changes.column_differences(raw, clean).write.mode("overwrite").parquet(f"{out}/column_differences")
    return changes.cleaning_changes(raw, clean)


# Reference SQL of the jobs above, stated directly over the landed tables.

_READING_COLS = [f.name for f in READINGS.fields]
_DATA_COLS = [c for c in _READING_COLS if c != "seq"]

CLEAN_READINGS_SQL = f"WITH {sqlparts.CLEAN_CTE} SELECT * FROM clean"

CLEANING_REPORT_SQL = (
    "WITH v AS (SELECT * FROM aq_readings WHERE ts IS NOT NULL), "
    f"versions AS (SELECT {', '.join(_DATA_COLS)}, count(*) AS c FROM v GROUP BY ALL), "
    "keys AS (SELECT DISTINCT station_id, ts FROM v) "
    "SELECT (SELECT count(*) FROM aq_readings)::BIGINT AS raw_rows, "
    "(SELECT count(*) FROM aq_readings WHERE ts IS NULL)::BIGINT AS invalid_timestamps, "
    "((SELECT count(*) FROM v) - (SELECT count(*) FROM versions))::BIGINT AS exact_duplicates, "
    "((SELECT count(*) FROM versions) - (SELECT count(*) FROM keys))::BIGINT AS logical_duplicates, "
    "(SELECT count(*) FROM keys)::BIGINT AS final_rows, "
    "((SELECT count(*) FROM aq_readings) - (SELECT count(*) FROM keys))::BIGINT AS rows_removed")

NEGATIVE_VALUE_COUNTS_SQL = f"WITH {sqlparts.DEDUP_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0)::BIGINT AS negative_count, "
    f"0::BIGINT AS non_numeric_count FROM deduped" for c in sqlparts.CHECKED)

MISSING_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_pct FROM aq_readings"
    for c in _READING_COLS)

_TYPES = {"seq": "bigint", "station_id": "string", "ts": "timestamp_ntz", "aqi_bucket": "string"}
PROFILE_TABLE_SQL = (
    "WITH t AS (SELECT count(*)::BIGINT AS total_rows, count(DISTINCT station_id)::BIGINT AS distinct_stations, "
    "min(ts) AS first_ts, max(ts) AS last_ts FROM aq_readings) " + " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_TYPES.get(c, 'double')}' AS data_type, "
        f"(SELECT count(*) FROM aq_readings WHERE {c} IS NULL)::BIGINT AS null_count, total_rows, "
        f"{len(_READING_COLS)} AS total_columns, distinct_stations, first_ts, last_ts FROM t"
        for i, c in enumerate(_READING_COLS)))

STATION_COUNTS_SQL = (
    f"WITH {sqlparts.CLEAN_CTE} SELECT station_id, count(*)::BIGINT AS rows, "
    "(SELECT count(DISTINCT station_id) FROM clean)::BIGINT AS stations "
    "FROM clean WHERE station_id IS NOT NULL GROUP BY station_id")

DISTINCT_STATIONS_SQL = "SELECT DISTINCT station_id FROM aq_readings WHERE station_id IS NOT NULL"

HEAD_TAIL_SQL = (
    "SELECT * FROM (SELECT 'head' AS \"end\", row_number() OVER (ORDER BY seq) AS rank, * FROM aq_readings) "
    "WHERE rank <= 5 UNION ALL "
    "SELECT * FROM (SELECT 'tail' AS \"end\", row_number() OVER (ORDER BY seq DESC) AS rank, * FROM aq_readings) "
    "WHERE rank <= 5")

RECONCILE_VALUES_SQL = (
    f"WITH {sqlparts.CLEAN_CTE}, j AS (SELECT r.*, c.seq AS c_seq, "
    + ", ".join(f"c.{m} AS c_{m}" for m in MEASURES)
    + " FROM aq_readings r LEFT JOIN clean c ON r.seq = c.seq) " + " UNION ALL ".join(
        f"SELECT '{m}' AS column_name, count(*) FILTER (WHERE c_seq IS NOT NULL)::BIGINT AS compared_rows, "
        f"count(*) FILTER (WHERE c_seq IS NOT NULL AND {m} IS NOT NULL AND c_{m} IS NOT NULL "
        f"AND {m} <> c_{m})::BIGINT AS changed, "
        f"count(*) FILTER (WHERE c_seq IS NOT NULL AND {m} IS NULL AND c_{m} IS NOT NULL)::BIGINT AS filled, "
        f"count(*) FILTER (WHERE c_seq IS NOT NULL AND {m} IS NOT NULL AND c_{m} IS NULL)::BIGINT AS removed, "
        f"count(*) FILTER (WHERE {m} IS NULL)::BIGINT AS missing_raw, "
        f"count(*) FILTER (WHERE c_seq IS NOT NULL AND c_{m} IS NULL)::BIGINT AS missing_clean, "
        "count(*) FILTER (WHERE c_seq IS NULL)::BIGINT AS rows_removed FROM j" for m in MEASURES))


CLEANING_CHANGES_SQL = (
    f"WITH {sqlparts.CLEAN_CTE}, copies AS (SELECT *, min(seq) OVER (PARTITION BY {', '.join(_DATA_COLS)}) AS first_copy "
    "FROM aq_readings) SELECT r.seq, '*' AS column_name, r.station_id, r.ts, CASE WHEN r.ts IS NULL THEN 'no_time' "
    "WHEN r.seq <> first_copy THEN 'exact_copy' ELSE 'repeated_key' END AS change, NULL::DOUBLE AS raw_value, "
    "NULL::DOUBLE AS clean_value, k.seq AS kept_seq FROM copies r LEFT JOIN clean k "
    "ON r.station_id IS NOT DISTINCT FROM k.station_id AND r.ts = k.ts WHERE r.seq NOT IN (SELECT seq FROM clean) "
    + " ".join(
        f"UNION ALL SELECT r.seq, '{m}', r.station_id, r.ts, CASE WHEN r.{m} IS NULL THEN 'filled' WHEN c.{m} IS NULL "
        f"THEN 'removed' ELSE 'changed' END, r.{m}, c.{m}, r.seq FROM aq_readings r JOIN clean c ON r.seq = c.seq "
        f"WHERE r.{m} IS DISTINCT FROM c.{m}" for m in MEASURES))


def _audit_sql(table: str, source: str) -> str:
    neg = " + ".join(f"count(*) FILTER (WHERE {c} < 0)" for c in sqlparts.CHECKED)
    return (f"SELECT '{source}' AS source, count(*)::BIGINT AS rows, "
            f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(_DATA_COLS)} FROM {table})))::BIGINT "
            "AS duplicate_rows, "
            f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT station_id, ts FROM {table})))::BIGINT "
            "AS key_duplicates, count(*) FILTER (WHERE ts IS NULL)::BIGINT AS invalid_timestamps, "
            f"({neg})::BIGINT AS negative_values, count(*) FILTER (WHERE pm25 IS NULL)::BIGINT AS missing_pm25, "
            f"count(DISTINCT station_id)::BIGINT AS stations, min(ts) AS first_ts, max(ts) AS last_ts FROM {table}")


RAW_CLEAN_AUDIT_SQL = (f"WITH {sqlparts.CLEAN_CTE} " + _audit_sql("aq_readings", "raw") + " UNION ALL "
                       + _audit_sql("clean", "clean"))
