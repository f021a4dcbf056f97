"""Cleaning readings that land as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.frames import write_all
from airshed.operators import cleaning
from airshed.schema import CSV_COLUMNS, READINGS
from airshed.session import run_dir
from airshed.sources.csv import scan_csv, sink_csv


def clean_csv_landing(spark: SparkSession, landing: str, out_dir: str | None = None) -> DataFrame:
    """Clean the CSV files in ``landing`` and write clean CSV files and their reports.

    The files carry no arrival number, so a row's place counts as one: files in the order of
    their names, rows in the order of the file.  Under ``out_dir`` this writes ``clean_csv``
    (ordered by station and time, with the landing's header), ``cleaning_report``,
    ``missing_before`` and ``missing_after`` as CSV.  ``landed`` and ``deduped`` are Parquet
    copies, so that the CSV text is parsed once.  Returns the clean rows.
    """
    out = out_dir or run_dir(spark, "clean_csv_landing")
    scan_csv(spark, landing, READINGS, CSV_COLUMNS).write.mode("overwrite").parquet(f"{out}/landed")
    landed = spark.read.schema(READINGS).parquet(f"{out}/landed")
    cleaning.dedup_readings(landed).write.mode("overwrite").parquet(f"{out}/deduped")
    deduped = spark.read.schema(READINGS).parquet(f"{out}/deduped").drop(cleaning.ORDER)
    clean = cleaning.null_negatives(deduped)
    header = {column: name for name, column in CSV_COLUMNS.items()}
    write_all([
        lambda: sink_csv(cleaning.sort_series(clean), f"{out}/clean_csv", header),
        lambda: sink_csv(cleaning.cleaning_report(landed), f"{out}/cleaning_report"),
        lambda: sink_csv(cleaning.missing_report(deduped), f"{out}/missing_before"),
        lambda: sink_csv(cleaning.missing_report(clean), f"{out}/missing_after"),
    ])
    return clean
