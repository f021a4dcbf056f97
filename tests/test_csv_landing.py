"""Cleaning CSV files: missing-value words, quoted text, file order and the files written."""

import csv
import glob
import tempfile
from datetime import datetime

import pytest

from airshed.plans.csv_landing import clean_csv_landing
from airshed.schema import CSV_COLUMNS
from airshed.sources.csv import NA_TOKENS

HEADER = list(CSV_COLUMNS)


def write_files(*files, end="\n", quoting=csv.QUOTE_MINIMAL):
    folder = tempfile.mkdtemp(prefix="airshed-landing-")
    for k, rows in enumerate(files):
        with open(f"{folder}/day-{k:03}.csv", "w", newline="") as f:
            writer = csv.writer(f, lineterminator=end, quoting=quoting)
            writer.writerow(HEADER)
            writer.writerows([r.get(h, "") for h in HEADER] for r in rows)
    return folder


def read_files(folder):
    rows = []
    for path in sorted(glob.glob(folder + "/part-*.csv")):
        with open(path, newline="") as f:
            rows += list(csv.DictReader(f))
    return rows


def row(station, hour, **values):
    return {"StationId": station, "Datetime": f"2023-01-01 {hour:02}:00:00", **values}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_text_survives_and_the_earlier_row_wins(spark, end):
    """Made-up readings with awkward text; the second file repeats keys of the first."""
    texts = ["plain", " spaced ", 'say "hi", you', "two\nlines", "a\r\nb", "\\", '"', "None of it", "na", "é,\n\n"]
    first = [row("A", k, AQI_Bucket=t, **{"PM2.5": str(k)}) for k, t in enumerate(texts)]
    second = [row("A", k, AQI_Bucket="late", **{"PM2.5": "99"}) for k in range(12)] + [row("B, east\nwing", 0, NO="-1", Benzene="-1")]
    out = tempfile.mkdtemp(prefix="airshed-out-") + "/run"
    clean = clean_csv_landing(spark, write_files(first, second, end=end), out)
    got = {(r.station_id, r.ts.hour): (r.aqi_bucket, r.pm25, r.no, r.benzene) for r in clean.collect()}
    texts = [t.replace(end, "\n") for t in texts]  # files read with other line ends give plain ones
    expected = {("A", k): (t, float(k), None, None) for k, t in enumerate(texts)}
    expected |= {("A", 10): ("late", 99.0, None, None), ("A", 11): ("late", 99.0, None, None), ("B, east\nwing", 0): (None, None, None, -1.0)}
    assert got == expected

    written = read_files(out + "/clean_csv")
    assert list(written[0]) == HEADER
    keys = [(r["StationId"], datetime.fromisoformat(r["Datetime"])) for r in written]
    assert keys == sorted(keys) and len(keys) == len(expected)
    assert {(r["StationId"], datetime.fromisoformat(r["Datetime"]).hour): r["AQI_Bucket"] or None for r in written} == {k: v[0] for k, v in expected.items()}
    report = read_files(out + "/cleaning_report")[0]
    assert (report["raw_rows"], report["logical_duplicates"], report["final_rows"]) == ("23", "10", "13")
    missing = [{r["column_name"]: int(r["missing_count"]) for r in read_files(f"{out}/missing_{when}")} for when in ("before", "after")]
    assert missing[1]["no"] - missing[0]["no"] == 1 and missing[1]["benzene"] == missing[0]["benzene"]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_every_missing_value_word_becomes_null(spark, quoting):
    rows = [row("S", 0, AQI_Bucket=w, **{"PM2.5": w}) | {"StationId": f"S{k}"} for k, w in enumerate(NA_TOKENS)]
    rows += [row("T1", 1, **{"PM2.5": "12,5"}), row("T2", 1, **{"PM2.5": "1.5e-3"}), {"StationId": "T3", "Datetime": "yesterday"}]
    found = {r.station_id: (r.pm25, r.aqi_bucket) for r in clean_csv_landing(spark, write_files(rows, quoting=quoting)).collect()}
    assert found == {f"S{k}": (None, None) for k in range(len(NA_TOKENS))} | {"T1": (None, None), "T2": (0.0015, None)}


def test_many_files_keep_their_order(spark):
    """Thirty small files, of very different sizes, that all state the same hour."""
    files = [[row("A", 0, NO2=str(k))] + [row(f"pad{k}", h % 24) for h in range((k * 7) % 90)] for k in range(30)]
    clean = clean_csv_landing(spark, write_files(*files))
    assert clean.where("station_id = 'A'").first().no2 == 0.0
