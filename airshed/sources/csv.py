"""Headed CSV scans and sinks.

Values are read as text and cast to the declared schema with ``try_cast``, so
a bad value becomes null instead of failing the job.  Every common missing
value token becomes null, and NaN is never produced.

Quoted text may hold commas, line breaks and doubled quotes, and keeps its spaces.
In files whose lines end in CR and LF, such a pair inside quoted text reads as LF.
One file is read by one task, since a line break may lie inside a value; large
landings should therefore come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text read as missing, as pandas' CSV reader treats it by default.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# A quote inside quoted text is doubled, as most tools write it; spaces belong to the text.
DIALECT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Plain decimal or scientific notation, with optional sign; rejects forms like 1d or 1f.
NUMBER_PATTERN = r"^\s*[+-]?((\d+\.?\d*)|(\.\d+))([eE][+-]?\d+)?\s*$|^\s*[+-]?(inf|Inf|INF|infinity|Infinity)\s*$"


def _typed(c: str, dtype: T.DataType):
    raw = F.col(c)
    value = F.when(~raw.isin(NA_TOKENS), raw)
    if isinstance(dtype, T.StringType):
        return value.alias(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        num = F.when(value.rlike(NUMBER_PATTERN), F.trim(value).try_cast("double"))
        return F.nanvl(num, F.lit(None).cast("double")).cast(dtype).alias(c)
    return F.trim(value).try_cast(dtype).alias(c)


def _numbered(df: DataFrame) -> DataFrame:
    """Add ``seq``, which rises in the order of files and of rows within each file."""
    place = ["_metadata.file_path", "_metadata.file_block_start"]
    rows = df.select("*", *[F.col(c).alias(f"_at{k}") for k, c in enumerate(place)],
                     F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row"))
    blocks = df.select(*[F.col(c).alias(f"_at{k}") for k, c in enumerate(place)]).distinct()
    blocks = blocks.withColumn("_block", F.row_number().over(Window.orderBy("_at0", "_at1")).cast("long"))
    # One row per piece of a file is sent to the readings' tasks, so the text itself stays where it was read.
    return rows.join(F.broadcast(blocks), ["_at0", "_at1"]).select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_block") * (1 << 33) + F.col("_row")).cast("string").alias("seq"))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Read a headed CSV as text and cast each column to ``schema``.

    ``rename`` maps header names to schema names (for instance ``PM2.5`` to
    ``pm25``, whose dot would otherwise read as a struct path).  A missing file
    raises, as ``spark.read`` does.  If ``schema`` has an arrival number ``seq``
    and the file has none, rows are numbered in file order.
    """
    df = spark.read.options(**DIALECT).option("multiLine", "true").option("inferSchema", "false").csv(path)
    rename = rename or {}
    names = [rename.get(c, c) for c in df.columns]
    if "seq" in schema.fieldNames() and "seq" not in names:
        df, names = _numbered(df), [*names, "seq"]
    df = df.toDF(*names)
    return df.select(*[_typed(f.name, f.dataType) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def sink_csv(df: DataFrame, path: str, header: dict[str, str] | None = None) -> None:
    """Overwrite a headed CSV folder; wall-clock times are written without a zone.

    ``header`` maps column names to the names written.  Nulls become empty fields.
    """
    df = df.toDF(*[(header or {}).get(c, c) for c in df.columns])
    (df.write.mode("overwrite").options(**DIALECT)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
