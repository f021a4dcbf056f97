"""Deal rows into shards so that every shard holds the corpus's own mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task ranks.  It sets how many slices the work is cut into, not the result.
ROWS_PER_SLICE = 200_000


def _ranked(rows: DataFrame, group: Column | None, spot: Column, order: list[Column], slices: int, name: str) -> DataFrame:
    """Add the 0-based rank within the group (``name``) and the group's size (``name`` + ``_of``).

    ``spot`` is in [0, 1) and rises with ``order``.  Rows are ranked within slices of it, and
    each slice starts where the ones below it end, so a large group is spread over tasks.
    """
    rows = rows.withColumn("__group", F.coalesce(group.cast("string"), F.lit("")) if group is not None else F.lit("")) \
        .withColumn("__known", group.isNotNull() if group is not None else F.lit(True)) \
        .withColumn("__slice", F.least(F.floor(spot * slices), F.lit(slices - 1)))
    of = ["__group", "__known"]
    sizes = rows.groupBy(*of, "__slice").agg(F.count("*").alias("__n"))
    below = Window.partitionBy(*of).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*of, "__slice", F.coalesce(F.sum("__n").over(below), F.lit(0)).alias("__below"),
                         F.sum("__n").over(Window.partitionBy(*of)).alias(name + "_of"))
    local = F.row_number().over(Window.partitionBy(*of, "__slice").orderBy(*order))
    return (rows.withColumn("__local", local).join(sizes, [*of, "__slice"])
            .withColumn(name, F.col("__below") + F.col("__local") - 1)
            .drop(*of, "__slice", "__local", "__below"))


def interleave(rows: DataFrame, n_shards: int, key: str = "doc_id", stratum: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are shuffled by a seeded hash of ``key`` within each ``stratum`` and ranked.  Sorting
    all rows by fractional rank interleaves the strata in proportion, and equal cuts of that
    order give every shard the mixture of the whole.  Shard sizes differ by one row at most.

    A null stratum is a stratum of its own.  Rows with equal or null keys are kept, in any
    order among themselves.  Existing ``shard`` and ``slot`` columns are replaced.
    """
    total = rows.count()
    slices = max(1, -(-total // ROWS_PER_SLICE))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(*kept).withColumn("__hash", F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1))
    order = [F.col("__hash"), F.col(key)]
    rows = _ranked(rows, F.col(stratum), F.col("__hash") / F.lit(2.0 ** 63), order, slices, "__rank")
    rows = rows.withColumn("__share", (F.col("__rank") + 0.5) / F.col("__rank_of"))
    rows = _ranked(rows, None, F.col("__share"), [F.col("__share"), *order], slices, "__at")
    shard = F.expr(f"(__at * {n_shards}) div {max(total, 1)}")
    first = F.expr(f"(cast(shard as bigint) * {total} + {n_shards - 1}) div {n_shards}")
    return (rows.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("__at") - first)
            .select(*kept, "shard", "slot"))
