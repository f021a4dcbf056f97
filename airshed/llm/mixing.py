"""Mix sources to target weights by apportioning equal blocks of words, with Spark expressions only.

Every source's documents are laid end to end in a seeded order and cut into blocks of equally
many words.  The mix has a fixed number of blocks.  The Sainte-Lague method gives them to the
sources one by one, each to the source with the highest quotient of target and blocks held so
far.  Any first part of that sequence matches the targets too, so shards are consecutive parts
of it.  A source that must give more than it has starts over, up to a limit of passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import written

BLOCK_WORDS = 64
PASSES = 3
#: Rows that one task lays end to end.  It sets how the work is cut, not the result.
ROWS_PER_SLICE = 200_000


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _named(source: Column) -> Column:
    """A key that is never null and tells null from every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, passes: float = PASSES) -> DataFrame:
    """Add ``target`` to rows of (``size``, ``weight``): shares of all sizes by weight.

    No target exceeds ``passes`` times its size; what is cut off goes to the others by weight.
    Sources with no weight (0, negative or null) get 0.  With a common factor ``level``,
    targets are ``least(passes * size, level * weight)``.  Going through the sources by size
    for their weight, the level rises as long as sources are cut and falls after that.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    limit = F.col("size") * F.lit(float(passes))
    order = Window.orderBy((limit / weight).asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("size").over(Window.partitionBy()) - F.coalesce(F.sum(F.when(weight > 0, limit)).over(before), F.lit(0.0))) \
        / F.sum(weight).over(rest)
    return (sizes.withColumn("__level", level).withColumn("__level", F.max("__level").over(Window.partitionBy()))
            .withColumn("target", F.coalesce(F.least(limit, F.col("__level") * weight), F.lit(0.0)))
            .withColumn("target", F.when(weight > 0, F.col("target")).otherwise(0.0)).drop("__level"))


def block_quotas(targets: DataFrame, key: str, n_blocks: Column, n_shards: int) -> DataFrame:
    """(key, shard, blocks): how many blocks a source has given when shard 1, 2 ... is full.

    Block k (from 0) of a source with a share s of all targets has the price (2k + 1) / s, and
    the cheapest blocks are taken.  With S sources, the price of the last block taken lies within
    S of twice the number of blocks, so at most about 2 S blocks per shard are compared.
    """
    every = Window.partitionBy()
    shares = (targets.where("target > 0")
              .select(key, (F.col("target") / F.sum("target").over(every)).alias("share"),
                      (F.count("*").over(every) + 2).alias("reach"), n_blocks.alias("all"))
              .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(n_shards))))
              .withColumn("taken", F.round(F.col("all") * F.col("shard") / n_shards).cast("long")))
    below = lambda price: F.greatest(F.floor((price * F.col("share") + 1) / 2), F.lit(0)).cast("long")
    bounds = (shares.withColumn("sure", below(2 * F.col("taken") - F.col("reach")))
              .withColumn("open", below(2 * F.col("taken") + F.col("reach")))
              .withColumn("left", F.col("taken") - F.sum("sure").over(Window.partitionBy("shard"))))
    blocks = bounds.select(key, "shard", "share", "sure", "left", F.explode_outer(
        F.when(F.col("open") > F.col("sure"), F.sequence("sure", F.col("open") - 1))).alias("k"))
    price = ((2 * F.col("k") + 1) / F.col("share")).asc_nulls_last()
    return (blocks.withColumn("rank", F.row_number().over(Window.partitionBy("shard").orderBy(price, key)))
            .groupBy(key, "shard", "sure").agg(F.count_if(F.col("k").isNotNull() & (F.col("rank") <= F.col("left"))).alias("more"))
            .select(key, "shard", (F.col("sure") + F.col("more")).alias("blocks")))


def mix(rows: DataFrame, weights: DataFrame, n_shards: int = 16, key: str = "doc_id", source: str = "source",
        size: str = "size", seed: int = 0, block: int = BLOCK_WORDS, passes: int = PASSES) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``pieces`` to rows that have a size in words.

    ``weights`` has (``source``, ``weight``), one row per source; a source without one gives
    nothing.  ``pieces`` lists what the mix takes of a row: (shard from 0, pass from 0, first
    word, words).  ``taken`` is their sum, at most ``passes`` times the row's size.  A source's
    sum is within about a block of its target.

    A null source is a source of its own.  Null or negative sizes count as 0.  Rows with equal or
    null keys are kept; equal rows may differ in what is taken of them, but reruns agree on the
    whole.  Columns of ``rows`` that are named like an added one are replaced.
    """
    made = ["source_size", "target", "taken", "pieces"]
    words = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    rows = rows.drop(*made).withColumns({
        "__source": _named(F.col(source)), "__size": words,
        "__hash": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)})
    slices = max(1, -(-rows.count() // ROWS_PER_SLICE))
    rows = rows.withColumn("__slice", F.least(F.floor(F.col("__hash") / F.lit(2.0 ** 63) * slices), F.lit(slices - 1)))
    parts = rows.groupBy("__source", "__slice").agg(F.sum("__size").alias("n"))
    sizes = parts.groupBy("__source").agg(F.sum("n").alias("size"))
    weigh = weights.select(_named(F.col("source")).alias("__source"), "weight")
    targets = written(source_targets(sizes.join(weigh, "__source", "left"), passes), "mixture-targets")
    n_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block)
    ends = block_quotas(targets, "__source", n_blocks, n_shards).groupBy("__source").agg(
        F.array_sort(F.collect_list(F.struct("shard", "blocks"))).alias("quotas"))
    sources = written(targets.join(ends, "__source", "left").select(
        "__source", F.col("size").alias("source_size"), "target",
        F.transform("quotas.blocks", lambda b: F.least(b * block, F.col("size") * passes)).alias("__ends")), "mixture-quotas")

    below = Window.partitionBy("__source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    local = Window.partitionBy("__source", "__slice").orderBy("__hash", key, "__size").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("__source", "__slice", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("__below"))
    rows = (rows.withColumn("__at", F.coalesce(F.sum("__size").over(local), F.lit(0)))
            .join(starts, ["__source", "__slice"]).join(sources, "__source")
            .withColumn("__at", F.col("__at") + F.col("__below")))

    def piece(turn: Column, shard: Column, end: Column) -> Column:
        at = turn * F.col("source_size") + F.col("__at")
        past = F.when(shard > 0, F.get("__ends", shard - 1)).otherwise(0)
        first = F.greatest(at, past)
        return F.struct(shard.alias("shard"), turn.alias("pass"), (first - at).alias("first"),
                        (F.least(at + F.col("__size"), end) - first).alias("words"))

    turns = F.sequence(F.lit(0), F.lit(passes - 1))
    pieces = F.flatten(F.transform(turns, lambda turn: F.transform("__ends", lambda end, shard: piece(turn, shard, end))))
    pieces = F.coalesce(F.filter(pieces, lambda p: p["words"] > 0), F.array().cast("array<struct<shard:int,pass:int,first:bigint,words:bigint>>"))
    return (rows.withColumn("pieces", pieces)
            .withColumn("taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["words"]))
            .drop("__source", "__size", "__hash", "__slice", "__at", "__below", "__ends"))
