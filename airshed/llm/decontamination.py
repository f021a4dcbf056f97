"""Find where documents repeat passages of benchmark items, with Spark expressions only.

An item counts as leaked where a window of it, ``WINDOW`` words in a row, occurs in a
document.  The search is a set join with prefix filtering.  Windows and documents are seen
as sets of short shingles with their positions.  A window can only occur where its rarest
shingle does, so that shingle alone proposes places.  Places that the document's length
rules out go, and at the rest every other shingle of the window must stand at its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import ROW, numbered, written

WINDOW = 10
SHINGLE = 4
#: ASCII characters other than digits and letters separate words; A-Z are lower-cased first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(folded, SEPARATORS), "")


def _shingles(array: str, size: int) -> Column:
    """Hashes of every ``size`` words in a row; none where there are fewer words."""
    ends = F.when(F.size(array) >= size, F.sequence(F.lit(0), F.size(array) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(ends, lambda i: F.xxhash64(F.lit(size), *[F.get(F.col(array), i + k) for k in range(size)]))


def _windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """One row per distinct window: its items, length, shingle size and shingle hashes."""
    split = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    cut = split.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0))), lambda i: F.slice("w", i + 1, window))).alias("w"))
    merged = cut.groupBy("w").agg(F.collect_set("item_id").alias("items"))
    hashes = F.lit(None).cast("array<bigint>")
    for size in range(shingle, 0, -1):
        wanted = F.size("w") >= size if size == shingle else F.size("w") == size
        hashes = F.when(wanted, _shingles("w", size)).otherwise(hashes)
    return merged.select(F.xxhash64("w").alias("window_id"), "items", F.size("w").alias("length"),
                         F.least(F.size("w"), F.lit(shingle)).alias("size"), hashes.alias("shingles"))


def find_windows(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, start, length, items) of every place where a window of an item occurs.

    ``start`` counts the document's words from 0.  An item of fewer words than ``window`` is
    one window; an item without words has none.  ``doc_id`` must be unique and not null.
    """
    windows = written(_windows(items, window, shingle), "benchmark-windows")
    parts = windows.select("window_id", "length", "size", F.posexplode("shingles").alias("offset", "hash"))
    known = parts.select("hash").distinct()
    split = docs.select("doc_id", words(F.col("text")).alias("w"))
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most ``shingle`` values
    found = None
    for size in sorted(sizes):
        part = split.select("doc_id", F.size("w").alias("n_words"), F.posexplode(_shingles("w", size)).alias("at", "hash"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.limit(0).select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"),
                                    F.array().cast(windows.schema["items"].dataType).alias("items"))
    hits = written(found.join(known, "hash", "left_semi"), "benchmark-hits")
    counts = hits.groupBy("hash").agg(F.count("*").alias("seen"))
    rarest = (parts.join(counts, "hash").groupBy("window_id", "length")  # no place for a shingle never seen
              .agg(F.min(F.struct("seen", "offset", "hash")).alias("r"), F.count("*").alias("matched"),
                   F.first("size").alias("size"))
              .where(F.col("matched") == F.col("length") - F.col("size") + 1)
              .select("window_id", "length", F.col("r.offset").alias("offset"), F.col("r.hash").alias("hash")))
    places = (hits.join(rarest, "hash").withColumn("start", F.col("at") - F.col("offset"))
              .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
              .select("doc_id", "start", "window_id"))
    needed = places.join(windows.select("window_id", "length", "items", "shingles"), "window_id")
    checks = needed.select("doc_id", "start", "window_id", F.size("shingles").alias("n"),
                           F.posexplode("shingles").alias("offset", "hash")) \
        .withColumn("at", F.col("start") + F.col("offset"))
    true = (checks.join(hits.select("doc_id", "at", "hash"), ["doc_id", "at", "hash"])
            .groupBy("doc_id", "start", "window_id").agg(F.count("*").alias("held"), F.first("n").alias("n"))
            .where(F.col("held") == F.col("n")))
    return true.join(windows.select("window_id", "length", "items"), "window_id").select("doc_id", "start", "length", "items")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: its words, those inside a leaked window, the items leaked and a verdict.

    ``doc_id`` may be null or occur more than once.
    """
    rows = numbered(docs.select("doc_id", "text"))
    found = find_windows(rows.select(F.col(ROW).alias("doc_id"), "text"), items, window)
    by_place = Window.partitionBy("doc_id").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    reached = F.coalesce(F.max(end).over(by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hit = (found.withColumn("new", F.greatest(end - F.greatest(F.col("start"), reached), F.lit(0)))
           .groupBy("doc_id").agg(F.sum("new").alias("n_hit"),
                                  F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    hit = hit.select(F.col("doc_id").alias(ROW), "n_hit", F.size("items").cast("long").alias("n_items"), F.array_join(ids, ",").alias("ids"))
    counted = rows.select(ROW, "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hit, ROW, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows in which no window of any item occurs; ``doc_id`` may be null or occur more than once."""
    rows = numbered(docs)
    found = find_windows(rows.select(F.col(ROW).alias("doc_id"), "text"), items, window)
    return rows.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)
