"""Draw documents that resemble a target set, by importance weights over hashed word runs.

Each task puts the distinct words of its batch, with the delimiters around them, into an
Aho-Corasick automaton.  A word carries its CRC-32 and its length, so a scan emits these two
numbers for every word of a text, and no word is hashed twice.  The CRC of several words in a
row follows from the numbers of the adjacent words alone.  Taken modulo ``BUCKETS``, CRCs are
buckets.  How much more common a bucket is in the target than in the corpus is its gain, and
the sum of gains over a document's word runs is its weight.

Adding Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to the exponentials of their weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import written
from airshed.llm.textblocks import Block, byte_blocks
from airshed.llm.workers import frees_memory

BUCKETS = 10_000
#: Weights and noise are in thousandths.
UNITS = 1000
#: A longer text is scanned in parts of about this size.
PART_BYTES = 1 << 20
ROWS_PER_SLICE = 200_000
#: A-Z become a-z; every ASCII byte that is neither a letter nor a digit becomes a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@cache
def _shifts() -> np.ndarray:
    """Table k, for k = 0, 1 ... 31, appends 2**k zero bytes to a CRC: one row of 256 values for each of its bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(0xEDB88320), byte >> 1)
    values = np.arange(256, dtype=np.uint32)
    tables = [np.stack([byte, values, values << np.uint32(8), values << np.uint32(16)])]
    for _ in range(31):
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from their own and the second's length in bytes."""
    longest = int(length.max()).bit_length() if len(length) else 0
    for k in range(longest):
        first = np.where(length >> k & 1, _through(_shifts()[k], first), first)
    return first ^ second


def _parts(text: str) -> Iterator[str]:
    at = 0
    while at < len(text) - 1:
        end = text.find(" ", min(at + PART_BYTES, len(text) - 1))
        yield text[at:end + 1]
        at = end


def _scan(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word of the block, and for each document where its words begin."""
    joints = np.arange(block.n_docs + 1) + block.bounds  # a space before, between and after the documents
    data = np.full(len(block.data) + block.n_docs + 1, 32, np.uint8)
    inside = np.ones(len(data), bool)
    inside[joints] = False
    data[inside] = block.data
    text = data.tobytes().translate(_FOLD).decode("latin-1")  # a character per byte
    crcs, lengths, ends, start = [], [], [], 0
    for part in _parts(text):
        words = sorted(set(part.split()))
        if words:
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for k, word in enumerate(words):
                automaton.add_word(f" {word} ", k)
            automaton.make_automaton()
            found = np.fromiter(chain.from_iterable(automaton.iter(part)), np.int64).reshape(-1, 2)
            crcs.append(np.array([zlib.crc32(w.encode("latin-1")) for w in words], np.uint32)[found[:, 1]])
            lengths.append(np.array([len(w) for w in words], np.int64)[found[:, 1]])
            ends.append(found[:, 0] + start)
        start += len(part) - 1
    if not crcs:
        return np.empty(0, np.uint32), np.empty(0, np.int64), np.zeros(block.n_docs + 1, np.int64)
    return np.concatenate(crcs), np.concatenate(lengths), np.searchsorted(np.concatenate(ends), joints, "right")


def _runs(block: Block, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 ... words: the bucket of every run, and the number of its document in the block."""
    words, lengths, bounds = _scan(block)
    doc = np.repeat(np.arange(block.n_docs), np.diff(bounds))
    crcs, space = words, np.uint32(zlib.crc32(b" "))
    yield crcs % BUCKETS, doc
    for n in range(1, longest):
        crcs = joined_crc(crcs[:-1], np.full(max(len(crcs) - 1, 0), space), np.ones(max(len(crcs) - 1, 0), np.int64))
        crcs = joined_crc(crcs, words[n:], lengths[n:])
        same = doc[n:] == doc[:len(doc) - n] if len(doc) > n else np.empty(0, bool)
        yield crcs[same] % BUCKETS, doc[n:][same]


@frees_memory
def _count(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for block in byte_blocks(batch.column(0), PART_BYTES):
            for buckets, _ in _runs(block, longest):
                counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])


@frees_memory
def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = []
        for block in byte_blocks(batch.column(0), PART_BYTES):
            sums = np.zeros((3, block.n_docs), np.int64)
            for k, (buckets, doc) in enumerate(_runs(block, longest)):
                sums[0] += np.bincount(doc, minlength=block.n_docs) if k == 0 else 0
                sums[1] += np.bincount(doc, minlength=block.n_docs)
                np.add.at(sums[2], doc, gains[buckets])
            totals.append(sums)
        columns = np.concatenate(totals, axis=1) if totals else np.zeros((3, 0), np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, columns)],
                                         [*batch.schema.names[1:], "n_words", "n_features", "weight"])


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, text: str = "text") -> np.ndarray:
    """For each bucket, how much more common it is in the target's texts, as a log ratio in thousandths.

    Counts start at one.  Only the table of buckets, whose size is fixed, comes to the driver.
    """
    counted = [np.zeros(BUCKETS), np.zeros(BUCKETS)]
    for counts, rows in zip(counted, (docs, target)):
        for r in rows.select(text).mapInArrow(partial(_count, longest=longest), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
            counts[r.bucket] = r.n
    own, wanted = counted
    return np.floor(UNITS * np.log((wanted + 1) * (own.sum() + BUCKETS) / ((own + 1) * (wanted.sum() + BUCKETS)))).astype(np.int64)


def _noise(key: Column, seed: int) -> Column:
    """Standard Gumbel noise in thousandths, from the first 32 bits of a seeded SHA-256 of the key."""
    bits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-UNITS * F.log(-F.log((bits.cast("double") + 0.5) / 2.0 ** 32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_features, weight, score, rank) of every document; ``rank`` is null for those not drawn.

    Features are all runs of 1 to ``longest`` words.  Of the documents with ``least_words`` or
    more, ``percent`` percent are drawn: those with the highest scores, ties to the smaller key.
    Null and empty texts have no features and the weight 0.  Every row gives one row, also where
    keys repeat or are null; among equal scores a null key comes last.
    """
    gains = bucket_gains(docs, target, longest, text)
    kind = docs.schema[key].dataType.simpleString()
    weighed = docs.select(text, F.col(key).alias("key")).mapInArrow(
        partial(_weigh, gains=gains, longest=longest), f"key {kind}, n_words long, n_features long, weight long")
    scored = written(weighed.withColumn("score", F.col("weight") + _noise(F.col("key"), seed)), "importance-scores")
    able = F.col("n_words") >= least_words
    n_able = scored.where(able).count()

    # Sorted rows are numbered within their partition; the partitions' sizes give the rest of the rank.
    order = [F.desc("score"), F.asc_nulls_last("key")]
    ranked = written(scored.where(able).repartitionByRange(-(-n_able // ROWS_PER_SLICE) or 1, *order).sortWithinPartitions(*order)
                     .withColumn("at", F.monotonically_increasing_id()), "importance-order")
    part = F.shiftright("at", 33).alias("part")
    sizes = {r.part: r.n for r in ranked.groupBy(part).agg(F.count("*").alias("n")).collect()}  # one row per slice
    before, total = {}, 0
    for k in sorted(sizes):
        before[k], total = total, total + sizes[k]
    starts = docs.sparkSession.createDataFrame(sorted(before.items()), "part long, start long")
    rank = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    ranked = ranked.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "rank", F.when(rank <= percent * n_able // 100, rank)).select(*scored.columns, "rank")
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))).withColumnRenamed("key", key)
