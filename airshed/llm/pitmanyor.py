"""Score texts with a hierarchical Pitman-Yor language model learned from the corpus.

Every context has a restaurant.  Its customers are the words seen in that context, and each
table serves one word.  Tables are customers of the parent restaurant that all contexts
share, so a word that is new to a context is as likely as it is common elsewhere.

A word opens a restaurant of its own once it is frequent: with N training tokens, at least
``sqrt(N) / RESTAURANTS`` times.  The context of a token is the nearest word before it that has one.
So contexts grow in number with the corpus, yet there are never more than
``RESTAURANTS * sqrt(N)``, few enough for every task to know the totals of all.

The parent draws its words from a base without repeats, so each word has one table there, and a
new table stands for a word never seen: the model covers the known words and
one event for any other word, and its probabilities add up to 1.

Gibbs sweeps draw the number of tables of each word in each context given all others.  The
predictive probabilities of the sweeps after the first are averaged.

Work is split by word.  The scan writes, for each block of documents and each range of word
hashes, which words stand where.  Counts are merged range by range, sweeps exchange only one
total per context, and scores are added up per document.  Rows are streamed, so a word
that makes up a third of all text needs no more memory than another.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import written
from airshed.llm.textblocks import U64, byte_blocks, mix, words
from airshed.llm.workers import frees_memory

FOLDS, HELD_FOLD = 7, 2
RESTAURANTS = 4
SWEEPS = 3
STRENGTH = 1.0
#: Up to so many customers the tables are drawn exactly; later ones open tables at their mean rate.
EXACT = 48
TOKENS_PER_BLOCK = 1_500_000
DOCS_PER_BLOCK = 60_000
BYTES_PER_RANGE = 24 << 20
END = mix(np.array([12345], U64))[0]
#: Stands for a missing document id in arrays of ids.
NO_ID = np.iinfo(np.int64).min
#: The part of the rows that list a block's documents.
DOCS = -1
POSTINGS = "part int, block long, learners int, words binary, sizes binary, docs binary, contexts binary"
SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("learners", pa.int32())]
                   + [(k, pa.binary()) for k in ("words", "sizes", "docs", "contexts")])
SUMS = pa.schema([("part", pa.int32()), ("block", pa.int64())] + [(k, pa.binary()) for k in ("docs", "known", "base_scores", "scores")])
RESULT = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("base_score", pa.float64()), ("score", pa.float64())])
PAIRS = "part int, words binary, contexts binary, counts binary"


def is_held_out(doc_ids: np.ndarray) -> np.ndarray:
    """Documents the model does not learn from, by the CRC-32 of their id as text."""
    return np.array([i != NO_ID and zlib.crc32(str(i).encode()) % FOLDS == HELD_FOLD for i in doc_ids.tolist()], bool)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one after the other, so that only one is copied at a time."""
    for k in range(batch.num_rows):
        yield batch.slice(k, 1).to_pylist()[0]


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy(zero_copy_only=False)


@frees_memory
def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, and the end, occurs in the training texts of a task's blocks."""
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        word, count = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count.astype(np.int64))], ["word", "n"])

    for batch in batches:
        learn = ~is_held_out(_ids(batch.column(0)))
        for block in byte_blocks(batch.column(1)):
            hashes, bounds = words(block)
            own = learn[block.first:block.first + block.n_docs]
            held += [hashes[np.repeat(own, np.diff(bounds))], np.full(own.sum(), END)]
            if sum(map(len, held)) > TOKENS_PER_BLOCK:
                yield flush()
    if held:
        yield flush()


def _context_type(n_openers: int) -> np.dtype:
    """The smallest type that holds all context numbers."""
    return np.min_scalar_type(n_openers)


def _tokens(block, openers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, document, context) of all tokens of a block, with one end per document.

    Context k is the k-th of ``openers``, the words with a restaurant; 0 means none came before.
    """
    hashes, bounds = words(block)
    counts = np.diff(bounds)
    doc = np.repeat(np.arange(block.n_docs), counts + 1)
    at_end = np.cumsum(counts + 1) - 1
    word = np.full(len(doc), END)
    inner = np.ones(len(doc), bool)
    inner[at_end] = False
    word[inner] = hashes
    place = np.minimum(np.searchsorted(openers, word), len(openers) - 1)
    last = np.maximum.accumulate(np.where(openers[place] == word, np.arange(len(doc)), -1))
    last = np.concatenate([[-1], last[:-1]])
    seen = last >= (np.cumsum(counts + 1) - counts - 1)[doc]  # in the same document
    context = np.where(seen, place[last] + 1, 0).astype(_context_type(len(openers)))
    return word, doc, context


@frees_memory
def _index(batches: Iterator[pa.RecordBatch], parts: int, openers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per block a row that lists its documents, those to learn from first, and a row for each range of words."""
    held: list[tuple] = []
    tokens = docs = first_row = 0

    def flush() -> pa.RecordBatch:
        ids = np.concatenate([h[0] for h in held]).astype(np.int64)
        first = np.cumsum([0] + [len(h[0]) for h in held])
        word, context = (np.concatenate([h[k] for h in held]) for k in (1, 3))
        left_out = is_held_out(ids)
        order = np.argsort(left_out, kind="stable")
        number = np.empty(len(ids), np.uint16)
        number[order] = np.arange(len(ids))
        doc = number[np.concatenate([h[2] + a for h, a in zip(held, first)])]
        shared = {"block": first_row, "learners": int((~left_out).sum())}
        listed = {"part": DOCS, **shared, "docs": ids[order].tobytes(), "sizes": np.bincount(doc, minlength=len(ids)).tobytes()}
        order = np.argsort(word, kind="stable")
        word, doc, context = word[order], doc[order], context[order]
        new = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.append(new, len(word))).astype(np.uint32)
        limits = np.array([(k << 64) // parts for k in range(1, parts)], dtype=U64)
        cuts = [0, *np.searchsorted(word[new], limits).tolist(), len(new)]
        places = np.append(new, len(word))
        rows = [{"part": p, **shared, "words": word[new[a:b]].tobytes(), "sizes": sizes[a:b].tobytes(),
                 "docs": doc[places[a]:places[b]].tobytes(), "contexts": context[places[a]:places[b]].tobytes()}
                for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        held.clear()
        return pa.RecordBatch.from_pylist([listed, *rows], SCHEMA)

    for batch in batches:
        ids, rows = _ids(batch.column(0)), batch.column(2).to_numpy()
        for block in byte_blocks(batch.column(1)):
            for at in range(0, 1 if block.n_docs <= DOCS_PER_BLOCK else block.n_docs, DOCS_PER_BLOCK):
                word, doc, context = _tokens(block, openers)
                own = slice(None) if block.n_docs <= DOCS_PER_BLOCK else (doc >= at) & (doc < at + DOCS_PER_BLOCK)
                part_ids = ids[block.first + at:block.first + min(block.n_docs, at + DOCS_PER_BLOCK)]
                if held and (tokens + len(word) > TOKENS_PER_BLOCK or docs + len(part_ids) > DOCS_PER_BLOCK):
                    yield flush()
                    tokens = docs = 0
                if not held:
                    first_row = int(rows[block.first + at])
                held.append((part_ids, word[own], doc[own] - at, context[own]))
                tokens, docs = tokens + len(word), docs + len(part_ids)
    if held:
        yield flush()


def _read(row: dict, context_type: np.dtype) -> tuple[np.ndarray, ...]:
    kinds = {"words": U64, "sizes": np.uint32, "docs": np.uint16, "contexts": context_type}
    return tuple(np.frombuffer(row[k] or b"", t) for k, t in kinds.items())


def _merge(word: np.ndarray, context: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up the counts of equal (word, context) pairs; sorted by both."""
    order = np.lexsort((context, word))
    word, context, count = word[order], context[order], count[order]
    new = np.concatenate([[True], (word[1:] != word[:-1]) | (context[1:] != context[:-1])]) if len(word) else np.zeros(0, bool)
    return word[new], context[new], np.add.reduceat(count, np.flatnonzero(new)) if len(word) else count


@frees_memory
def _count(batches: Iterator[pa.RecordBatch], context_type: np.dtype) -> Iterator[pa.RecordBatch]:
    """Training counts of each block and range."""
    for batch in batches:
        for row in _rows(batch):
            word, sizes, docs, contexts = _read(row, context_type)
            learn = docs < row["learners"]
            word, context, count = _merge(np.repeat(word, sizes)[learn], contexts[learn], np.ones(learn.sum(), np.int64))
            yield pa.RecordBatch.from_pylist([{"part": row["part"], "words": word.tobytes(), "contexts": context.tobytes(),
                                               "counts": count.astype(np.int64).tobytes()}],
                                             pa.schema([("part", pa.int32())] + [(k, pa.binary()) for k in ("words", "contexts", "counts")]))


@frees_memory
def _sum_up(batches: Iterator[pa.RecordBatch], context_type: np.dtype) -> Iterator[pa.RecordBatch]:
    """One row per range: its merged counts, and what the whole model needs to know of them."""
    schema = pa.schema([("part", pa.int32()), ("words", pa.binary()), ("contexts", pa.binary()), ("counts", pa.binary()),
                        ("stats", pa.list_(pa.int64()))])
    part, found, size = None, [], 0

    def close() -> pa.RecordBatch:
        word, context, count = _merge(*(np.concatenate(x) for x in zip(*found)))
        of_word = np.diff(np.append(np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])), len(word))) if len(word) else np.empty(0)
        stats = [len(of_word), *[int((x == k).sum()) for x in (count, of_word) for k in (1, 2)]]
        return pa.RecordBatch.from_pylist([{"part": part, "words": word.tobytes(), "contexts": context.tobytes(),
                                            "counts": count.astype(np.int64).tobytes(), "stats": stats}], schema)

    for batch in batches:
        for row in _rows(batch):
            if part is not None and row["part"] != part:
                yield close()
                found, size = [], 0
            part = row["part"]
            found.append(_pairs(row, context_type))
            size += len(found[-1][0])
            if len(found) > 8 and size > 2 * len(found[0][0]):
                found = [_merge(*(np.concatenate(x) for x in zip(*found)))]
                size = len(found[0][0])
    if part is not None:
        yield close()


@dataclass
class Totals:
    """What all ranges share: sizes, discounts, and the tables per context at first and after each sweep."""

    n_words: int
    n_contexts: int
    discount: float
    parent_discount: float
    customers: np.ndarray | None = None
    tables: list[np.ndarray] = field(default_factory=list)

    @property
    def context_type(self) -> np.dtype:
        return _context_type(self.n_contexts - 1)


def _log_partitions(discount: float) -> np.ndarray:
    """Logarithms of the weights of c customers at t tables (generalised Stirling numbers)."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[0, 0] = 0
    for c in range(1, EXACT + 1):
        for t in range(1, c + 1):
            stay = c - 1 - t * discount
            out[c, t] = np.logaddexp(out[c - 1, t - 1], out[c - 1, t] + np.log(stay) if stay > 0 else -np.inf)
    return out


def _draw(count: np.ndarray, appeal: np.ndarray, rng: np.random.Generator, weights: np.ndarray, discount: float, others: np.ndarray) -> np.ndarray:
    """Tables for ``count`` customers of one word; ``appeal`` is the parent's probability of it."""
    tables = np.ones(len(count), np.int64)
    first = np.minimum(count, EXACT)
    for c in range(2, EXACT + 1):
        at = np.flatnonzero(first == c)
        if len(at):
            t = np.arange(1, c + 1)
            grown = np.cumsum(np.log(STRENGTH + discount * (others[at][:, None] + t - 1)), axis=1)
            log = weights[c, 1:c + 1] + t * np.log(appeal[at])[:, None] + grown
            share = np.cumsum(np.exp(log - log.max(axis=1, keepdims=True)), axis=1)
            tables[at] = 1 + (share < (rng.random(len(at)) * share[:, -1])[:, None]).sum(axis=1)
    late = np.flatnonzero(count > EXACT)
    if len(late):
        rate = (STRENGTH + discount * (others[late] + tables[late])) * appeal[late]
        tables[late] = np.minimum(tables[late] + rng.poisson(rate * np.log((count[late] + rate) / (EXACT + rate))), count[late])
    return tables


def _seatings(part: int, word: np.ndarray, context: np.ndarray, count: np.ndarray, totals: Totals, sweeps: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(number of the word, tables of each pair, tables of each word) after each sweep; the same whenever it is repeated."""
    new = np.concatenate([[True], word[1:] != word[:-1]]) if len(word) else np.zeros(0, bool)
    number = np.cumsum(new) - 1
    tables, weights = np.ones(len(word), np.int64), _log_partitions(totals.discount)
    for sweep in range(sweeps):
        rng = np.random.default_rng([part, sweep])
        before = totals.tables[sweep]
        of_word = np.bincount(number, tables).astype(float)
        appeal = (of_word[number] - totals.parent_discount) / (before.sum() + STRENGTH)
        tables = _draw(count, appeal, rng, weights, totals.discount, np.maximum(before[context] - tables, 0))
        yield number, tables, np.bincount(number, tables)


def _pairs(row: dict, context_type: np.dtype) -> tuple[np.ndarray, ...]:
    return np.frombuffer(row["words"], U64), np.frombuffer(row["contexts"], context_type), np.frombuffer(row["counts"], np.int64)


@frees_memory
def _seat(batches: Iterator[pa.RecordBatch], totals: Totals) -> Iterator[pa.RecordBatch]:
    """Customers and tables that each range adds to its contexts, after the next sweep; at first each pair has one table."""
    for batch in batches:
        for row in _rows(batch):
            word, context, count = _pairs(row, totals.context_type)
            tables = np.ones(len(word), np.int64)
            for _, tables, _ in _seatings(row["part"], word, context, count, totals, len(totals.tables)):
                pass
            sums = [np.bincount(context, x, minlength=1).astype(np.int64) for x in (count, tables)]
            own = np.flatnonzero(sums[0])
            yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(x[own]) for x in sums)], ["context", "customers", "tables"])


class _Range:
    """Averaged log probabilities for the words of one range."""

    def __init__(self, part: int, word: np.ndarray, context: np.ndarray, count: np.ndarray, totals: Totals) -> None:
        self.chance, self.backoff = np.zeros(len(word)), None
        self.n_contexts = totals.n_contexts
        self.unknown = np.zeros(self.n_contexts)
        self.words, first = np.unique(word, return_index=True)
        self.seen = np.add.reduceat(count, first) if len(word) else np.empty(0, np.int64)
        self.key = np.repeat(np.arange(len(self.words)), np.diff(np.append(first, len(word)))) * self.n_contexts + context
        self.parent = np.zeros((len(self.words), SWEEPS - 1))
        self.share = np.zeros((self.n_contexts, SWEEPS - 1))
        d, size = totals.discount, totals.customers + STRENGTH
        seatings = _seatings(part, word, context, count, totals, SWEEPS)
        for sweep, (_, tables, of_word) in enumerate(seatings):
            if sweep:
                at, after = sweep - 1, totals.tables[sweep + 1]
                self.share[:, at] = (STRENGTH + d * after) / size
                if len(word):
                    self.parent[:, at] = (of_word - totals.parent_discount) / (after.sum() + STRENGTH)
                    self.chance += (count - d * tables) / size[context] / (SWEEPS - 1)
                self.unknown += self.share[:, at] * (STRENGTH + totals.parent_discount * totals.n_words) / (after.sum() + STRENGTH) / (SWEEPS - 1)

    def look_up(self, word: np.ndarray, sizes: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(training count, log10 probability) of each token."""
        at = np.searchsorted(self.words, word)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == word[known]
        at, known = np.repeat(np.where(known, at, 0), sizes), np.repeat(known, sizes)
        chance = self.unknown[context]
        count = np.zeros(len(at), np.int64)
        if known.any():
            at, own = at[known], context[known]
            key = at * self.n_contexts + own
            place = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            direct = np.where(self.key[place] == key, self.chance[place], 0.0)
            chance[known] = direct + (self.parent[at] * self.share[own]).mean(axis=1)
            count[known] = self.seen[at]
        return count, np.log10(chance)


@frees_memory
def _score(batches: Iterator[pa.RecordBatch], totals: Totals) -> Iterator[pa.RecordBatch]:
    """What each range adds to the scores of each block's documents; a range's counts arrive before its postings."""
    model, part = None, None
    n = int(totals.customers.sum())
    for batch in batches:
        for row in _rows(batch):
            if row["part"] != part:
                part = row["part"]
                pairs = _pairs(row, totals.context_type) if row["counts"] is not None else (np.empty(0, U64), np.empty(0, np.int64), np.empty(0, np.int64))
                model = _Range(part, *pairs, totals)
            if row["counts"] is not None:
                continue
            word, sizes, docs, contexts = _read(row, totals.context_type)
            count, score = model.look_up(word, sizes, contexts)
            base = np.log10((count + 1) / (n + totals.n_words + 1))
            present = np.unique(docs)
            known, base, score = (np.bincount(docs, x)[present] for x in (count > 0, base, score))
            yield pa.RecordBatch.from_pylist([{"part": part, "block": row["block"], "docs": present.tobytes(), "known": known.astype(np.uint32).tobytes(),
                                               "base_scores": base.tobytes(), "scores": score.tobytes()}], SUMS)


@frees_memory
def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; the list of a block's documents arrives before their scores."""
    listed, sums = None, np.empty((3, 0))

    def close() -> pa.RecordBatch:
        ids = np.frombuffer(listed["docs"], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=ids == NO_ID), pa.array(np.arange(len(ids)) >= listed["learners"]), pa.array(np.frombuffer(listed["sizes"], np.int64)),
             pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], schema=RESULT)

    for batch in batches:
        for row in _rows(batch):
            if row["part"] == DOCS:
                if listed:
                    yield close()
                listed, sums = row, np.zeros((3, len(row["docs"]) // 8))
                continue
            at = np.frombuffer(row["docs"], np.uint16)
            for k, (name, kind) in enumerate({"known": np.uint32, "base_scores": float, "scores": float}.items()):
                sums[k, at] += np.frombuffer(row[name], kind)
    if listed:
        yield close()


def _frequent_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that open a restaurant; at most ``RESTAURANTS * sqrt(N)``, and the end.

    An end has nothing after it, so its restaurant stays empty.
    """
    found = written(texts.mapInArrow(_frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-frequencies")
    total = found.agg(F.sum("n")).first()[0] or 0
    frequent = found.filter(F.col("n") >= math.sqrt(total) / RESTAURANTS).select("word").toArrow()
    return np.union1d(frequent.column("word").to_numpy().view(U64), [END])


def score_texts(docs: DataFrame) -> DataFrame:
    """Per document: the log10 probability of its text, and that of a unigram model to compare.

    Tokens are the words with A-Z folded, then one end.  Null and empty texts are an end only.
    The model learns from all documents but those ``is_held_out`` names, and scores all.
    Every row gets a result of its own, also where ids repeat or are missing; the model learns from
    rows without an id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, size // BYTES_PER_RANGE)
    openers = _frequent_words(texts)
    kind = _context_type(len(openers))
    # A block goes by the number of its first row.  It is written with the postings, so it holds for the rest of the run.
    postings = written(texts.withColumn("row", F.monotonically_increasing_id())
                       .mapInArrow(partial(_index, parts=parts, openers=openers), POSTINGS), "postings")
    listed, postings = postings.filter(F.col("part") == DOCS), postings.filter(F.col("part") != DOCS)
    counts = written(postings.mapInArrow(partial(_count, context_type=kind), PAIRS).repartition("part").sortWithinPartitions("part")
                     .mapInArrow(partial(_sum_up, context_type=kind), PAIRS + ", stats array<long>"), "word-counts")
    stats = [x or 0 for x in counts.agg(*(F.sum(F.col("stats")[k]) for k in range(5))).first()]
    discount = lambda once, twice: min(0.95, max(0.05, once / max(once + 2 * twice, 1)))
    totals = Totals(stats[0], len(openers) + 1, discount(*stats[1:3]), discount(*stats[3:5]))
    for _ in range(SWEEPS + 1):
        found = (counts.drop("stats").mapInArrow(partial(_seat, totals=totals), "context long, customers long, tables long")
                 .groupBy("context").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toArrow())  # a row per context
        at, customers, tables = (found.column(k).to_numpy() for k in range(3))
        totals.customers, now = np.zeros(totals.n_contexts), np.zeros(totals.n_contexts)
        totals.customers[at], now[at] = customers, tables
        totals.tables.append(now)
    model = counts.drop("stats").withColumn("block", F.lit(-1).cast("long"))
    rows = postings.unionByName(model, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", "block")
    sums = rows.mapInArrow(partial(_score, totals=totals), "part int, block long, docs binary, known binary, base_scores binary, scores binary")
    found = (listed.select("part", "block", "learners", "docs", "sizes").unionByName(sums, allowMissingColumns=True)
             .repartition("block").sortWithinPartitions("block", "part")
             .mapInArrow(_add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known",
                        F.lit(int(totals.customers.sum())).cast("long").alias("train_tokens"), "base_score", "score")
