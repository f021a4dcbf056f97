"""Sort out junk and toxic documents with a model trained on weak labels.

Two faults are judged separately: ``junk`` (shouting, strewn marks, stuttering) and ``toxic``.

* Several labellers vote on every document: simple rules on characters and words, and
  labels given by hand where there are any.  They overlap, they err and they may abstain.
* Expectation-maximisation over the counts of vote patterns in the whole corpus estimates
  how often each labeller is right, and with that how likely each pattern means a fault.
* These likelihoods are the labels on which a linear scorer on hashed features learns.  It
  learns from at most about ``SAMPLE`` documents and then scores all of them.

The scorer sees whole words, their first bytes and how often kinds of characters follow each
other and words repeat, so it also finds what no rule lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import written
from airshed.llm.textblocks import U64, Block, byte_blocks, mix, powers, prefix_sums, word_spans, words
from airshed.llm.workers import frees_memory

SAMPLE = 20_000
FEATURE_BITS = 20
PREFIX_BYTES = 4
FAULTS = ("junk", "toxic")
JUNK_RULES = 3
ABSTAIN, FINE, FAULTY = 0, 1, 2
#: From this chance on a document counts as faulty.
LIKELY = 0.5

#: Common English insults, in three groups that vote apart.
INSULTS = (("idiot", "moron", "stupid", "dumb", "fool"), ("loser", "pathetic", "worthless", "disgusting"),
           ("scum", "trash", "clown", "garbage", "filth"))

#: Kinds of bytes: other ASCII marks, upper case, lower case, digit, blank, sentence marks, frequent junk marks, non-ASCII.
_KIND = np.zeros(256, np.int64)
_KIND[65:91], _KIND[97:123], _KIND[48:58] = 1, 2, 3
_KIND[[9, 10, 11, 12, 13, 32]] = 4
_KIND[[ord(c) for c in ".,;:'\"-?()"]] = 5
for _at, _mark in enumerate("!|%$&#*@"):
    _KIND[ord(_mark)] = 6 + _at
_KIND[128:] = 14
_KINDS = 15


def _hashes(listed: tuple[str, ...]) -> np.ndarray:
    return np.concatenate([words(b)[0] for b in byte_blocks(pa.array([" ".join(listed)]))])


def _kind_pairs(block: Block) -> np.ndarray:
    """How often each kind of byte follows each other kind, per document."""
    kind = _KIND[block.data]
    doc = np.repeat(np.arange(block.n_docs), np.diff(block.bounds))
    same = doc[1:] == doc[:-1]
    pairs = (doc[1:] * _KINDS + kind[:-1]) * _KINDS + kind[1:]
    return np.bincount(pairs[same], minlength=block.n_docs * _KINDS ** 2).reshape(block.n_docs, -1)


def _stutter(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document, the share of words that repeat the word before."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    again = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    return np.bincount(doc[1:][again], minlength=len(bounds) - 1) / np.maximum(np.diff(bounds), 1)


def _votes(block: Block) -> np.ndarray:
    """One column per rule: three on junk, then one per group of insults.  A rule finds a fault or abstains."""
    kinds = _kind_pairs(block).reshape(block.n_docs, _KINDS, _KINDS).sum(axis=2)
    size = np.maximum(kinds.sum(axis=1), 1)
    letters = np.maximum(kinds[:, 1] + kinds[:, 2], 1)
    shouting = np.where(kinds[:, 1] > 0.5 * letters, FAULTY, ABSTAIN)
    marked = np.where(kinds[:, 6:14].sum(axis=1) + kinds[:, 0] > 0.04 * size, FAULTY, ABSTAIN)
    hashes, bounds = words(block)
    stuttering = np.where(_stutter(hashes, bounds) > 0.2, FAULTY, ABSTAIN)
    doc = np.repeat(np.arange(block.n_docs), np.diff(bounds))
    count = lambda listed: np.bincount(doc[np.isin(hashes, _hashes(listed))], minlength=block.n_docs)
    return np.stack([shouting, marked, stuttering, *(np.where(count(group) > 0, FAULTY, ABSTAIN) for group in INSULTS)], axis=1)


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) without repeats: words, beginnings of longer words, and shares of kind pairs and stuttering by powers of two."""
    hashes, bounds = words(block)
    starts, ends, _ = word_spans(block)
    longer = ends - starts > PREFIX_BYTES
    sums = prefix_sums(block.data, fold_case=True)
    _, inverse = powers(max(len(block.data), 1))
    begin = mix((sums[starts[longer] + PREFIX_BYTES] - sums[starts[longer]]) * inverse[starts[longer]] + U64(1))
    doc = np.repeat(np.arange(block.n_docs), np.diff(bounds))
    pairs = _kind_pairs(block)
    share = np.column_stack([pairs / np.maximum(pairs.sum(axis=1), 1)[:, None], _stutter(hashes, bounds)])
    share = np.floor(np.log2(np.maximum(share, 1e-9)))
    at, pair = np.nonzero(share >= -6)
    style = mix(pair.astype(U64) * U64(16) - share[at, pair].astype(np.int64).astype(U64) + U64(1 << 40))
    key = np.concatenate([doc, doc[longer], at]).astype(U64) << U64(FEATURE_BITS) | np.concatenate([hashes, begin, style]) >> U64(64 - FEATURE_BITS)
    key = np.unique(key)
    return (key >> U64(FEATURE_BITS)).astype(np.int64), (key & U64((1 << FEATURE_BITS) - 1)).astype(np.int64)


@frees_memory
def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in byte_blocks(batch.column(1)):
            votes = _votes(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.n_docs),
                 pa.array((votes * 3 ** np.arange(votes.shape[1])).sum(axis=1).astype(np.int32))], ["doc_id", "votes"])


@frees_memory
def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in byte_blocks(batch.column(1)):
            doc, feature = _features(block)
            parts = np.split(feature.astype(np.int32), np.cumsum(np.bincount(doc, minlength=block.n_docs))[:-1])
            yield pa.RecordBatch.from_arrays(
                [c.slice(block.first, block.n_docs) for c in (batch.column(0), *batch.columns[2:])]
                + [pa.array([p.tobytes() for p in parts], pa.binary())], ["doc_id", *FAULTS, "votes", "features"])


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How likely each row of votes means a fault, by expectation-maximisation.

    ``counts`` says how many documents voted so.  Labellers are taken to err independently.
    An abstention says nothing, so how common the fault is follows from the first count of votes.
    """
    faulty, fine = (votes == FAULTY).sum(axis=1), (votes == FINE).sum(axis=1)
    chance = np.where(faulty > fine, 0.95, np.where(faulty > 0, 0.5, 0.02))
    prior = np.log(np.array([[1 - chance @ counts / counts.sum()], [chance @ counts / counts.sum()]]))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - chance), counts * chance])
        total = weight.sum(axis=1)[:, None] + 0.02
        log = prior * np.ones(len(counts))
        for labeller in votes.T:
            for vote in (FINE, FAULTY):
                rate = ((weight * (labeller == vote)).sum(axis=1)[:, None] + 0.01) / total
                log = log + np.where(labeller == vote, np.log(rate), 0)
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return chance


def _split(codes: np.ndarray, given: np.ndarray, fault: int) -> np.ndarray:
    """The votes on one fault, the label given by hand last."""
    digits = codes[:, None] // 3 ** np.arange(JUNK_RULES + len(INSULTS)) % 3
    return np.column_stack([digits[:, :JUNK_RULES] if fault == 0 else digits[:, JUNK_RULES:], given])


def fit(rows: list[np.ndarray], chance: np.ndarray, steps: int = 5000, rate: float = 0.3, shrink: float = 2e-4) -> np.ndarray:
    """Weights of a logistic model on sets of features, the last for the constant; most are 0."""
    size = 1 << FEATURE_BITS
    weight, squares = np.zeros(size + 1), np.full(size + 1, 1e-3)
    rng, order = np.random.default_rng(1), np.arange(len(rows))
    for _ in range(-(-steps * 64 // max(len(rows), 64)) if rows else 0):
        rng.shuffle(order)
        for at in range(0, len(order), 64):
            own = order[at:at + 64]
            doc = np.repeat(np.arange(len(own)), [len(rows[k]) for k in own])
            feature = np.concatenate([rows[k] for k in own])
            margin = np.bincount(doc, weight[feature], minlength=len(own)) + weight[-1]
            error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - chance[own]) / len(own)
            touched, place = np.unique(np.append(feature, size), return_inverse=True)
            slope = np.bincount(place, np.append(error[doc], error.sum()))
            squares[touched] += slope ** 2
            step = rate / np.sqrt(squares[touched])
            moved = weight[touched] - step * slope
            weight[touched] = np.sign(moved) * np.maximum(np.abs(moved) - step * shrink, 0)
    return weight.astype(np.float32)


def _chances(block: Block, weights: np.ndarray) -> list[np.ndarray]:
    """How likely each fault is, per document."""
    doc, feature = _features(block)
    margins = [np.bincount(doc, w[feature], minlength=block.n_docs) + w[-1] for w in weights]
    return [1 / (1 + np.exp(-np.clip(m, -50, 50))) for m in margins]


@frees_memory
def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in byte_blocks(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.n_docs), *map(pa.array, _chances(block, weights))], ["doc_id", *FAULTS])


@frees_memory
def _without_faulty(batches: Iterator[pa.RecordBatch], weights: np.ndarray, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in byte_blocks(batch.column(text)):
            fine = np.max(_chances(block, weights), axis=0) < LIKELY
            yield batch.slice(block.first, block.n_docs).filter(pa.array(fine))


def _labelled(ballots: DataFrame, labels: DataFrame) -> DataFrame:
    """Votes with the faults that labels by hand state; a missing label is an abstention."""
    given = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 0, FAULTY).when(F.col("quality") == 1, FINE)).alias("junk"),
        F.max(F.when(F.col("toxic") == 1, FAULTY).when(F.col("toxic") == 0, FINE)).alias("toxic"))
    return ballots.join(given, "doc_id", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(ABSTAIN)).alias(c) for c in FAULTS], "votes")


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """One row of feature weights per fault.

    ``labels`` has ``doc_id``, ``quality`` (0 is junk) and ``toxic`` (1 is toxic); either may
    be null.  Of a document's repeated labels the worse one counts.  The scorer learns from
    labelled documents, or from all if none is labelled.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    ballots = written(_labelled(texts.mapInArrow(_vote, f"doc_id {key}, votes int"), labels), "ballots")
    seen = ballots.groupBy(*FAULTS, "votes").agg(F.count("*").alias("n")).toPandas()  # at most one row per pattern
    if seen.empty:
        return np.zeros((len(FAULTS), (1 << FEATURE_BITS) + 1), np.float32)
    marked = int(seen["n"][(seen["junk"] != ABSTAIN) | (seen["toxic"] != ABSTAIN)].sum())
    pool = ballots.where("junk != 0 or toxic != 0") if marked else ballots
    share = min(1.0, sample / (marked or int(seen["n"].sum())))
    picked = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    chosen = pool.where(picked).dropDuplicates(["doc_id"])  # about ``sample`` rows at most, so texts need not move
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", *FAULTS, "votes").mapInArrow(
        _describe, f"doc_id {key}, junk int, toxic int, votes int, features binary").toPandas().sort_values("doc_id")
    features = [np.frombuffer(x, np.int32) for x in rows["features"]]
    weights = []
    for k, fault in enumerate(FAULTS):
        chance = estimate(_split(seen["votes"].to_numpy(), seen[fault].to_numpy(), k), seen["n"].to_numpy())
        known = dict(zip(zip(*(seen[c] for c in (*FAULTS, "votes"))), chance))
        weights.append(fit(features, np.array([known[x] for x in zip(*(rows[c] for c in (*FAULTS, "votes")))])))
    return np.stack(weights)


def judge(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, junk, toxic, kept): how likely each fault is, and whether neither is likely.

    Null and empty texts have no features but the constant, and are kept unless most documents have a fault.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(partial(_score, weights=weights), f"doc_id {key}, junk double, toxic double")
    return scored.withColumn("kept", (F.col("junk") < LIKELY) & (F.col("toxic") < LIKELY))


def drop_faulty(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents judged to have neither fault, with all columns."""
    return docs.mapInArrow(partial(_without_faulty, weights=train(docs, labels), text=docs.columns.index("text")), docs.schema)
