"""Whole-array text work inside a task: byte blocks, words and their hashes.

Texts arrive as Arrow string columns.  ``byte_blocks`` cuts a column into blocks of about
a quarter of a megabyte whose bytes lie back to back, so that numpy handles thousands of documents in
one call.  A document is never split; a very long one is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: One random 64-bit value per byte; the second row folds A-Z onto a-z.
_VALUES = np.random.default_rng(20240501).integers(0, 1 << 63, 256, dtype=np.int64).astype(U64) * U64(2) + U64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


@dataclass
class Block:
    """Documents ``first`` to ``first + len(bounds) - 2`` of a column, as one byte array."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's bits over the whole word."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def byte_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's UTF-8 bytes in blocks; a null counts as an empty text."""
    first = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_binary()).fill_null(b"")
        if not len(part):
            continue
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(part):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
            yield Block(first + at, data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
            at = end
        first += len(part)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's first ``n`` powers and their inverses, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U64)
        if size > 8 * BLOCK_BYTES:  # only for this one very long text
            out = tuple(_powers)
            _powers[:] = [np.ones(1, U64), np.ones(1, U64)]
            return out
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """``s`` with ``(s[j] - s[i]) * inverse[i]`` as the hash of bytes i to j."""
    power, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((_FOLDED if fold_case else _VALUES)[data] * power, out=sums[1:])
    return sums


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the block's words start and end, and for each document where its words begin.

    A word is a run of bytes other than ASCII white space.
    """
    data, bounds = block.data, block.bounds
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    space = _IS_SPACE[data]
    inner = bounds[1:-1]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[inner[inner < len(data)]] = True
    after[inner[inner > 0] - 1] = True
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the block's words with A-Z folded, and for each document where its words begin."""
    starts, ends, bounds = word_spans(block)
    if not len(starts):
        return np.empty(0, U64), bounds
    sums = prefix_sums(block.data, fold_case=True)
    _, inverse = powers(len(block.data))
    return mix((sums[ends] - sums[starts]) * inverse[starts]), bounds
