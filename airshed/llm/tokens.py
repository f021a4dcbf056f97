"""Token ids of whole texts from a tokenizer file, word by word instead of text by text.

The tokenizer never joins text across white space, so each distinct word of a batch is
encoded once and its ids are copied to wherever the word stands.  Words of Latin letters
with closing ASCII punctuation share the ids of the bare word as well.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER = "word_bpe_49k.json"
_PLAIN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-/:-@\[-`{-~]*)$"
Ragged = tuple[np.ndarray, np.ndarray, np.ndarray]


def gather(rows: Ragged, wanted: np.ndarray) -> Ragged:
    """The wanted rows of (values, starts, sizes), back to back."""
    values, starts, sizes = rows
    size = sizes[wanted]
    begin = np.cumsum(size) - size
    return values[np.repeat(starts[wanted] - begin, size) + np.arange(size.sum())], begin, size


def _ragged(rows: Sequence[Sequence[int]], dtype: type) -> Ragged:
    sizes = np.array([len(r) for r in rows], np.int64)
    return np.array([x for r in rows for x in r], dtype), np.cumsum(sizes) - sizes, sizes


def _stack(parts: list[Ragged]) -> Ragged:
    shift = np.cumsum([0] + [len(p[0]) for p in parts])
    return (np.concatenate([p[0] for p in parts]), np.concatenate([p[1] + s for p, s in zip(parts, shift)]),
            np.concatenate([p[2] for p in parts]))


class WordEncoder:
    """Encodes columns of texts with one tokenizer, without special tokens."""

    def __init__(self, folder: str | None = None, name: str = TOKENIZER) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.uint16 if max(vocabulary.values()) < 1 << 16 else np.uint32
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True

    def _one_by_one(self, words: pa.Array) -> Ragged:
        encoded = self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False) if len(words) else []
        return _ragged([e.ids for e in encoded], self.dtype)

    def _bare_words(self, words: pa.Array) -> Ragged:
        """Words of letters only: each ends with the one token that closes a word."""
        text = " ".join(words.to_pylist())
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words):
            return self._one_by_one(words)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return ids.astype(self.dtype), starts, ends - starts

    def _distinct(self, words: pa.Array) -> Ragged:
        parts = pc.extract_regex(words, _PLAIN)
        plain = parts.is_valid().to_numpy(zero_copy_only=False)
        stems = pc.ascii_lower(parts.field("stem").filter(pa.array(plain))).dictionary_encode()
        tails = parts.field("tail").filter(pa.array(plain)).dictionary_encode()
        pool = _stack([self._bare_words(stems.dictionary), self._one_by_one(tails.dictionary),
                       self._one_by_one(words.filter(pa.array(~plain))), _ragged([[]], self.dtype)])
        first = np.empty((len(words), 2), np.int64)
        first[plain, 0] = stems.indices.to_numpy()
        first[plain, 1] = len(stems.dictionary) + tails.indices.to_numpy()
        others = len(stems.dictionary) + len(tails.dictionary)
        first[~plain, 0] = others + np.arange((~plain).sum())
        first[~plain, 1] = len(pool[1]) - 1
        values, starts, sizes = gather(pool, first.ravel())
        return values, starts[::2], sizes.reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null has none."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        if not len(words):
            return [np.empty(0, self.dtype) for _ in range(len(texts))]
        rows = self._distinct(words.dictionary)
        indices = words.indices.to_numpy()
        bounds = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        out: list[np.ndarray] = []
        at = 0
        while at < len(texts):  # a few hundred thousand words at a time
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (1 << 18), "right")) - 1)
            values, starts, sizes = gather(rows, indices[bounds[at]:bounds[end]])
            ends = np.concatenate([[0], np.cumsum(sizes)])[bounds[at:end + 1] - bounds[at]]
            out += [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
            at = end
        return out
