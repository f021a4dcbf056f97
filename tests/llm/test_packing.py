import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airshed.llm.packing import least_squares, pack
from airshed.llm.tokens import TOKENIZER, WordEncoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def made_up_texts():
    """Invented texts with accents, marks, contractions, odd blanks and special strings."""
    rng = random.Random(1)
    parts = ["Hello", "wörld", "don't", "it's!", "123a", "<|endoftext|>", "<|EndOfText|>", "é", "É", "ñandú,", "...", "\t", " ",
             "x'S", "日本", "İ", "ß", "end.\r\n", "a-b", "'re", "ａ", "😀!", "ÀÉ?!", "the", "the'", "Éa", "“the”"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "\n", "", "  "]) for _ in range(rng.randint(0, 300))) for _ in range(150)]
    return texts + ["", None, " ", "\n\n", "word " * 9000, "a"]


def test_ids_equal_the_tokenizers(tokenizer):
    texts = made_up_texts()
    for text, ids in zip(texts, WordEncoder().encode(pa.array(texts))):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("window", [4096, 256])
def test_pieces_restore_every_document(spark, tokenizer, window):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(5)
    rows = pack(docs, window).collect()
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert all(r.doc_tokens == len(ids) and len(r.ids) == 4 * r.length for r in own)
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0) and r.length > 0
        fill[r.sequence_id] = r.offset + r.length
    assert sorted(fill) == list(range(len(fill)))
    assert max(fill.values()) <= window and sum(v < window for v in fill.values()) <= 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_least_squares():
    a = np.array([[1.0, 0, 2], [0, 1, 1], [1, 1, 0]])
    assert np.allclose(least_squares(a, a @ [3, 0, 5]), [3, 0, 5])
    x = least_squares(a, np.array([-1.0, 2, 1]))
    assert (x >= 0).all() and np.allclose(x, [0, 1.5, 0])
