import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from airshed.llm import resampling
from airshed.llm.resampling import joined_crc, resample

SCHEMA = "doc_id long, text string, weight string"


def features(text, longest):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def brute_force(docs, target, longest, percent, least):
    seen = [(i, *features(t, longest)) for i, t in docs]
    s, t = Counter(b for _, _, f in seen for b in f), Counter(b for _, text in target for b in features(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, n, f in seen:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = Counter((*r, k) for k, r in enumerate(able[:percent * len(able) // 100], 1))
    return drawn + Counter((*r, None) for r in able[percent * len(able) // 100:]) + Counter((*r, None) for r in rows if r[1] < least)


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_brute_force(spark, monkeypatch, longest):
    """Made-up texts with odd characters, repeated rows, null ids and one text of several parts."""
    monkeypatch.setattr(resampling, "PART_BYTES", 5000)
    monkeypatch.setattr(resampling, "ROWS_PER_SLICE", 30)
    rng = np.random.default_rng(5)
    words = ["Sky", "sky", "ÉTÉ", "été", "naïve", "42", "x", "日本", "a" * 300, "don't", "\x00nul\x7f", "_", "end."]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 80, 200)]
    docs = list(enumerate(texts)) + [(3, texts[3]), (None, texts[4]), (900, None), (901, ""), (902, " ... "), (903, "sky, " * 9000 + "b" * 20_000)]
    target = [(0, "sky 42 x sky 42"), (1, None), (2, "naïve été")]
    got = resample(spark.createDataFrame([(*r, "x") for r in docs], SCHEMA), spark.createDataFrame(target, "item_id int, text string"),
                   percent=30, least_words=5, longest=longest)
    assert Counter(map(tuple, got.collect())) == brute_force(docs, target, longest, 30, 5)


def test_crc_of_joined_strings():
    first, second = [b"", b"ab", b"x" * 70_000, b"q"], [b"c", b"", b"yz" * 33_000, bytes(1025)]
    crcs = [np.array([zlib.crc32(s) for s in side], np.uint32) for side in (first, second)]
    got = joined_crc(*crcs, np.array([len(s) for s in second]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).count() == 0
    one = resample(spark.createDataFrame([(1, "a b", "x")], SCHEMA), none).first()
    assert (one.n_features, one["rank"]) == (2, None)
