import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from airshed.llm import pitmanyor
from airshed.llm.pitmanyor import score_texts
from airshed.llm.textblocks import byte_blocks, words

SCHEMA = "doc_id long, text string, score string"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def made_up_rows():
    """Invented texts in two made-up languages, with odd rows."""
    rng = random.Random(2)
    sides = [["the", "of", "a"], ["der", "die", "und"]]
    rows = []
    for k in range(400):
        side = k % 2
        words = [rng.choice(sides[side]) if rng.random() < 0.4 else f"{'xy'[side]}word{min(int(rng.expovariate(0.02)), 900)}"
                 for _ in range(rng.randint(1, 120))]
        rows.append((k, " ".join(words).capitalize(), None))
    return rows + [(1000, None, "s"), (1001, "", None), (1002, " \n", None), (1003, "the " * 3000, None), (1004, "É é", None)]


def test_counts_and_base_score_are_exact_and_held_out_text_is_likelier(spark, monkeypatch):
    monkeypatch.setattr(pitmanyor, "TOKENS_PER_BLOCK", 5000)
    rows = made_up_rows()
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _, _ in rows}
    seen = Counter(w for i, t, _ in rows if not held[i] for w in split(t))
    n, v = seen.total(), len(seen)
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        words, r = split(text), got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(seen[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    own = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in own) > sum(r.base_score for r in own) + 0.1 * sum(r.n_tokens for r in own)


def counted(word, context, count):
    """A model of all given pairs in one range, after the usual sweeps."""
    word, context, count = pitmanyor._merge(word.astype(np.uint64), context.astype(np.uint8), count)
    n = int(context.max()) + 1
    totals = pitmanyor.Totals(len(np.unique(word)), n, 0.6, 0.4, np.bincount(context, count).astype(float), [np.bincount(context).astype(float)])
    for _ in range(pitmanyor.SWEEPS):
        *_, (_, tables, _) = pitmanyor._seatings(0, word, context, count, totals, len(totals.tables))
        totals.tables.append(np.bincount(context, tables).astype(float))
    return pitmanyor._Range(0, word, context, count, totals), totals


def test_probabilities_add_up():
    rng = np.random.default_rng(1)
    model, totals = counted(rng.integers(1, 40, 300), rng.integers(0, 16, 300), rng.integers(1, 90, 300))
    for c in range(16):
        _, log = model.look_up(model.words, np.ones(len(model.words), np.int64), np.full(len(model.words), c, np.uint8))
        assert math.isclose((10 ** log).sum() + model.unknown[c], 1, abs_tol=1e-9)


def seat_one_by_one(pairs, d, d0, strength, sweeps):
    """Mean predictive probability of every (context, word), moving one customer at a time."""
    rng = random.Random(4)
    words, contexts = sorted({w for _, w in pairs}), sorted({c for c, _ in pairs})
    seats = {(c, w): [1] * n for (c, w), n in pairs.items()}  # guests of each table; every one sits alone at first
    size, tables = Counter(), Counter()
    for (c, _), own in seats.items():
        size[c] += len(own)
        tables[c] += len(own)
    served = Counter()
    for (_, w), own in seats.items():
        served[w] += len(own)
    parent = lambda w: (served[w] - d0) / (served.total() + strength)
    mean = Counter()
    for sweep in range(sweeps):
        for (c, w), own in seats.items():
            for _ in range(pairs[c, w]):
                if len(own) == 1 and own[0] == 1:
                    continue  # the word's only customer here opens the same table again
                k = rng.choices(range(len(own)), own)[0]
                own[k] -= 1
                if not own[k]:
                    own.pop(k)
                    tables[c] -= 1
                    served[w] -= 1
                new = (strength + d * tables[c]) * max(parent(w), 0)
                k = rng.choices(range(len(own) + 1), [n - d for n in own] + [new])[0]
                if k == len(own):
                    own.append(0)
                    tables[c] += 1
                    served[w] += 1
                own[k] += 1
        if sweep >= sweeps // 5:
            for c in contexts:
                for w in words:
                    own = seats.get((c, w), [])
                    mean[c, w] += (sum(own) - d * len(own) + (strength + d * tables[c]) * parent(w)) / (size[c] + strength)
    return {k: v / (sweeps - sweeps // 5) for k, v in mean.items()}


def test_agrees_with_a_sampler_that_moves_one_customer_at_a_time(monkeypatch):
    monkeypatch.setattr(pitmanyor, "SWEEPS", 100)
    rng = np.random.default_rng(3)
    pairs = {(c, w): int(rng.integers(1, 30)) for c in range(6) for w in range(1, 13) if rng.random() < 0.6}
    context, word = np.array(list(pairs)).T
    model, totals = counted(word, context, np.array(list(pairs.values())))
    for (c, w), chance in seat_one_by_one(pairs, 0.6, 0.4, pitmanyor.STRENGTH, 800).items():
        _, log = model.look_up(np.array([w], np.uint64), np.ones(1, np.int64), np.array([c], np.uint8))
        assert math.isclose(10 ** log[0], chance, rel_tol=0.1, abs_tol=0.003), (c, w)


def test_contexts_are_the_nearest_frequent_words():
    (block,) = byte_blocks(pa.array(["Of rare rarer of The", "rare the"]))
    of, the = hashes("of"), hashes("the")
    openers = np.sort(np.array([of, the, pitmanyor.END], np.uint64))
    number = {w: int(np.searchsorted(openers, w)) + 1 for w in (of, the)}
    word, doc, context = pitmanyor._tokens(block, openers)
    assert doc.tolist() == [0] * 6 + [1] * 3
    assert context.tolist() == [0, *[number[of]] * 4, number[the], 0, 0, number[the]]
    assert word[4] == the and word[5] == word[8] == pitmanyor.END


def hashes(word):
    (block,) = byte_blocks(pa.array([word]))
    return words(block)[0][0]


def test_repeated_rows_and_missing_ids_each_get_a_result(spark):
    rows = [(1, "a b c", None), (1, "a b c", None), (1, "d", None), (None, "a b", None), (None, None, None)]
    got = score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 3), (1, 2), (1, 4), (1, 4)]
    assert not any(r.held_out for r in got if r.doc_id is None)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
