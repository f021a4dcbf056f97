import random

import numpy as np

from airshed.llm.quality import ABSTAIN, FAULTY, FINE, drop_faulty, estimate, judge, train


def made_up_corpus():
    """Invented documents; some hold insults or junk, some insults are words no rule lists."""
    rng = random.Random(4)
    docs, labels = [], []
    for k in range(1500):
        words = ["".join(rng.choice("abdeginorst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        kind = k % 10
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        elif kind == 1:
            words = [w for w in words[:9] for _ in range(9)]
        elif kind == 2:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "scum", "pathetic", "moron"]))
        elif kind == 3:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "zzkq" + rng.choice("abcd"))
        docs.append((k, " ".join(words), "x"))
        if rng.random() < 0.5:
            labels.append((k, int(kind > 1), int(kind in (2, 3))))
    docs += [(2000, None, None), (2001, "", None), (2002, " ", None), (2003, "word " * 3, None)]
    return docs, labels + [(0, None, None), (9999, 0, 1), (None, 1, 0), (4, 1, None), (4, 1, 0)]


def test_held_out_accuracy(spark):
    docs, labels = made_up_corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic string")
    given = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in judge(frame, train(frame, given)).collect()}
    assert len(kept) == len(docs)
    unseen = set(range(1500)) - {r[0] for r in labels}
    clean = [kept[k] for k in unseen if k % 10 > 3]
    faulty = [not kept[k] for k in unseen if k % 10 < 4]
    assert np.mean(clean) > 0.98 and np.mean(faulty) > 0.95
    left = drop_faulty(frame, given)
    assert left.columns == frame.columns and {r.doc_id for r in left.collect()} == {k for k, v in kept.items() if v}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    given = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert drop_faulty(none, given).count() == 0
    assert drop_faulty(spark.createDataFrame([(1, "some words")], none.schema), given).count() == 1


def test_estimate_follows_the_better_labeller():
    votes = np.array([[ABSTAIN, FINE], [FAULTY, FINE], [FAULTY, FAULTY], [ABSTAIN, FAULTY]])
    chance = estimate(votes, np.array([900, 3, 80, 10]))
    assert chance[0] < 0.1 and chance[2] > 0.9


def test_words_with_equal_beginnings_are_told_apart(spark):
    """Invented texts: each insult begins like a harmless word, in two alphabets."""
    rng = random.Random(6)
    pairs = [("loser", "lose"), ("pathetic", "path"), ("idiot", "idiom"), ("дурак", "дурман")]
    docs, labels = [], []
    for k in range(800):
        words = ["".join(rng.choice("abdeginorst") for _ in range(5)) for _ in range(30)]
        words[rng.randrange(30)] = rng.choice(pairs)[k % 2]
        docs.append((k, " ".join(words)))
        if k < 600:
            labels.append((k, 1, 1 - k % 2))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in judge(frame, train(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()}
    assert np.mean([kept[k] == (k % 2 == 1) for k in range(600, 800)]) > 0.98
