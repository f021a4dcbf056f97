import random
import re

import pytest

from airshed.llm.components import components
from airshed.llm.neardups import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, sketch string"


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t, _ in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and root[a] != root[b] and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def made_up_rows(seed):
    """Invented texts with copies, chains of edits and odd rows."""
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("alpha Beta gamma é ñu 12 x".split()) + str(rng.randint(0, 99)) for _ in range(n)]
    texts = []
    for size in (3, 5, 7, 40, 120, 300):
        words = prose(size)
        texts += [" ".join(words), " ".join(words).upper().replace("É", "é").replace("Ñ", "ñ"), "\n\t".join(words)]
        for _ in range(6):
            if len(words) > 30:
                words = words[:-2] + prose(2)
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    texts += [" ".join(prose(60)) for _ in range(20)] + ["", None, " \n ", "a", "A", "a " * 500, "a " * 9]
    rng.shuffle(texts)
    return [(7 * k + 3, t, None) for k, t in enumerate(texts)]


@pytest.mark.parametrize("seed", range(2))
def test_matches_brute_force(spark, seed):
    rows = made_up_rows(seed)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(frame).collect()}
    assert got == brute_force(rows)


def test_one_of_each_group_stays(spark):
    frame = spark.createDataFrame([(4, "a b c d e f", "x"), (2, "A b c d e f", "y"), (9, None, None)], SCHEMA)
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {2, 9}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_paths_and_loops(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(5, 5), (100, 90), (90, 100), (91, 100)]
    found = {r.u: r.v for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {k: 10 for k in range(11, 61)} | {100: 90, 91: 90}
