import hashlib
import random
import re

from airshed.llm.decontamination import contamination, drop_contaminated, find_windows

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def split(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(docs, items):
    out = {}
    for doc, text in docs:
        w, hit, leaked = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            for k in range(max(1, len(p) - 9)) if p else ():
                window = p[k:k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        leaked.add(item)
        ids = ",".join(sorted(map(str, leaked)))
        out[doc] = (len(w), len(hit), len(leaked), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def made_up_tables():
    """Invented texts: passages, partial passages, short items, repeats and odd rows."""
    rng = random.Random(5)
    vocabulary = ["Ab", "c", "É", "d9", "été", "of", "the", "x", "Y"]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(k, " ".join(prose(n))) for k, n in enumerate([25, 10, 11, 9, 4, 3, 12, 40])]
    items += [(20, items[0][1]), (21, ""), (22, None), (23, "-- !"), (24, "the the the the the the the the the the the")]
    docs = []
    for k in range(40):
        parts = prose(30)
        if k % 3:
            item = (rng.choice(items)[1] or "").upper().split()
            at = rng.randint(0, 5)
            parts[10:10] = item[at:at + rng.randint(8, 20)]
        docs.append((k, rng.choice([" ", ", ", "\n"]).join(parts)))
    return docs + [(50, None), (51, ""), (52, "the " * 30), (53, items[5][1]), (54, items[0][1] * 2)], items


def test_matches_brute_force(spark):
    docs, items = made_up_tables()
    got = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == brute_force(docs, items)


def test_dropping_keeps_clean_documents_with_all_columns(spark):
    docs, items = made_up_tables()
    frame = spark.createDataFrame([(*r, "s") for r in docs], "doc_id long, text string, items string")
    kept = drop_contaminated(frame, spark.createDataFrame(items, ITEMS))
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in brute_force(docs, items).items() if not v[4]}


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert contamination(none, items).count() == 0
    docs = spark.createDataFrame([(1, "a b")], DOCS)
    assert contamination(docs, spark.createDataFrame([], ITEMS)).first().n_hit == 0


def test_search_runs_no_python(spark):
    docs, items = made_up_tables()
    plan = find_windows(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_and_missing_ids_are_searched(spark):
    """Invented passage in rows that share an id, or have none."""
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, passage), (1, passage), (None, passage), (None, "clean"), (2, "clean"), (2, "clean")], DOCS)
    items = spark.createDataFrame([(7, passage)], ITEMS)
    got = sorted((str(r.doc_id), r.n_hit, r.contaminated) for r in contamination(docs, items).collect())
    assert got == [("1", 11, True)] * 2 + [("2", 0, False)] * 2 + [("None", 0, False), ("None", 11, True)]
    assert sorted(str(r.doc_id) for r in drop_contaminated(docs, items).collect()) == ["2", "2", "None"]
