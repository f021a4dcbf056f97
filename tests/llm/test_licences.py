import re
from collections import Counter
from importlib.resources import files

from airshed.llm.licences import TEMPLATES, default_templates, find_licences, find_notices


def bigrams(text):
    w = re.findall(r"[^\W_]+", text.lower())
    return Counter(zip(w, w[1:])) if len(w) > 1 else Counter(w)


def brute_force(docs, threshold):
    out = {}
    for doc, text in docs:
        lines = re.split("\r\n|\n|\r", text or "")
        for at, line in ([(0, text)] if len(lines) > 1 else []) + list(enumerate(lines, 1)):
            d = bigrams(line)
            scores = [(-2 * (d & t).total() / (d + t).total(), k) for k, v in TEMPLATES.items() if (t := bigrams(v)) and d]
            if scores and -min(scores)[0] >= threshold:
                out[doc, at] = (min(scores)[1], round(-min(scores)[0], 9))
    return out


def test_matches_brute_force(spark):
    """Invented texts around real licence names."""
    notices = list(TEMPLATES.values())
    docs = [(k, f"Some made-up prose.\n{n.upper()}!\nmore text here") for k, n in enumerate(notices)]
    docs += [(20, "released under\nthe MIT license"), (21, "Released under the MIT Licence"), (22, None), (23, ""), (24, "\n\n"),
             (25, "Licensed under CC BY 4.0 of the authors"), (26, "word " * 5000), (27, notices[0] + "\r\n" + notices[0]),
             (28, "licensed under the apache license version 2 0 " * 2), (29, "MIT")]
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, licence string")
    for threshold in (0.8, 0.5):
        got = {(r.doc_id, r.line): (r.licence, round(r.dice, 9))
               for r in find_licences(frame, default_templates(spark), threshold).collect()}
        assert got == brute_force(docs, threshold)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_licences(docs, default_templates(spark)).count() == 0
    one = spark.createDataFrame([(1, "MIT License")], "doc_id long, text string")
    assert find_licences(one, default_templates(spark).limit(0)).count() == 0


def test_finds_full_texts_and_notices_inside_other_text(spark):
    """Invented prose around real licence texts."""
    full = lambda name: files("airshed.llm").joinpath("licence_texts", name + ".txt").read_text()
    prose = "some made up words that say nothing about rights "
    docs = [(1, "MIT", 3, f"{prose}\n\n{full('MIT')}\n{prose * 9}"), (2, "GPL-3.0", 1, full("GPL-3.0")),
            (3, "Apache-2.0", 2, f"{prose}\n{prose} Licensed under the Apache\nLicense, Version 2.0 {prose}\n{prose}"),
            (4, "MIT", 1, f"{prose * 3} released under the MIT License {prose * 3}"),
            (5, "MIT", 1, "This project is licensed under the MIT License"), (6, None, None, prose * 50), (7, None, None, None)]
    frame = spark.createDataFrame([(k, text) for k, _, _, text in docs], "doc_id long, text string")
    found = find_notices(frame)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.doc_id, r.licence, r.line) for r in found.where("line > 0").collect()}
    assert {(k, licence, line) for k, licence, line, _ in docs if licence} <= got
    assert not {k for k, _, _ in got} & {6, 7}


def test_every_row_gives_its_own_notices(spark):
    """A repeated row, one id with two texts, and rows without an id; the prose is made up."""
    line, wrapped = "Released under the MIT License", "made up words, released under the\nMIT License, more words of prose"
    rows = [(1, line), (1, line), (1, wrapped), (2, wrapped), (2, line), (None, line), (None, line), (None, wrapped)]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.line, r.licence) for r in found) == Counter((k, 1, "MIT") for k, _ in rows)
