"""Find licence notices in documents, with Spark expressions only.

Each line of a text, and each short text as a whole, is normalised to lower-case words and
compared with licence templates by the Dice coefficient of their word bigrams.  Two sets
whose sizes differ too much cannot reach the threshold, so most lines need no comparison.

Notices inside longer lines, notices wrapped over lines and full licence texts are found as
passages: every window of a template's size is compared with it, across line breaks.  Only
documents that hold enough of a template's bigrams anywhere go that far.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.tables import ROW, numbered, written

THRESHOLD = 0.8
#: A hash of the text, by which rows that share an id are told apart.
TEXT = "__text"

#: Short notices by which texts state their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}

#: How running text names a licence, and the words that go before the name.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License, Version 2.0"],
    "MIT": ["MIT License"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License, version 3", "GPLv3 License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License, version 2", "GPLv2 License"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
}
PHRASES = ["licensed under the", "released under the", "available under the", "distributed under the",
           "under the terms of the"]
_GPL_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
               "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
#: What source files carry at their top.
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0": _GPL_HEADER.format("General Public License", 3),
    "GPL-2.0": _GPL_HEADER.format("General Public License", 2),
    "LGPL-3.0": _GPL_HEADER.format("Lesser General Public License", 3),
}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _counted_bigrams(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
    """How often each word bigram of ``words`` occurs; a single word is a bigram of its own."""
    return rows.select(*keys, F.explode(_joined_pairs(F.col("words"))).alias("pair")).groupBy(*keys, "pair").agg(F.count("*").alias(count))


def _joined_pairs(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0))),
                       lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1)))


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(TEMPLATES.items()), "licence string, template string")


def find_licences(docs: DataFrame, templates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, line, licence, dice, notice): the closest licence of every matching line.

    ``line`` counts from 1; 0 is the whole text of a document of several lines.  Ties go to
    the licence that sorts first.  Null and empty texts match nothing.  Repeated rows, and rows
    with equal or null ids, each give their own notices.
    """
    return _matching_lines(docs, templates, threshold).drop(ROW, TEXT)


def _matching_lines(docs: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """``find_licences`` with a hash of the document's text.

    Texts of a and b bigrams have a Dice coefficient of at most 2 min(a, b) / (a + b), which
    bounds the sizes worth comparing.  A line that matches also has at least the share
    ``threshold / (2 - threshold)`` of its bigrams in common with one template.  Lines are
    checked for that in place, so only likely notices are shuffled.
    """
    size = F.greatest(F.size("words") - 1, F.lit(1))
    reach = (2 - threshold) / threshold
    known = templates.select("licence", _words(F.col("template")).alias("words")).where(F.size("words") > 0) \
        .withColumn("n_t", size)
    listed = known.select("n_t", _joined_pairs(F.col("words")).alias("pairs")).collect()  # the templates, not the texts
    low, high = min((r.n_t for r in listed), default=0), max((r.n_t for r in listed), default=0)
    pairs = sorted({p for r in listed for p in r.pairs})
    shares = F.size(F.filter(_joined_pairs(F.col("words")), lambda p: p.isin(pairs))) >= F.col("n_d") / reach - 1e-9
    lines = docs.select("doc_id", "text", F.xxhash64("text").alias(TEXT), F.split("text", "\r\n|\n|\r").alias("lines"))
    units = lines.select("doc_id", TEXT, F.posexplode(
        F.concat(F.array(F.when(F.size("lines") > 1, F.col("text"))), "lines")).alias("line", "notice"))
    near = (units.select("*", _words(F.col("notice")).alias("words")).where(F.size("words") > 0)
            .withColumn("n_d", size).where(F.col("n_d").between(low / reach, high * reach)))
    near = numbered(near.where(shares))
    shared = (_counted_bigrams(near, [ROW, "n_d"], "in_line")
              .join(_counted_bigrams(known, ["licence", "n_t"], "in_template"), "pair")
              .where(F.col("n_d").between(F.col("n_t") / reach, F.col("n_t") * reach))
              .groupBy(ROW, "licence", "n_d", "n_t")
              .agg(F.sum(F.least("in_line", "in_template")).alias("shared"))
              .withColumn("dice", 2 * F.col("shared") / (F.col("n_d") + F.col("n_t")))
              .where(F.col("dice") >= threshold))
    best = shared.groupBy(ROW).agg(F.min(F.struct((-F.col("dice")).alias("score"), "licence")).alias("best"))
    return near.join(best, ROW).select(ROW, TEXT, "doc_id", "line", "best.licence", (-F.col("best.score")).alias("dice"), "notice")


def passage_templates(spark: SparkSession) -> DataFrame:
    """Short notices, common wordings, file headers and full licence texts."""
    texts = [(f.name.removesuffix(".txt"), f.read_text()) for f in files("airshed.llm").joinpath("licence_texts").iterdir()]
    wordings = [(k, f"{phrase} {name}") for k, names in NAMES.items() for name in names for phrase in PHRASES]
    return spark.createDataFrame([*TEMPLATES.items(), *HEADERS.items(), *wordings, *texts], "licence string, template string")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pairs(text: Column) -> Column:
    """Hashes of a text's word bigrams; none for fewer than two words."""
    ends = lambda w: F.when(F.size(w) > 1, F.sequence(F.lit(0), F.size(w) - 2)).otherwise(F.array().cast("array<int>"))
    return _with(_words(text), lambda w: F.transform(ends(w), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))))


def _candidates(docs: DataFrame, known: list, threshold: float) -> DataFrame:
    """Documents with enough bigrams of some template, and the numbers of these templates in ``near``.

    A match lacks at most ``n - n * threshold / (2 - threshold)`` of a template's n bigrams.
    """
    listed = [{"t": r["t"], "least": max(1, int(len(set(r["pairs"])) - r["n"] * (2 - 2 * threshold) / (2 - threshold) - 1e-9)),
               "pairs": sorted(set(r["pairs"]))} for r in known]
    every = F.from_json(F.lit(json.dumps(sorted({p for r in listed for p in r["pairs"]}))), "array<bigint>")
    each = F.from_json(F.lit(json.dumps(listed)), "array<struct<t:int,least:int,pairs:array<bigint>>>")
    enough = lambda common: lambda t: (F.size(common) >= t["least"]) & (F.size(F.array_intersect(t["pairs"], common)) >= t["least"])
    near = _with(F.array_intersect(every, _pairs(F.col("text"))),
                 lambda common: F.transform(F.filter(each, enough(common)), lambda t: t["t"]))
    return docs.select("doc_id", "text", near.alias("near")).where(F.size("near") > 0).withColumn("pairs", _pairs(F.col("text")))


def find_passages(docs: DataFrame, templates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, line, licence, dice, notice) of passages that are close to a template of two words or more.

    ``line`` is where the passage starts and ``notice`` holds all lines it touches.  Where
    passages overlap, the one that shares most bigrams with its template counts.
    """
    return _matching_passages(docs, templates, threshold).drop(TEXT)


def _matching_passages(docs: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    found = templates.select("licence", _pairs(F.col("template")).alias("pairs")).distinct().collect()  # the templates, not the texts
    known = [{"t": t, "licence": r["licence"], "pairs": r["pairs"], "n": len(r["pairs"])} for t, r in enumerate(found) if r["pairs"]]
    if not known:
        return docs.limit(0).selectExpr("doc_id", f"0L {TEXT}", "0 line", "'' licence", "0D dice", "text notice")
    rows = numbered(_candidates(docs, known, threshold))
    listed = docs.sparkSession.createDataFrame([(r["t"], r["licence"], r["n"], r["pairs"]) for r in known],
                                               "t int, licence string, n int, pairs array<bigint>")
    parts = listed.select("t", "licence", "n", F.explode("pairs").alias("pair")).groupBy("t", "licence", "n", "pair") \
        .agg(F.count("*").cast("int").alias("times"))
    keys = [ROW, "t", "licence", "n", "size"]
    hits = (rows.select(ROW, "near", F.size("pairs").alias("size"), F.posexplode("pairs").alias("at", "pair"))
            .join(F.broadcast(parts), "pair").where(F.array_contains("near", F.col("t")))
            .groupBy(*keys, "pair", "times").agg(F.array_sort(F.collect_list("at")).alias("places")))
    # A hit counts in the windows that start after the hit it would exceed the template's number with.
    spans = hits.select(*keys, F.explode(F.transform("places", lambda p, k: F.struct(
        F.greatest(F.coalesce(F.when(k >= F.col("times"), F.get("places", k - F.col("times"))), F.lit(-1)) + 1,
                   p - F.col("n") + 1, F.lit(0)).alias("first"), (p + 1).alias("past")))).alias("s"))
    steps = spans.select(*keys, F.explode(F.array(
        F.struct(F.col("s.first").alias("start"), F.lit(1).alias("change")),
        F.struct(F.col("s.past").alias("start"), F.lit(-1).alias("change")))).alias("e")) \
        .groupBy(*keys, "e.start").agg(F.sum("e.change").alias("change"))
    length = F.least("n", "size")
    close = (steps.withColumn("shared", F.sum("change").over(Window.partitionBy(ROW, "t").orderBy("start")))
             .where(F.col("start") <= F.col("size") - length)
             .withColumn("dice", 2 * F.col("shared") / (F.col("n") + length)).where(F.col("dice") >= threshold))
    order = F.struct((-F.col("shared")).alias("score"), (-F.col("dice")).alias("dice"), "licence", "start",
                     (F.col("start") + length + 1).alias("end"))
    apart = lambda taken, x: F.when(F.exists(taken, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])), taken) \
        .otherwise(F.concat(taken, F.array(x)))
    best = close.groupBy(ROW).agg(F.array_sort(F.collect_list(order)).alias("found")).select(
        ROW, F.explode(F.aggregate("found", F.filter("found", lambda x: F.lit(False)), apart)).alias("p"))
    lines = rows.select(ROW, "doc_id", F.xxhash64("text").alias(TEXT), F.posexplode(F.split("text", "\r\n|\n|\r")).alias("line", "notice")) \
        .withColumn("n_words", F.size(_words(F.col("notice")))) \
        .withColumn("past", F.sum("n_words").over(Window.partitionBy(ROW).orderBy("line")))
    touched = (F.col("past") > F.col("p.start")) & (F.col("past") - F.col("n_words") < F.col("p.end"))
    return (lines.where("n_words > 0").join(best, ROW).where(touched).groupBy(ROW, TEXT, "doc_id", "p")
            .agg(F.array_sort(F.collect_list(F.struct("line", "notice"))).alias("lines"))
            .select("doc_id", TEXT, (F.col("lines")[0]["line"] + 1).alias("line"), "p.licence", (-F.col("p.dice")).alias("dice"),
                    F.array_join("lines.notice", "\n").alias("notice")))


def find_notices(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Lines that are a licence notice, and passages that start in any other line.

    Every row of ``docs`` gives its own notices, also where rows repeat or ids are equal or null.
    """
    spark = docs.sparkSession
    lines = written(_matching_lines(docs, default_templates(spark), threshold).drop(ROW), "licence-lines")
    passages = _matching_passages(docs, passage_templates(spark), threshold)
    known = lines.select(F.col("doc_id").alias("__id"), F.col(TEXT).alias("__of"), F.col("line").alias("__line"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col(TEXT) == F.col("__of")) & (F.col("line") == F.col("__line"))
    return lines.unionByName(passages.join(known, same, "left_anti")).drop(TEXT)
