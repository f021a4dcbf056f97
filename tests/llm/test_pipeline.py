from pyspark.sql import functions as F

import corpus_pipeline
from airshed.llm.tables import read_corpus, written


def test_each_stage_takes_effect_and_keeps_columns(spark, small_dir):
    docs = read_corpus(spark, small_dir, "documents")
    before = docs.agg(F.count("*"), F.sum(F.length("text"))).first()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = written(stage(spark, docs, small_dir), "pipeline-test")
        assert out.columns == docs.columns, name
        after = out.agg(F.count("*"), F.sum(F.length("text"))).first()
        assert 0 < after[0] <= before[0] and after[1] < before[1], name
        docs, before = out, after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == before[0]


def test_odd_rows_pass_through(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_repeated_rows_and_missing_ids_keep_their_text_once(spark):
    """Invented texts longer than the shortest passage that counts as repeated."""
    text = lambda name: " ".join(f"{name}{k}" for k in range(80))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("c")), (3, text("d")), (3, text("e")), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.keep_one_of_each_group(spark, docs, ""), "")
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, set(rows)))
