from collections import Counter

from pyspark.sql import functions as F

from airshed.llm import sharding


def test_sizes_slots_and_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_SLICE", 100)
    docs = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"), F.lit(9).alias("slot"))
    rows = sharding.interleave(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for source, n in Counter(r.source for r in rows).items():
        for shard in range(8):
            here = sum(r.source == source and r.shard == shard for r in rows)
            assert abs(here - n / 8) < 2
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.interleave(docs.repartition(7), 8).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in rows}


def test_few_and_repeated_rows(spark):
    assert sharding.interleave(spark.createDataFrame([], "doc_id long, source string"), 4).count() == 0
    rows = sharding.interleave(spark.createDataFrame([(1, None), (1, None), (None, "a")], "doc_id long, source string"), 16)
    assert sorted(r.slot for r in rows.collect()) == [0, 0, 0]
