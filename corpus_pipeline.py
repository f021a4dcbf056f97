"""Turn raw documents into packed training sequences.

Each stage works on what the one before it kept and writes its result to the shared folder:

1. drop junk and toxic documents;
2. keep one document of each group of near duplicates;
3. cut long passages that still occur more than once;
4. drop documents that repeat a benchmark item;
5. tokenize the rest and pack it into windows.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.llm.decontamination import drop_contaminated
from airshed.llm.neardups import drop_near_duplicates
from airshed.llm.packing import pack
from airshed.llm.quality import drop_faulty
from airshed.llm.repeats import cut_repeats
from airshed.llm.tables import read_corpus, written


def drop_faulty_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_faulty(docs, read_corpus(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs)


STAGES = [
    ("quality", drop_faulty_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
