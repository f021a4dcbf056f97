"""The corpus jobs: each takes a session and a folder of tables and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.decontamination import contamination
from airshed.llm.licences import find_notices
from airshed.llm.mixing import count_words, mix
from airshed.llm.neardups import near_duplicates
from airshed.llm.packing import pack
from airshed.llm.pitmanyor import score_texts
from airshed.llm.quality import judge, train
from airshed.llm.repeats import repeat_report
from airshed.llm.resampling import resample
from airshed.llm.sharding import interleave
from airshed.llm.tables import read_corpus, written
from airshed.llm.topk import top_products
from airshed.llm.warc import archive_report, write_archives
from airshed.session import run_dir

N_SHARDS = 16
#: Weights of the sources in the order of their names, over and over.
SOURCE_WEIGHTS = [5, 2, 1]


def run_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut every byte covered by a 200-byte string that also starts elsewhere."""
    return repeat_report(read_corpus(spark, base_dir, "documents"))


def run_page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then report what the archives hold."""
    path = run_dir(spark, "page-archives")
    write_archives(read_corpus(spark, base_dir, "pages"), path)
    return archive_report(spark, path)


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mark documents that repeat ten words in a row of a benchmark item."""
    return contamination(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))


def run_licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """List every line and passage that states a licence, with the licence it is closest to."""
    return find_notices(read_corpus(spark, base_dir, "documents"))


def run_mixture_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 16 shards that each match the mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, base_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for junk and toxic text, and say which to keep."""
    docs = read_corpus(spark, base_dir, "documents")
    return judge(docs, train(docs, read_corpus(spark, base_dir, "labels")))


def run_packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into windows of 4096 tokens and give a checksum of each piece."""
    return pack(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a language model learned from most of them."""
    return score_texts(read_corpus(spark, base_dir, "documents"))


def run_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return top_products(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents that share at least 75 percent of their 5-word shingles."""
    return near_duplicates(read_corpus(spark, base_dir, "documents"))


def run_target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those whose words are common in the benchmark."""
    return resample(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def run_weighted_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the sources of all documents by weight, repeating small sources up to three times."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    docs = written(docs, "document-sizes")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = docs.select("source").distinct().withColumn("place", place).select(
        "source", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("place") % len(SOURCE_WEIGHTS)).alias("weight"))
    return mix(docs, weights, N_SHARDS).select("doc_id", "size", "source_size", "target", "taken", "pieces")
