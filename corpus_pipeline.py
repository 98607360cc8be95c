"""From crawled documents to token ids, in five steps.

Each stage takes ``(spark, docs, base)`` and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import bpe, decontamination, language_id, simhash, substring_dedup
from spokeline.sources.workspace import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    return language_id.keep_identified(docs, language_id.learn_profiles(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=4, seed=42, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    left = substring_dedup.remove_repeated_passages(docs, window=50, carry=True)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[columns.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that give away a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of what is left, with the text they decode to."""
    return bpe.encode_and_decode(docs, bpe.read_vocabulary())


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``<base>/documents.parquet``; each result is kept in the shared folder."""
    docs, folder = spark.read.parquet(f"{base}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
