"""Prepare a text corpus for training: a chain of stages over the documents table.

Each stage takes (spark, docs, tables), works on all documents that the one before it kept,
and returns a DataFrame that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.llm import decontamination, jaccard, mixing, quality, wavelet
from featuremill.llm.storage import stored


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that the quality classifier, learned from the labels, accepts."""
    return quality.keep_good(docs, quality.train(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group whose word shingles overlap."""
    return jaccard.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    return decontamination.drop_leaks(docs, decontamination.index_benchmark(spark.read.parquet(f"{tables}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the documents in an order that interleaves sources by their target weights."""
    return mixing.in_mixture_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write token shards in the order in which the documents are stored, and report them."""
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return wavelet.write_documents(spark, placed, order_by=("file", "row"))


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("token output", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; returns the report of the token shards."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
