"""Readers for the Parquet tables in a corpus directory.

``documents``   ``doc_id, text, lang, source, n_chars``
``labels``      ``doc_id, quality``, for a subset of the documents
``benchmark``   ``item_id, text``, evaluation items that must not be trained on
``embeddings``  ``vec_id, embedding``
"""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.layout import ensure_min_partitions
from shelfscope.sources import filesystem


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read one Parquet table without repartitioning it."""
    return spark.read.parquet(filesystem.join_path(corpus_dir, f"{table}.parquet"))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use all cores for full-text processing."""
    return ensure_min_partitions(read_table(spark, corpus_dir, "documents"), "doc_id")
