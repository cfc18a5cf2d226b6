"""Approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs.text import store_vocabulary_sketches
from shelfscope.operators import sketches
from shelfscope.plans.scratch import new_scratch_path
from shelfscope.sources.library import Library


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly and cumulative distinct word counts from one stored sketch per release year."""
    corpus_path = Library(spark, folder).path("corpus")
    output_path = new_scratch_path(spark, "sketches")
    return sketches.estimate_vocabulary_sizes(
        store_vocabulary_sketches(spark, corpus_path, output_path)
    )


def approx_frequent_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent bigrams without keeping a count for every bigram."""
    return sketches.frequent_bigrams(Library(spark, folder).books())


def approx_book_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate book length quantiles for each declared language."""
    return sketches.book_length_quantiles(Library(spark, folder).books())
