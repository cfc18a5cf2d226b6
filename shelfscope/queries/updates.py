"""Queries that build stored tables from the corpus and refresh them with the book updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import refresh
from shelfscope.plans.scratch import new_scratch_path
from shelfscope.sources.library import Library


def _run_job(job: Callable[..., DataFrame], library: Library) -> DataFrame:
    output = new_scratch_path(library.spark, "store")
    return job(
        library.spark, library.path("corpus"), library.path("book_updates"), output
    )


def corpus_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stored copy of the corpus after merging inserts, updates and deletes."""
    return _run_job(refresh.update_corpus, Library(spark, folder))


def word_count_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored word counts and return each word's old and new count."""
    return _run_job(refresh.update_word_counts, Library(spark, folder))


def inverted_index_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored inverted index and return the changed entries."""
    return _run_job(refresh.update_index, Library(spark, folder))


def influence_edge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored author network and return the added and removed edges."""
    return _run_job(refresh.update_network, Library(spark, folder))


def metadata_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each book's title, author and year."""
    return _run_job(refresh.store_metadata_history, Library(spark, folder))
