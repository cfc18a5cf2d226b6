"""Streaming queries that process all available input in the library and return their results."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.scratch import new_scratch_path
from shelfscope.sources.library import Library
from shelfscope.streaming import books, lines


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running word counts, deduplicating redelivered lines."""
    stream = lines.WordCountStream(spark, new_scratch_path(spark, "counts"))
    stream.start(Library(spark, folder).path("book_lines")).awaitTermination()
    return stream.result()


def stream_daily_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent terms in each day's incoming lines."""
    library = Library(spark, folder)
    stream = lines.DailyTopTermsStream(
        spark, new_scratch_path(spark, "top"), library.stop_words()
    )
    stream.start(library.path("book_lines")).awaitTermination()
    return stream.result()


def stream_file_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Track ingestion progress and missing lines for each file."""
    stream = lines.FileProgressStream(spark, new_scratch_path(spark, "progress"))
    stream.start(Library(spark, folder).path("book_lines")).awaitTermination()
    return stream.result()


def stream_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain book counts per language and year from a stream of updates."""
    library = Library(spark, folder)
    stream = books.CatalogStream(spark, new_scratch_path(spark, "catalog"))
    stream.build(library.table("corpus"))
    stream.start(library.path("book_updates")).awaitTermination()
    return stream.result()


def stream_similarity_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Score each incoming text's similarity to the first corpus book by file name."""
    library = Library(spark, folder)
    stream = books.SimilarityStream(
        spark, new_scratch_path(spark, "scores"), library.stop_words()
    )
    stream.build(library.books())
    stream.start(library.path("book_updates")).awaitTermination()
    return stream.result()


def stream_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per saved search and book when an incoming text matches all keywords."""
    library = Library(spark, folder)
    searches = library.table("saved_searches")
    stream = books.SearchAlertStream(spark, new_scratch_path(spark, "alerts"), searches)
    stream.start(library.path("book_updates")).awaitTermination()
    return stream.result()
