"""Full-text search queries for the library's saved searches."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import search
from shelfscope.queries.similarity import fit_term_model
from shelfscope.sources.library import Library


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each saved search, return the books that contain all of its keywords."""
    library = Library(spark, folder)
    return search.keyword_search(library.books(), library.table("saved_searches"))


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each saved search, return the books that contain its words consecutively and in order."""
    library = Library(spark, folder)
    return search.phrase_search(library.books(), library.table("saved_searches"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each saved search, return the top ten books by TF-IDF cosine similarity."""
    searches = Library(spark, folder).table("saved_searches")
    return search.ranked_search(fit_term_model(spark, folder), searches)


def concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ingested line containing a search keyword, with the previous and next lines."""
    library = Library(spark, folder)
    return search.concordance(library.lines(), library.table("saved_searches"))
