"""Queries that train, save and apply models on the corpus."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import models
from shelfscope.plans.scratch import new_scratch_path
from shelfscope.sources.library import Library


def _run_job(
    job: Callable[..., DataFrame], library: Library, *input_paths: str
) -> DataFrame:
    output_path = new_scratch_path(library.spark, "model")
    return job(
        library.spark,
        library.path("corpus"),
        output_path,
        library.stop_words(),
        *input_paths
    )


def book_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group books into ten clusters by vocabulary, with each book's distance to its centroid."""
    return _run_job(models.train_clusters, Library(spark, folder))


def latent_book_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Project each book onto ten latent dimensions for visualization and compact comparison."""
    return _run_job(models.train_latent, Library(spark, folder))


def book_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's topic distribution, with the top terms for each topic."""
    return _run_job(models.train_topics, Library(spark, folder))


def word_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each frequent word's five nearest neighbours in embedding space, for query expansion."""
    return _run_job(models.train_word_vectors, Library(spark, folder))


def subject_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a subject for every book using a classifier trained on the labelled books."""
    library = Library(spark, folder)
    return _run_job(models.train_subjects, library, library.path("book_subjects"))


def author_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the author for books without one and for the holdout set."""
    corpus_path = Library(spark, folder).path("corpus")
    return models.train_authors(spark, corpus_path, new_scratch_path(spark, "model"))


def release_year_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the release year for books without one and for the holdout set."""
    return _run_job(models.train_years, Library(spark, folder))
