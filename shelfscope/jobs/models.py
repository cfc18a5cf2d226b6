"""Jobs for training models on the stored corpus and applying saved models to new books.

A training job writes ``model`` and ``predictions`` to its output folder and returns the
predictions. Supervised jobs also write ``evaluation``, one row of metrics on the held-out books.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions import headers
from shelfscope.jobs.text import stored_books
from shelfscope.models import cataloguing, clusters, embeddings, latent, topics
from shelfscope.models.axes import Axes
from shelfscope.models.centroids import CentroidClassifier, distinct_terms
from shelfscope.operators.hashed import HashedTfIdf, count_features
from shelfscope.sources.filesystem import join_path
from shelfscope.sources.library import read_table
from shelfscope.sources.sinks import write_parquet

log = logging.getLogger(__name__)

APPLICABLE_MODELS = ("subjects", "authors", "years", "clusters", "latent", "topics")


def _model_path(output: str) -> str:
    return join_path(output, "model")


def _store(predictions: DataFrame, output: str) -> DataFrame:
    return write_parquet(predictions, join_path(output, "predictions"))


def _store_and_evaluate(result: cataloguing.PredictionResult, output: str) -> DataFrame:
    predictions = _store(result.predictions, output)
    evaluation = write_parquet(
        result.evaluate(predictions), join_path(output, "evaluation")
    )
    log.info("Evaluation: %s", evaluation.first().asDict())
    return predictions


def train_subjects(
    spark: SparkSession,
    corpus: str,
    output: str,
    stop_words: Iterable[str],
    subjects: str,
) -> DataFrame:
    """Train on the ``book_subjects`` table at ``subjects`` and predict one subject per book."""
    labels = read_table(spark, "book_subjects", subjects)
    books = stored_books(spark, corpus)
    result = cataloguing.classify_subjects(
        books, labels, stop_words, _model_path(output)
    )
    return _store_and_evaluate(result, output)


def train_authors(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Train a classifier on each author's vocabulary and predict missing authors."""
    result = cataloguing.attribute_authors(
        stored_books(spark, corpus), _model_path(output)
    )
    return _store_and_evaluate(result, output)


def train_years(
    spark: SparkSession, corpus: str, output: str, stop_words: Iterable[str]
) -> DataFrame:
    """Train a model on each period's vocabulary and estimate missing release years."""
    books = stored_books(spark, corpus)
    result = cataloguing.estimate_release_years(books, stop_words, _model_path(output))
    return _store_and_evaluate(result, output)


def train_clusters(
    spark: SparkSession,
    corpus: str,
    output: str,
    stop_words: Iterable[str],
    k: int = 10,
) -> DataFrame:
    """Group the books into ``k`` clusters by their TF-IDF vectors."""
    tfidf = HashedTfIdf(stored_books(spark, corpus), stop_words)
    centroids, assignments = clusters.cluster_books(tfidf, k)
    centroids.save(spark, _model_path(output))
    return _store(assignments, output)


def train_latent(
    spark: SparkSession,
    corpus: str,
    output: str,
    stop_words: Iterable[str],
    k: int = 10,
) -> DataFrame:
    """Fit a projection onto ``k`` latent dimensions and apply it to every book."""
    tfidf = HashedTfIdf(stored_books(spark, corpus), stop_words)
    projection = latent.fit_projection(tfidf, k)
    projection.save(spark, _model_path(output))
    return _store(latent.project(projection, tfidf.counts), output)


def train_topics(
    spark: SparkSession,
    corpus: str,
    output: str,
    stop_words: Iterable[str],
    k: int = 16,
) -> DataFrame:
    """Fit a model with ``k`` topics and infer each book's topic mixture."""
    model, mixtures = topics.learn_topics(stored_books(spark, corpus), stop_words, k)
    if model:
        model.save(spark, _model_path(output))
    return _store(mixtures, output)


def train_word_vectors(
    spark: SparkSession, corpus: str, output: str, stop_words: Iterable[str], k: int = 5
) -> DataFrame:
    """Train embeddings for frequent words and find each word's ``k`` nearest neighbours."""
    vectors = embeddings.word_vectors(stored_books(spark, corpus), stop_words)
    return _store(
        embeddings.nearest_words(write_parquet(vectors, _model_path(output)), k), output
    )


def apply_model(
    spark: SparkSession,
    kind: str,
    training_dir: str,
    books: DataFrame,
    stop_words: Iterable[str],
) -> DataFrame:
    """Score new ``(file_name, text)`` rows with the model in a training job's output folder."""
    if kind not in APPLICABLE_MODELS:
        raise ValueError(
            f"the kind of model must be one of {', '.join(APPLICABLE_MODELS)}"
        )
    path = _model_path(training_dir)
    if kind == "topics":
        return topics.TopicModel.load(spark, path).mixtures(books, stop_words)
    if kind in ("clusters", "latent"):
        axes = Axes.load(spark, path)
        transform = clusters.assign if kind == "clusters" else latent.project
        return transform(axes, count_features(books, stop_words, len(axes.idf)))
    if kind == "authors":
        terms = cataloguing.terms_without_author()
    else:
        terms = distinct_terms("text", stop_words)
    book_terms = books.withColumn(
        "author", headers.extract_header_field("author")
    ).select("file_name", terms)
    return CentroidClassifier.load(spark, path).predict(book_terms)
