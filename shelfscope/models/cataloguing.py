"""Predict missing catalogue metadata: a book's subject, author or release year.

Each task holds out about 20% of the books for evaluation and saves its model to ``path``.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    percentile,
    replace,
)

from shelfscope.functions import headers
from shelfscope.models.centroids import CentroidClassifier, distinct_terms
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.scratch import spool

HOLD_OUT_ONE_IN = 5
PERIODS = 24


@dataclass(frozen=True)
class PredictionResult:
    """Predictions and a function that computes one row of metrics on the held-out books."""

    predictions: DataFrame
    evaluate: Callable[[DataFrame], DataFrame]


def held_out() -> Column:
    """Flag held-out books. The flag depends only on the text, so duplicates share a split."""
    return (octet_length("text") % HOLD_OUT_ONE_IN == 0).alias("held_out")


def terms_without_author() -> Column:
    """Extract a book's terms after removing its ``author`` string to prevent label leakage.

    Stop words are kept because function word usage is a stylometric signal.
    """
    return distinct_terms(replace("text", coalesce("author", lit(""))), [])


def _evaluate_held_out(predictions: DataFrame, *metrics: Column) -> DataFrame:
    return predictions.filter("held_out").agg(
        count("*").alias("held_out_books"), *metrics
    )


def _accuracy(correct: Column) -> Column:
    return avg(correct.cast("double")).alias("accuracy")


def classify_subjects(
    books: DataFrame, subjects: DataFrame, stop_words: Iterable[str], path: str
) -> PredictionResult:
    """Predict ``(file_name, held_out, predicted_subject)`` for all books.

    The model is trained on books that have a subject in the catalogue.
    """
    labels = (
        subjects.select("file_name", col("subject").alias("label")).dropna().distinct()
    )
    book_terms = spool(
        books.select("file_name", held_out(), distinct_terms("text", stop_words))
    )
    examples = book_terms.filter(~col("held_out")).join(labels, "file_name")
    model = CentroidClassifier.train(examples, path)

    def evaluate(predictions: DataFrame) -> DataFrame:
        correct = bool_or(col("label") == col("predicted_subject")).alias("is_right")
        scored = (
            predictions.join(labels, "file_name")
            .groupBy("file_name", "held_out")
            .agg(correct)
        )
        return _evaluate_held_out(scored, _accuracy(col("is_right")))

    predicted = model.predict(book_terms)
    return PredictionResult(
        predicted.withColumnRenamed("label", "predicted_subject"), evaluate
    )


def attribute_authors(
    books: DataFrame, path: str, min_books: int = 5
) -> PredictionResult:
    """Predict authors for held-out books and books with no author.

    Returns ``(file_name, author, held_out, predicted_author)``. Only authors with at least
    ``min_books`` training books are candidates.
    """
    book_terms = spool(
        books.withColumn("author", headers.extract_header_field("author")).select(
            "file_name", "author", held_out(), terms_without_author()
        )
    )
    needs_prediction = col("held_out") | col("author").isNull()
    training = book_terms.filter(~needs_prediction)
    candidates = LookupTable(
        training.groupBy("author").count().filter(col("count") >= min_books),
        "author",
        "count",
    )
    examples = candidates.join(training).select(col("author").alias("label"), "terms")
    model = CentroidClassifier.train(examples, path)
    accuracy = _accuracy(col("author") == col("predicted_author"))
    return PredictionResult(
        model.predict(book_terms.filter(needs_prediction)).withColumnRenamed(
            "label", "predicted_author"
        ),
        lambda predictions: _evaluate_held_out(candidates.join(predictions), accuracy),
    )


def _periods(training: DataFrame) -> DataFrame:
    """Bin years into periods with roughly equal book counts.

    Returns ``(year, label)``, where the label is the period's median year.
    """
    preceding_count = F.sum("count").over(Window.orderBy("year")) - col("count")
    period = floor(
        PERIODS * preceding_count / F.sum("count").over(Window.partitionBy())
    )
    median = percentile("year", 0.5, col("count")).over(Window.partitionBy("period"))
    years = training.groupBy("year").count().withColumn("period", period)
    return years.select("year", median.alias("label"))


def estimate_release_years(
    books: DataFrame, stop_words: Iterable[str], path: str
) -> PredictionResult:
    """Predict ``(file_name, year, held_out, predicted_year)`` for undated and held-out books.

    Each book is classified into a period and assigned its median year. Unlike regression, this is
    robust to outliers caused by e-book numbers that are parsed as years in some headers.
    """
    book_terms = spool(
        books.select(
            "file_name", headers.year(), held_out(), distinct_terms("text", stop_words)
        )
    )
    needs_prediction = col("held_out") | col("year").isNull()
    training = book_terms.filter(~needs_prediction)
    # Safe to broadcast: at most one row per four-digit year.
    examples = training.join(broadcast(_periods(training)), "year").select(
        "label", "terms"
    )
    model = CentroidClassifier.train(examples, path)
    year = col("year")

    def evaluate(predictions: DataFrame) -> DataFrame:
        labelled = predictions.dropna(subset="year")
        return _evaluate_held_out(
            labelled.withColumn("median_year", training.agg(F.median(year)).scalar()),
            F.median(F.abs(col("predicted_year") - year)).alias("median_error"),
            F.median(F.abs(col("median_year") - year)).alias(
                "error_of_guessing_the_median"
            ),
        )

    predicted = model.predict(book_terms.filter(needs_prediction))
    return PredictionResult(
        predicted.withColumnRenamed("label", "predicted_year"), evaluate
    )
