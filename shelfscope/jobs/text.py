"""Jobs that count and index words. Each returns a DataFrame that reads back its output."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import lines, ngrams, sketches, words
from shelfscope.operators.tfidf import TermTfIdf
from shelfscope.plans.layout import ensure_min_partitions
from shelfscope.sources import folder, sinks
from shelfscope.sources.library import read_corpus, read_table


def stored_books(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the corpus with enough partitions for full-text processing to use all cores."""
    return ensure_min_partitions(read_corpus(spark, corpus), "file_name")


def count_words(
    spark: SparkSession,
    source: str,
    output: str,
    normalize: bool = True,
    decompress: bool = False,
) -> DataFrame:
    """Count the words of a text file or folder and write sorted ``word<TAB>count`` lines.

    Raises ``FileExistsError`` without modifying ``output`` if it already exists.
    """
    count_fn = words.word_count_normalized if normalize else words.word_count_raw
    sinks.write_counts_text(
        count_fn(folder.read_lines(spark, source, decompress)), output
    )
    return sinks.read_counts_text(spark, output)


def count_ngrams(
    spark: SparkSession, corpus: str, output: str, n: int = 2
) -> DataFrame:
    """Write ``(ngram, count)`` for all n-grams of ``n`` words."""
    return sinks.write_parquet(
        ngrams.ngram_counts(stored_books(spark, corpus), n), output
    )


def build_inverted_index(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Write ``(word, file_name, tf)``, laid out for data skipping on ``word``."""
    return sinks.write_index(words.inverted_index(stored_books(spark, corpus)), output)


def build_positional_index(
    spark: SparkSession, book_lines: str, output: str
) -> DataFrame:
    """Write ``(word, file_name, position, line_no)``, laid out for data skipping on ``word``."""
    lines_df = ensure_min_partitions(
        read_table(spark, "book_lines", book_lines), "file_name", "line_no"
    )
    return sinks.write_index(lines.positional_index(lines_df), output)


def store_vocabulary_sketches(
    spark: SparkSession, corpus: str, output: str
) -> DataFrame:
    """Write ``(year, books, sketch)`` for estimating the vocabulary size of any set of years."""
    return sinks.write_parquet(
        sketches.vocabulary_sketches(stored_books(spark, corpus)), output
    )


def store_term_weights(
    spark: SparkSession, corpus: str, output: str, stop_words: Iterable[str]
) -> DataFrame:
    """Write TF-IDF weights as ``(file_name, term, tf, doc_freq, weight)`` per book and term."""
    weights = TermTfIdf(stored_books(spark, corpus), stop_words).weights()
    return sinks.write_parquet(weights.drop("term_id"), output)
