"""Queries for word counts, inverted indexes, n-grams and vocabulary trends."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions import text
from shelfscope.jobs import text as jobs
from shelfscope.operators import ngrams, words
from shelfscope.plans.scratch import new_scratch_path
from shelfscope.sources.library import Library


def tokenize_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's raw tokens and their positions."""
    return words.explode_tokens(Library(spark, folder).books(), text.raw_words("text"))


def tokenize_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's normalized tokens (lowercase, no punctuation) and their positions."""
    return words.explode_tokens(Library(spark, folder).books(), text.words("text"))


def word_count_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each word in the corpus, without normalization."""
    return words.word_count_raw(Library(spark, folder).books())


def word_count_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each word in the corpus, ignoring case and punctuation."""
    return words.word_count_normalized(Library(spark, folder).books())


def inverted_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write an inverted index with the term frequency per word and book."""
    corpus_path = Library(spark, folder).path("corpus")
    return jobs.build_inverted_index(
        spark, corpus_path, new_scratch_path(spark, "index")
    )


def ngram_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write bigram counts."""
    corpus_path = Library(spark, folder).path("corpus")
    return jobs.count_ngrams(spark, corpus_path, new_scratch_path(spark, "ngrams"), n=2)


def word_frequency_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words by frequency, with their cumulative share of total occurrences."""
    return words.word_frequency_ranks(Library(spark, folder).books())


def top_terms_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty most frequent terms for each declared language."""
    library = Library(spark, folder)
    return words.top_terms_by_language(library.books(), library.stop_words())


def word_trends_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's frequency per release year, for charting usage over time."""
    return words.word_trends_by_year(Library(spark, folder).books())


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new word count and cumulative vocabulary size per release year."""
    return words.vocabulary_growth(Library(spark, folder).books())


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Score bigrams by pointwise mutual information (PMI)."""
    return ngrams.collocations(Library(spark, folder).books())


def next_word_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most probable next words for each frequent bigram context."""
    return ngrams.next_word_table(Library(spark, folder).books())


def term_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Count co-occurrences and distinct books for term pairs at most three positions apart."""
    library = Library(spark, folder)
    return ngrams.term_cooccurrence(library.books(), library.stop_words())
