"""Word counts, the inverted index and vocabulary statistics.

Counts use map-side aggregation, so even the most frequent word shuffles only one row per task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    posexplode_outer,
)

from shelfscope.functions import headers, text
from shelfscope.functions.arrays import element_counts
from shelfscope.plans.layout import select_without_pushdown
from shelfscope.plans.ranking import add_running_totals, top_per_group
from shelfscope.plans.scratch import checkpoint, spool


def explode_tokens(books: DataFrame, tokens: Column) -> DataFrame:
    """Explode a token array into ``(file_name, position, token)`` rows with 1-based positions."""
    return books.select("file_name", posexplode(tokens).alias("place", "token")).select(
        "file_name", (col("place") + 1).alias("position"), "token"
    )


def word_count_raw(texts: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for the ``text`` column, without normalization."""
    return (
        texts.select(explode(text.raw_words("text")).alias("word"))
        .groupBy("word")
        .count()
    )


def word_count_normalized(texts: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for the ``text`` column, ignoring case and punctuation."""
    return (
        texts.select(explode(text.words("text")).alias("word")).groupBy("word").count()
    )


def inverted_index(books: DataFrame) -> DataFrame:
    """Return ``(word, file_name, tf)``. One row per posting avoids huge arrays for common words."""
    word_counts = inline(element_counts(text.words("text"), "word"))
    return books.select("file_name", word_counts).select("word", "file_name", "tf")


def word_frequency_ranks(books: DataFrame) -> DataFrame:
    """Return each word's count, frequency rank and cumulative share of the text."""
    counts = checkpoint(word_count_normalized(books))
    total = counts.agg(F.sum("count")).scalar()
    ranked = add_running_totals(
        counts, [desc("count"), "word"], rank=lit(1), covered=col("count")
    )
    return ranked.select(
        "word", "count", "rank", (col("covered") / total).alias("cumulative_share")
    )


def _count_usage_by_group(
    books: DataFrame, key: str, key_expr: Column, tokens: Column, token_col: str
) -> DataFrame:
    """Count occurrences and books per group and token, as ``(key, token_col, count, books)``."""
    keyed_books = select_without_pushdown(books, key_expr, "text").filter(
        col(key).isNotNull()
    )
    return (
        keyed_books.select(key, inline(element_counts(tokens, token_col)))
        .groupBy(key, token_col)
        .agg(F.sum("tf").alias("count"), count("*").alias("books"))
    )


def top_terms_by_language(
    books: DataFrame, stop_words: Iterable[str], k: int = 20
) -> DataFrame:
    """Return ``(language, rank, term, count, books)`` for the top ``k`` terms per declared language."""
    terms = text.terms("text", stop_words)
    term_counts = _count_usage_by_group(
        books, "language", headers.extract_header_field("language"), terms, "term"
    )
    return top_per_group(term_counts, ["language"], [desc("count"), "term"], k)


def word_trends_by_year(books: DataFrame) -> DataFrame:
    """Return relative word frequencies per release year as ``(word, year, count, books, share)``."""
    word_counts = spool(
        _count_usage_by_group(books, "year", headers.year(), text.words("text"), "word")
    )
    # Small enough to broadcast: one row per four-digit year.
    yearly_totals = broadcast(
        word_counts.groupBy("year").agg(F.sum("count").alias("total"))
    )
    return word_counts.join(yearly_totals, "year").select(
        "word", "year", "count", "books", (col("count") / col("total")).alias("share")
    )


def words_by_year(books: DataFrame) -> DataFrame:
    """Return ``(year, word, opens_book)`` for every word in books that have a release year.

    ``opens_book`` is true for exactly one row per book, and a book without words yields one row
    with a null word. This allows books and words to be counted in the same pass.
    """
    dated_books = select_without_pushdown(books, headers.year(), "text").filter(
        col("year").isNotNull()
    )
    return dated_books.select(
        "year", posexplode_outer(text.words("text")).alias("place", "word")
    ).select("year", "word", (coalesce("place", lit(0)) == 0).alias("opens_book"))


def vocabulary_growth(books: DataFrame) -> DataFrame:
    """Count books, words, distinct words, new words and cumulative vocabulary per release year."""
    word_counts = (
        words_by_year(books)
        .groupBy("word", "year")
        .agg(count("word").alias("words"), count_if("opens_book").alias("books"))
    )
    # Both windows have at most one row per year in each partition.
    first_year = F.min("year").over(Window.partitionBy("word"))
    yearly_stats = (
        word_counts.withColumn(
            "is_new", col("word").isNotNull() & (col("year") == first_year)
        )
        .groupBy("year")
        .agg(
            F.sum("books").alias("books"),
            F.sum("words").alias("words"),
            count("word").alias("distinct_words"),
            count_if("is_new").alias("new_words"),
        )
    )
    return yearly_stats.withColumn(
        "total_vocabulary", F.sum("new_words").over(Window.orderBy("year"))
    )
