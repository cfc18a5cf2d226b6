"""Evaluate all saved searches ``(search_id, phrase)`` in a single pass over the text.

Phrases are tokenized like any other text. A phrase that is null or has no words matches nothing.
The searches table is small, so Spark broadcasts it automatically without a join hint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    posexplode,
    size,
)

from shelfscope.functions import text
from shelfscope.functions.vectors import quantize_score
from shelfscope.operators.lines import with_adjacent_lines
from shelfscope.operators.tfidf import TermTfIdf, build_term_bags
from shelfscope.plans.ranking import top_per_group


def _tokenize_phrases(searches: DataFrame) -> DataFrame:
    return searches.select("search_id", text.words("phrase").alias("words"))


class KeywordMatcher:
    """Matches texts that contain every word of a search, in any position and order."""

    def __init__(self, searches: DataFrame):
        distinct_words = array_distinct("words")
        self._wanted = _tokenize_phrases(searches).select(
            "search_id",
            size(distinct_words).alias("needed"),
            explode(distinct_words).alias("word"),
        )

    def matches(self, texts: DataFrame) -> DataFrame:
        """Return ``search_id``, the non-``text`` columns and the keyword ``hits`` per match."""
        key_columns = [name for name in texts.columns if name != "text"]
        occurrences = texts.select(
            *key_columns, explode(text.words("text")).alias("word")
        )
        return (
            occurrences.join(self._wanted, "word")
            .groupBy("search_id", *key_columns, "needed")
            .agg(count("*").alias("hits"), count_distinct("word").alias("found"))
            .filter(col("found") == col("needed"))
            .select("search_id", *key_columns, "hits")
        )


def keyword_search(books: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, file_name, hits)`` for books that contain every word of a search."""
    return KeywordMatcher(searches).matches(books.select("file_name", "text"))


def phrase_search(books: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, file_name, matches, first_position)`` for exact phrase matches.

    Each phrase is split into bigrams. Every bigram found in a book implies a start position for
    the phrase, and a position matches when all of the bigrams agree on it. Bigrams are much rarer
    than single words, so common words such as "the" produce few candidates.
    """
    bigrams = arrays_zip(
        col("words"), F.slice("words", 2, size("words")).alias("following")
    )
    indexed_bigrams = posexplode(bigrams).alias("place", "step")
    word = col("step.words").alias("word")
    phrase_bigrams = (
        _tokenize_phrases(searches)
        .select(
            "search_id",
            greatest(size("words") - 1, lit(1)).alias("needed"),
            indexed_bigrams,
        )
        .filter(col("place") < col("needed"))
        .select(
            "search_id",
            "needed",
            col("place").alias("offset"),
            word,
            col("step.following").alias("expected"),
        )
    )
    book_bigrams = (
        books.select("file_name", text.words("text").alias("words"))
        .select("file_name", indexed_bigrams)
        .select("file_name", "place", word, "step.following")
    )
    start_position = (col("place") - col("offset") + 1).cast("long").alias("start")
    return (
        book_bigrams.join(phrase_bigrams, "word")
        .filter(col("expected").isNull() | (col("expected") == col("following")))
        .groupBy("search_id", "file_name", "needed", start_position)
        .count()
        .filter(col("count") == col("needed"))
        .groupBy("search_id", "file_name")
        .agg(count("*").alias("matches"), F.min("start").alias("first_position"))
    )


def ranked_search(model: TermTfIdf, searches: DataFrame, k: int = 10) -> DataFrame:
    """Return each search's top ``k`` ``(search_id, rank, file_name, score)`` by TF-IDF cosine."""
    queries = build_term_bags(
        searches.select("search_id", "phrase"), model.stop_words, "phrase"
    )
    scores = model.cosines(queries, "search_id").withColumnRenamed(
        "similarity", "score"
    )
    return top_per_group(
        scores, ["search_id"], [quantize_score("score").desc(), "file_name"], k
    )


def concordance(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return every line that matches a single-word search, with its previous and next lines."""
    keywords = (
        _tokenize_phrases(searches)
        .filter(size("words") == 1)
        .select(explode("words").alias("word"))
        .distinct()
    )
    keyword_array = keywords.agg(collect_list("word")).scalar()
    lines_with_context = with_adjacent_lines(
        lines, lambda text_col: arrays_overlap(text.words(text_col), keyword_array)
    )
    words = explode(array_distinct(text.words("text")))
    return lines_with_context.withColumn("word", words).join(keywords, "word")
