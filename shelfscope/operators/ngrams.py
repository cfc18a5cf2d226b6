"""N-gram and word co-occurrence statistics. N-grams never cross book boundaries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    size,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from shelfscope.functions import text
from shelfscope.functions.arrays import element_counts
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import repartition_for_explode, get_task_count
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import materialize_with_metrics, spool

CONTEXT_BUCKETS = 1 << 16
TRIGRAMS_PER_TASK = 1_000_000
TRIGRAMS_PER_SENDER = 2_000_000


def explode_ngrams(books: DataFrame, word_columns: Sequence[str]) -> DataFrame:
    """Return one row per n-gram occurrence, with one word in each of ``word_columns``.

    Shifted slices of a book's words are zipped within its row, so no window or shuffle is needed.
    """
    num_ngrams = greatest(size("words") - (len(word_columns) - 1), lit(0))
    shifted_words = [
        F.slice("words", start, num_ngrams) for start in range(1, len(word_columns) + 1)
    ]
    return books.select(text.words("text").alias("words")).select(
        inline(arrays_zip(*shifted_words)).alias(*word_columns)
    )


def ngrams(books: DataFrame, n: int) -> DataFrame:
    """Return one ``(ngram)`` row per sequence of ``n`` consecutive words, joined by spaces."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    word_columns = [f"word_{index}" for index in range(n)]
    return explode_ngrams(books, word_columns).select(
        concat_ws(" ", *word_columns).alias("ngram")
    )


def ngram_counts(books: DataFrame, n: int = 2) -> DataFrame:
    """Return ``(ngram, count)`` aggregated over all books."""
    return ngrams(books, n).groupBy("ngram").count()


def collocations(books: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams seen at least ``min_count`` times, with their pointwise mutual information.

    Expected frequencies are computed from all bigrams, including those below ``min_count``.
    """
    word_columns = ["first_word", "second_word"]
    bigram_counts, metrics = materialize_with_metrics(
        explode_ngrams(books, word_columns).groupBy(*word_columns).count(),
        spool,
        total=F.sum("count"),
    )
    frequent_bigrams = bigram_counts.filter(col("count") >= min_count)
    for word_column in word_columns:
        marginal_counts = bigram_counts.groupBy(word_column).agg(
            F.sum("count").alias(f"{word_column}_total"),
            count_if(col("count") >= min_count).alias("partners"),
        )
        marginal_lookup = LookupTable(
            marginal_counts.filter(col("partners") > 0), word_column, load="partners"
        )
        frequent_bigrams = marginal_lookup.join(frequent_bigrams).drop("partners")
    lift = (col("count") / col("first_word_total")) * (
        lit(metrics["total"]) / col("second_word_total")
    )
    return frequent_bigrams.select(*word_columns, "count", log(lift).alias("pmi"))


def _extract_trigrams(books: DataFrame) -> DataFrame:
    return explode_ngrams(books, ["first", "second", "next_word"]).select(
        concat_ws(" ", "first", "second").alias("context"), "next_word"
    )


def _crowded_followers(runs: DataFrame, min_count: int) -> DataFrame:
    """Return ``(context, next_word, count, total)`` for skewed contexts.

    Avoids shuffling all of a context's rows into one partition.
    """
    trigram_counts = spool(runs.groupBy("context", "next_word").count())
    context_totals = trigram_counts.groupBy("context").agg(
        F.sum("count").alias("total"), count("*").alias("followers")
    )
    frequent_contexts = LookupTable(
        context_totals.filter(col("total") >= min_count), "context", load="followers"
    )
    return frequent_contexts.join(trigram_counts)


def _gathered_followers(runs: DataFrame, min_count: int, tasks: int) -> DataFrame:
    """Return ``(context, next_word, count, total)`` using a single shuffle on ``context``.

    The same partitioning is reused to rank each context's next words.
    """
    trigram_counts = (
        runs.repartition(tasks, "context").groupBy("context", "next_word").count()
    )
    total = F.sum("count").over(Window.partitionBy("context"))
    return trigram_counts.withColumn("total", total).filter(col("total") >= min_count)


def next_word_table(books: DataFrame, min_count: int = 5, k: int = 3) -> DataFrame:
    """Return the top ``k`` next words for each two-word context seen at least ``min_count`` times.

    Most trigrams occur once, so each shuffle of them is about as large as the text. They are
    shuffled by context only once, except in hash buckets whose counts show enough skew to overload
    a task.
    """

    def rank_next_words(next_word_counts: DataFrame) -> DataFrame:
        probability = (col("count") / col("total")).alias("probability")
        candidates = next_word_counts.select(
            "context", "next_word", "count", probability
        )
        return top_per_group(candidates, ["context"], [desc("count"), "next_word"], k)

    bucket = pmod(xxhash64("context"), lit(CONTEXT_BUCKETS))
    is_skewed = col("count") > TRIGRAMS_PER_TASK
    bucket_counts, metrics = materialize_with_metrics(
        _extract_trigrams(books).groupBy(bucket.alias("bucket")).count(),
        runs=F.sum("count"),
        crowded=count_if(is_skewed),
    )
    num_trigrams = metrics["runs"] or 0
    trigrams = _extract_trigrams(
        repartition_for_explode(books.select("text"), num_trigrams, TRIGRAMS_PER_SENDER)
    )
    num_partitions = max(
        get_task_count(books.sparkSession), num_trigrams // TRIGRAMS_PER_TASK
    )
    if not metrics["crowded"]:
        return rank_next_words(_gathered_followers(trigrams, min_count, num_partitions))
    skewed_buckets = broadcast(bucket_counts.filter(is_skewed).select("bucket"))
    unskewed_trigrams = trigrams.join(skewed_buckets, bucket == col("bucket"), "anti")
    # Skewed trigrams are aggregated map-side before the shuffle, so the text needs no repartition.
    skewed_trigrams = _extract_trigrams(books).join(
        skewed_buckets, bucket == col("bucket"), "semi"
    )
    unskewed_top_words = rank_next_words(
        _gathered_followers(unskewed_trigrams, min_count, num_partitions)
    )
    return unskewed_top_words.union(
        rank_next_words(_crowded_followers(skewed_trigrams, min_count))
    )


def _term_pairs_at_gap(terms: Column, gap: int) -> Column:
    """Return a sorted ``"a b"`` pair for terms ``gap`` positions apart, or null for equal terms."""
    length = greatest(size(terms) - gap, lit(0))
    return zip_with(
        F.slice(terms, 1, length),
        F.slice(terms, gap + 1, length),
        lambda a, b: when(a != b, concat(least(a, b), lit(" "), greatest(a, b))),
    )


def term_cooccurrence(
    books: DataFrame, stop_words: Iterable[str], max_gap: int = 3, min_count: int = 5
) -> DataFrame:
    """Return ``(term_a, term_b, count, books)`` for distinct terms within ``max_gap`` positions.

    Positions are counted after stop words are removed. Pairs are pre-aggregated per book, so a
    single shuffle yields both the occurrence count and the book count.
    """
    book_terms = books.select(text.terms("text", stop_words).alias("terms"))
    pairs = concat(
        *(_term_pairs_at_gap(col("terms"), gap) for gap in range(1, max_gap + 1))
    )
    return (
        book_terms.select(inline(element_counts(pairs, "pair")))
        .groupBy("pair")
        .agg(F.sum("tf").alias("count"), count("*").alias("books"))
        .filter(col("count") >= min_count)
        .select(
            substring_index("pair", " ", 1).alias("term_a"),
            substring_index("pair", " ", -1).alias("term_b"),
            "count",
            "books",
        )
    )
