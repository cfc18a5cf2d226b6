"""Approximate aggregations using fixed-size, mergeable sketches, for when exact ones are costly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
)

from shelfscope.functions import headers, text
from shelfscope.operators.ngrams import ngrams
from shelfscope.operators.words import words_by_year
from shelfscope.plans.layout import select_without_pushdown

# A HyperLogLog sketch of 2^14 registers takes 8 KB and has a standard error of 0.8%.
VOCABULARY_SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000
MERGE_GROUPS = 256


def vocabulary_sketches(books: DataFrame) -> DataFrame:
    """Return ``(year, books, sketch)`` with a HyperLogLog sketch of each release year's words."""
    return (
        words_by_year(books)
        .groupBy("year")
        .agg(
            count_if("opens_book").alias("books"),
            hll_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct word counts."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("year"))
    return sketches.select(
        "year",
        "books",
        hll_sketch_estimate("sketch").alias("distinct_words"),
        hll_sketch_estimate(cumulative_sketch).alias("total_vocabulary"),
    )


def estimate_vocabulary_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one row with the estimated ``distinct_words`` for an inclusive range of years."""
    return sketches.filter(col("year").between(first_year, last_year)).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words")
    )


def frequent_bigrams(
    books: DataFrame, support: float = 2e-4, error: float = 1e-4
) -> DataFrame:
    """Return bigrams with a relative frequency of at least ``support``, with estimated counts.

    The Misra-Gries sketch overestimates a count by less than ``error`` times the total and never
    underestimates it, so no frequent bigram is missed and none below ``support - error`` appears.
    Each task builds one sketch. The sketches are merged in two stages: per group, then globally.
    """
    if not 0 < error < support:
        raise ValueError("error must lie between 0 and support")
    # With a capacity of m items, the sketch's error is at most 3.5 / m of the stream length.
    max_items_tracked = math.ceil(3.5 / min(error, support - error))
    max_results = math.ceil(1 / (support - error))
    partial_sketches = (
        ngrams(books, 2)
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(ngram, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("bigrams"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit(True).alias("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("bigrams").alias("total_bigrams"),
    )
    top_bigrams = inline(expr(f"approx_top_k_estimate(sketch, {max_results})"))
    return merged_sketch.select(
        top_bigrams.alias("ngram", "estimated_count"), "total_bigrams"
    ).filter(col("estimated_count") >= col("total_bigrams") * support * (1 - 1e-9))


def book_length_quantiles(
    books: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate lengths per declared language as ``(language, percentile, books, raw_words)``."""
    length = size(text.raw_words("text")).cast("long").alias("length")
    quantiles = percentile_approx(
        "length", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile_rows = inline(arrays_zip(lit(list(percentiles)), "quantiles"))
    return (
        select_without_pushdown(books, headers.extract_header_field("language"), length)
        .dropna(subset="language")
        .groupBy("language")
        .agg(count("*").alias("books"), quantiles.alias("quantiles"))
        .select("language", "books", percentile_rows.alias("percentile", "raw_words"))
        .select("language", "percentile", "books", "raw_words")
    )
