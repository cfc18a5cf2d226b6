"""Count-based word embeddings: positive PMI over context windows, reduced by SVD.

Quality is comparable to skip-gram (Levy, Goldberg and Dagan, 2015). Unlike stochastic training,
this is a plain aggregation, so the result is independent of the number of tasks. Every term is used
as a context. Contexts are mapped to a fixed number of features by signed feature hashing, which
preserves inner products of the context vectors in expectation (Weinberger et al., 2009).
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from shelfscope.functions import text, vectors
from shelfscope.kernels.projection import change_basis
from shelfscope.models.latent import truncated_svd
from shelfscope.operators.neighbours import nearest_vectors
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import get_task_count
from shelfscope.plans.ranking import add_running_totals
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics, spool

CONTEXT_FEATURES = 1024
MIN_COUNT = 10
PLACES_PER_TASK = 250_000
PLACES_PER_SENDER = 1_000_000

# Context distribution smoothing exponent, which reduces PMI's bias towards rare contexts.
_CONTEXT_SMOOTHING = 0.75


def _context_windows(sequences: DataFrame, reach: int) -> DataFrame:
    """Return ``(term, nearby)`` for each position in ``terms``, null-padded at book boundaries."""
    padding = array_repeat(lit(None).cast("string"), reach)
    padded = sequences.select(concat(padding, "terms", padding).alias("padded"))
    length = size("padded") - 2 * reach
    names = [f"at_{offset}" for offset in range(2 * reach + 1)]
    shifted = [F.slice("padded", offset + 1, length) for offset in range(len(names))]
    return padded.select(inline(arrays_zip(*shifted)).alias(*names)).select(
        col(names[reach]).alias("term"),
        array(*names[:reach], *names[reach + 1 :]).alias("nearby"),
    )


def _with_codes(terms: DataFrame) -> DataFrame:
    """Add a unique ``code``: the base-36 rank by ``uses``, so frequent terms get short codes."""
    ranked = add_running_totals(terms, [desc("uses"), "term"], rank=lit(1))
    return checkpoint(ranked.select(*terms.columns, conv("rank", 10, 36).alias("code")))


def _encode_sequences(
    sequences: DataFrame, codes: LookupTable, total: int
) -> DataFrame:
    """Dictionary-encode the stored ``terms``, repartitioning to limit shuffle output per task."""
    parallelism = sequences.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(total // PLACES_PER_SENDER, parallelism)
    # A single joined string is about half the size of an array of terms.
    tokens = (
        sequences.filter(size("terms") > 0)
        .select(monotonically_increasing_id(), array_join("terms", " "))
        .toDF("book", "terms")
        .withColumn("sender", pmod("book", lit(num_partitions)).cast("int"))
        .repartitionById(num_partitions, "sender")
        .select(
            "sender", "book", posexplode(split("terms", " ")).alias("place", "term")
        )
    )
    sorted_tokens = sort_array(collect_list(struct("place", "code")))
    return (
        codes.join(tokens)
        .groupBy("sender", "book")
        .agg(sorted_tokens["code"].alias("terms"))
    )


def _meetings(
    places: DataFrame, frequent: LookupTable, reach: int, total: int
) -> DataFrame:
    """Count co-occurrences of frequent terms as ``(term, met, context, count)``.

    Most pairs are too rare to benefit from map-side aggregation, so each of the ``total`` context
    windows is shuffled as one row. The result is partitioned by term, so per-term aggregations need
    no further shuffle. Only skewed terms that would fill a task on their own are pre-aggregated.
    Contexts account for most of the row size, so they stay dictionary-encoded.
    """
    windows = frequent.join(places)
    skew_threshold = 2 * reach * PLACES_PER_TASK
    rows = windows.filter(col("met") <= skew_threshold).select(
        "term", "met", concat_ws(" ", "nearby").alias("nearby"), lit(1).alias("count")
    )
    if frequent.heaviest_load > skew_threshold:
        skewed = windows.filter(col("met") > skew_threshold).withColumn(
            "nearby", explode("nearby")
        )
        rows = rows.union(skewed.groupBy("term", "met", "nearby").count())
    return (
        rows.repartition(
            max(get_task_count(places.sparkSession), total // PLACES_PER_TASK), "term"
        )
        .withColumn("context", explode(split("nearby", " ")))
        .groupBy("term", "met", "context")
        .agg(F.sum("count").alias("count"))
    )


def _context_profiles(sequences: DataFrame, reach: int, min_count: int) -> DataFrame:
    """Return each frequent word's hashed positive PMI vector as ``(id, features, weights)``."""
    windows = _context_windows(sequences, reach)
    context_size = sum(
        col("nearby")[i].isNotNull().cast("int") for i in range(2 * reach)
    )
    smoothed = F.pow("uses", _CONTEXT_SMOOTHING)
    terms, metrics = materialize_with_metrics(
        windows.groupBy("term").agg(
            count("*").alias("uses"), F.sum(context_size).alias("met")
        ),
        smoothed=F.sum(smoothed),
        places=F.sum("uses"),
    )
    terms = _with_codes(terms)
    total = metrics["places"] or 0
    frequent = terms.filter(col("uses") >= min_count).select("code", "term", "met")
    context_prob = (smoothed / lit(metrics["smoothed"])).alias("chance")
    contexts = terms.select(
        col("code").alias("context"),
        "uses",
        context_prob,
        xxhash64("term").alias("drawn"),
    )
    codes = LookupTable(terms.select("term", "code", "uses"), "term", load="uses")
    encoded = _context_windows(_encode_sequences(sequences, codes, total), reach).toDF(
        "code", "nearby"
    )
    cooccurrences = _meetings(
        encoded, LookupTable(frequent, "code", load="met"), reach, total
    )
    pmi = log(col("count") / col("met") / col("chance"))
    context_hash = col("drawn")
    entries = sort_array(collect_list(struct("feature", "weight")))
    normalized = transform(
        "entries.weight", lambda w: vectors.ratio_or_zero(w, "length")
    )
    return (
        LookupTable(contexts, "context", load="uses")
        .join(cooccurrences)
        .groupBy("term", pmod(context_hash, lit(CONTEXT_FEATURES)).alias("feature"))
        .agg(F.sum(signum(context_hash) * greatest(pmi, lit(0.0))).alias("weight"))
        .groupBy(col("term").alias("id"))
        .agg(entries.alias("entries"), sqrt(F.sum(F.pow("weight", 2))).alias("length"))
        .select(
            "id", col("entries.feature").alias("features"), normalized.alias("weights")
        )
    )


def word_vectors(
    books: DataFrame,
    stop_words: Iterable[str],
    dimensions: int = 64,
    reach: int = 4,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Compute word embeddings as ``(word, features)``.

    Includes every term that occurs at least ``min_count`` times and has a context word.
    """
    sequences = spool(books.select(text.terms("text", stop_words).alias("terms")))
    ppmi_vectors, metrics = materialize_with_metrics(
        _context_profiles(sequences, reach, min_count), spool, words=count("*")
    )
    values, components = truncated_svd(
        ppmi_vectors, metrics["words"], CONTEXT_FEATURES, dimensions
    )
    # Weight each component by the square root of its singular value to improve similarity results.
    basis = components.T / np.sqrt(np.where(values > 0, values, 1))
    reduced = ppmi_vectors.mapInArrow(
        partial(change_basis, basis=basis), "id string, coordinates array<double>"
    )
    return reduced.select("id", array_to_vector("coordinates")).toDF("word", "features")


def nearest_words(stored_vectors: DataFrame, k: int = 5) -> DataFrame:
    """Find each word's ``k`` nearest neighbours in a stored :func:`word_vectors` table.

    Returns ``(word, rank, neighbour, similarity)``.
    """
    return nearest_vectors(
        stored_vectors, "word", stored_vectors.count(), k, stored=True
    )
