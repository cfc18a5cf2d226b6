"""Topic modelling by non-negative matrix factorization (NMF) of the books' TF-IDF vectors.

Each iteration uses all books and all terms. Feature hashing bounds the model size, and a join with
the vocabulary maps features back to terms. IDF weighting prevents boilerplate notices and header
labels from forming topics, and L2 normalization prevents long books from dominating them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    exp,
    explode,
    lit,
    pmod,
    posexplode,
    transform,
    xxhash64,
)

from shelfscope.kernels.factors import Factors, solve_nnls
from shelfscope.operators.tfidf import (
    TermTfIdf,
    inverse_document_frequency,
    build_term_bags,
)
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import spool
from shelfscope.sources.filesystem import join_path
from shelfscope.sources.sinks import write_parquet

FEATURES = 1 << 18
NUM_TOP_TERMS = 10


def _hash_term(term: Column) -> Column:
    return pmod(xxhash64(term), lit(FEATURES))


def _feature_counts(bags: DataFrame) -> DataFrame:
    """Convert term bags to hashed feature indices and counts.

    Both fit in 32-bit integers, which halves a batch's memory usage on the worker.
    """
    arrays = transform("bag.term", _hash_term), col("bag.tf")
    int_arrays = (array.cast("array<int>") for array in arrays)
    return bags.select("file_name", *int_arrays).toDF("id", "features", "weights")


def _factors_to_dataframe(spark: SparkSession, factors: Factors) -> DataFrame:
    num_rows, rank = factors.loadings.shape
    loadings = pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * rank, factors.loadings.ravel()
    )
    columns = {"feature": factors.features, "idf": factors.idf, "loadings": loadings}
    return spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True)
class TopicModel:
    """Topic loadings over hashed features, and each topic's space-separated top terms."""

    factors: Factors
    main_terms: list[str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with the ``features`` and ``topics`` tables."""
        topics = pa.table(
            {"topic": range(len(self.main_terms)), "main_terms": self.main_terms}
        )
        write_parquet(
            _factors_to_dataframe(spark, self.factors), join_path(path, "features")
        )
        write_parquet(
            spark.createDataFrame(topics).coalesce(1), join_path(path, "topics")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a model written by :meth:`save`."""
        table = (
            spark.read.parquet(join_path(path, "features")).toArrow().sort_by("feature")
        )
        features, idf, loadings = (column.to_numpy() for column in table.columns)
        topics = sorted(spark.read.parquet(join_path(path, "topics")).collect())
        return cls(
            Factors(features, idf, np.stack(loadings)), [terms for _, terms in topics]
        )

    def mixtures(self, books: DataFrame, stop_words: Iterable[str]) -> DataFrame:
        """Return each book's topic distribution as ``(file_name, topic, share, main_terms)``.

        Shares sum to 1 per book. A book with no terms from any topic gets a uniform distribution.
        """
        return self.mixtures_of_counts(
            _feature_counts(build_term_bags(books, stop_words))
        )

    def mixtures_of_counts(self, counts: DataFrame) -> DataFrame:
        """Like :meth:`mixtures`, but for precomputed feature counts."""
        return (
            counts.mapInArrow(self.factors.shares, "id string, shares array<double>")
            .select(
                col("id").alias("file_name"),
                posexplode("shares").alias("topic", "share"),
            )
            .withColumn("main_terms", lit(self.main_terms)[col("topic")])
        )


def _run_als_iteration(factors: Factors, counts: DataFrame) -> Factors:
    """Run one iteration of alternating least squares.

    The number of aggregated rows collected to the driver is bounded by :data:`FEATURES`, plus one
    row per topic.
    """
    num_features, rank = factors.loadings.shape
    names = [f"f{topic}" for topic in range(rank)]
    row_indices, *columns = (
        counts.mapInArrow(
            factors.equations, "row long" + "".join(f", {n} double" for n in names)
        )
        .groupBy("row")
        .sum(*names)
        .toArrow()
        .columns
    )
    sums = np.zeros((num_features + rank, rank))
    sums[row_indices.to_numpy()] = np.column_stack(columns)
    loadings = solve_nnls(sums[:num_features], sums[num_features:])
    norms = np.linalg.norm(loadings, axis=0)
    return replace(factors, loadings=loadings / np.where(norms > 0, norms, 1))


def _top_topic_terms(factors: Factors, doc_freqs: DataFrame) -> list[str]:
    """Return each topic's top terms as a space-separated string.

    Terms that hash to the same feature split its loading by document frequency.
    """
    hashed_terms = doc_freqs.withColumn("feature", _hash_term(col("term")))
    # exp(IDF) is inversely proportional to the feature's document frequency.
    weight = col("loading") * (col("doc_freq") + 1) * exp("idf")
    scored = (
        LookupTable(_factors_to_dataframe(doc_freqs.sparkSession, factors), "feature")
        .join(hashed_terms)
        .select(
            "term", "doc_freq", "idf", posexplode("loadings").alias("topic", "loading")
        )
        .filter(weight > 0)
    )
    top_terms = top_per_group(scored, ["topic"], [weight.desc(), "term"], NUM_TOP_TERMS)
    ranked = sorted(top_terms.select("topic", "rank", "term").collect())
    topics = range(factors.loadings.shape[1])
    return [
        " ".join(term for topic_id, _, term in ranked if topic_id == topic)
        for topic in topics
    ]


def learn_topics(
    books: DataFrame,
    stop_words: Iterable[str],
    k: int = 16,
    iterations: int = 10,
    seed: int = 7,
) -> tuple[TopicModel | None, DataFrame]:
    """Fit a model with ``k`` topics and return it with the books' :meth:`~TopicModel.mixtures`.

    Returns ``None`` and an empty DataFrame if the corpus has no terms.
    """
    tfidf = TermTfIdf(books.select("file_name", "text"), stop_words)
    counts = spool(_feature_counts(tfidf.bags))
    idf_table = (
        counts.select(explode(array_distinct("features")).alias("feature"))
        .groupBy("feature")
        .agg(count("*").alias("doc_freq"))
        .select("feature", inverse_document_frequency(tfidf.total_books).alias("idf"))
        .toArrow()
        .sort_by("feature")
    )
    if not len(idf_table):
        schema = "file_name string, topic int, share double, main_terms string"
        return None, books.sparkSession.createDataFrame([], schema)

    init_loadings = np.random.default_rng(seed).random((len(idf_table), k)) ** 8
    factors = Factors(
        idf_table["feature"].to_numpy(), idf_table["idf"].to_numpy(), init_loadings
    )
    for _ in range(iterations):
        factors = _run_als_iteration(factors, counts)
    model = TopicModel(factors, _top_topic_terms(factors, tfidf.doc_freqs()))
    return model, model.mixtures_of_counts(counts)
