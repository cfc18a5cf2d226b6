"""TF-IDF without feature hashing, and scoring of all books against a small set of queries."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    product,
    sqrt,
)

from shelfscope.functions import text
from shelfscope.functions.arrays import element_counts
from shelfscope.functions.vectors import quantize_score
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics, spool


def inverse_document_frequency(
    total_books: int, doc_freq_col: str = "doc_freq"
) -> Column:
    """Compute ``ln((N + 1) / (df + 1))``, as in MLlib. A term in every book has an IDF of 0."""
    return log((total_books + 1.0) / (col(doc_freq_col) + 1.0))


def build_term_bags(
    texts: DataFrame, stop_words: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Replace a text column with ``bag``, a sorted array of its ``(term, tf)`` pairs."""
    return texts.withColumn(
        "bag", element_counts(text.terms(text_col, stop_words), "term")
    ).drop(text_col)


def normalize_weights(weights: DataFrame, *keys: str) -> DataFrame:
    """Keep positive weights and L2-normalize them per group of ``keys``, such as per book."""
    norm = sqrt(F.sum(col("weight") * col("weight")).over(Window.partitionBy(*keys)))
    return weights.filter(col("weight") > 0).withColumn("weight", col("weight") / norm)


class TermTfIdf:
    """TF-IDF model of a corpus, which is tokenized once at construction.

    ``bags`` has one row per book, including books with no terms, and all columns except ``text``.
    """

    def __init__(self, books: DataFrame, stop_words: Iterable[str]):
        self.stop_words = list(stop_words)
        self.bags, metrics = materialize_with_metrics(
            build_term_bags(books, self.stop_words), spool, books=count("*")
        )
        self.total_books: int = metrics["books"]

    def doc_freqs(self) -> DataFrame:
        """Return ``(term, doc_freq)`` with the number of books that contain each term."""
        terms = self.bags.select(explode("bag.term").alias("term"))
        return terms.groupBy("term").agg(count("*").alias("doc_freq"))

    @cached_property
    def vocabulary(self) -> LookupTable:
        """Lookup from term to ``doc_freq``, ``idf`` and an arbitrary but unique ``term_id``."""
        idf = inverse_document_frequency(self.total_books)
        term_id = monotonically_increasing_id()
        term_stats = self.doc_freqs().withColumns({"idf": idf, "term_id": term_id})
        return LookupTable(term_stats, "term", load="doc_freq")

    def weights(self, bags: DataFrame | None = None) -> DataFrame:
        """Explode ``bag`` into rows of ``term, term_id, tf, doc_freq, weight``.

        ``bags`` defaults to the whole corpus. Out-of-vocabulary terms are dropped.
        """
        bags = self.bags if bags is None else bags
        other_columns = [name for name in bags.columns if name != "bag"]
        weight = (col("tf") * col("idf")).alias("weight")
        return self.vocabulary.join(bags.select(*other_columns, inline("bag"))).select(
            *other_columns, "term", "term_id", "tf", "doc_freq", weight
        )

    def bags_of(self, selected_books: DataFrame) -> DataFrame:
        """Join ``bag`` onto a small DataFrame by ``file_name``, dropping unmatched rows."""
        return LookupTable(selected_books, "file_name", load=1).join(
            self.bags.select("file_name", "bag")
        )

    def cosines(self, queries: DataFrame, query_key: str) -> DataFrame:
        """Return ``(query_key, file_name, similarity)`` for each query and book that share a term.

        ``queries`` has the columns ``(query_key, bag)``. Cost scales with corpus size times query
        count, so this suits a reading list or the saved searches, not all-pairs comparison.
        A book's terms are co-located, so they are aggregated before the shuffle.
        """
        weight_per_occurrence = col("weight") * inverse_document_frequency(
            self.total_books
        )
        query_terms = normalize_weights(self.weights(queries), query_key).select(
            query_key, "term", weight_per_occurrence.alias("per_use")
        )
        norm = sqrt(F.sum(col("weight") * col("weight")))
        book_norms = self.weights().groupBy("file_name").agg(norm.alias("length"))
        return (
            LookupTable(query_terms, "term")
            .join(self.bags.select("file_name", inline("bag")))
            .groupBy(query_key, "file_name")
            .agg(F.sum(col("tf") * col("per_use")).alias("product"))
            .join(book_norms, "file_name")
            .select(
                query_key,
                "file_name",
                (col("product") / col("length")).alias("similarity"),
            )
        )


def book_keywords(model: TermTfIdf, k: int = 10) -> DataFrame:
    """Return ``(file_name, rank, term, weight)`` for each book's top ``k`` terms by TF-IDF."""
    positive_weights = (
        model.weights().filter(col("weight") > 0).select("file_name", "term", "weight")
    )
    return top_per_group(
        positive_weights, ["file_name"], [quantize_score("weight").desc(), "term"], k
    )


def similar_books_for_targets(
    model: TermTfIdf, targets: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``(target, rank, file_name, similarity)`` for each target's ``k`` nearest books.

    Targets are identified by ``file_name``. Books that share no term with a target score 0 and
    rank by name. At most the first ``k + 1`` file names in the corpus are needed to pad the
    ranking, so only those are added to the scores.
    """
    target_bags = model.bags_of(targets.select("file_name").distinct())
    queries = checkpoint(target_bags.withColumnRenamed("file_name", "target"))
    fallback_names = (
        model.bags.orderBy("file_name").limit(k + 1).agg(collect_list("file_name"))
    )
    fallback_scores = queries.select(
        "target", fallback_names.scalar().alias("names")
    ).select(
        "target", explode("names").alias("file_name"), lit(0.0).alias("similarity")
    )
    scores = (
        model.cosines(queries, "target")
        .unionByName(fallback_scores)
        .filter(col("target") != col("file_name"))
        .groupBy("target", "file_name")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_per_group(
        scores, ["target"], [quantize_score("similarity").desc(), "file_name"], k
    )


def similarity_explained(
    model: TermTfIdf, targets: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` terms contributing most to each target's similarity to its nearest book."""
    nearest_neighbours = similar_books_for_targets(model, targets, 1).select(
        "target", col("file_name").alias("neighbour")
    )
    pair_members = nearest_neighbours.withColumn(
        "file_name", explode(array("target", "neighbour"))
    )
    shared_terms = (
        normalize_weights(
            model.weights(model.bags_of(pair_members)), "target", "file_name"
        )
        .groupBy("target", "neighbour", "term")
        .agg(product("weight").alias("contribution"), count("*").alias("books"))
        .filter(col("books") == 2)
        .drop("books")
    )
    return top_per_group(
        shared_terms, ["target"], [quantize_score("contribution", 9).desc(), "term"], k
    )
