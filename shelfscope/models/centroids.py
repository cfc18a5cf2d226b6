"""A nearest-centroid text classifier backed by DataFrames.

Both the number of classes (such as authors) and the vocabulary grow with the corpus. A dense
class-term matrix would not fit on one machine, so training uses joins and aggregations, and scoring
uses block matrix multiplication of books by classes. No weights are pruned, yet a term shared by
all books and classes produces only one row per block pair.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    xxhash64,
)

from shelfscope.functions import text
from shelfscope.kernels.cosines import best_labels
from shelfscope.operators.tfidf import inverse_document_frequency
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import get_task_count
from shelfscope.plans.ranking import first_per_group
from shelfscope.plans.scratch import materialize_with_metrics, spool
from shelfscope.sources.filesystem import join_path
from shelfscope.sources.sinks import write_parquet

BOOKS_PER_BLOCK = 4096
LABELS_PER_BLOCK = 1024

# Weights are fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_UNIT = 1e-7
_BEST_LABELS_SCHEMA = (
    "block long, label_block long, slot long, label_slot long, score double"
)


def distinct_terms(source: Column | str, stop_words: Iterable[str]) -> Column:
    """Build the classifier's ``terms`` input column: a text's distinct terms, without counts."""
    return array_distinct(text.terms(source, stop_words)).alias("terms")


def _to_fixed_point(value: Column) -> Column:
    return floor(value / _FIXED_POINT_UNIT + 0.5)


def _assign_blocks(
    rows: DataFrame, key: str, num_blocks: int, block: str, slot: str
) -> DataFrame:
    """Hash rows into blocks and assign zero-based slots within each block, ordered by ``key``."""
    hashed = rows.withColumn(block, pmod(xxhash64(key), lit(num_blocks)))
    return hashed.withColumn(
        slot, row_number().over(Window.partitionBy(block).orderBy(key)) - 1
    )


@dataclass(frozen=True)
class CentroidClassifier:
    """A nearest-centroid model stored as two tables.

    ``votes`` holds the centroid weights as ``(term, label_block, label_slots, weights)``, and
    ``labels`` holds ``(label, books, label_block, label_slot)``.
    """

    votes: DataFrame
    labels: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> CentroidClassifier:
        """Train on ``(label, terms)``, one row per book and label, and save the model to ``path``.

        Each centroid is the L2-normalized, IDF-weighted mean of the label's book vectors.
        """
        label_counts, metrics = materialize_with_metrics(
            examples.groupBy("label").agg(count("*").alias("books")),
            labels=count("*"),
            examples=F.sum("books"),
        )
        num_blocks = metrics["labels"] // LABELS_PER_BLOCK + 1
        indexed = _assign_blocks(
            label_counts, "label", num_blocks, "label_block", "label_slot"
        )
        labels = write_parquet(indexed, join_path(path, "labels"))
        normalized_tf = _to_fixed_point(1 / sqrt(greatest(size("terms"), lit(1))))
        term_label_stats = spool(
            examples.withColumn("share", normalized_tf)
            .select("label", "share", explode("terms").alias("term"))
            .groupBy("term", "label")
            .agg(F.sum("share").alias("share"), count("*").alias("books"))
        )
        doc_freqs = term_label_stats.groupBy("term").agg(
            F.sum("books").alias("doc_freq"), count("*").alias("users")
        )
        weight = col("share") * inverse_document_frequency(metrics["examples"] or 0)
        centroids = (
            LookupTable(doc_freqs, "term", load="users")
            .join(term_label_stats)
            .select("term", "label", weight.alias("weight"))
            .filter(col("weight") > 0)
        )
        norms = centroids.groupBy("label").agg(
            sqrt(F.sum(col("weight") * col("weight"))).alias("length"),
            count("*").alias("terms"),
        )
        normalized_weight = _to_fixed_point(col("weight") / col("length")).alias(
            "weight"
        )
        entries = collect_list(struct("label_slot", normalized_weight))
        centroid_weights = (
            LookupTable(norms.join(labels, "label"), "label", load="terms")
            .join(centroids)
            .groupBy("term", "label_block")
            .agg(
                entries["label_slot"].alias("label_slots"),
                entries["weight"].alias("weights"),
            )
        )
        return cls(write_parquet(centroid_weights, join_path(path, "votes")), labels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CentroidClassifier:
        """Load the model that :meth:`train` saved to ``path``."""
        return cls(
            *(spark.read.parquet(join_path(path, name)) for name in ("votes", "labels"))
        )

    def _nearest_labels(self, books: DataFrame) -> DataFrame:
        """Return ``(file_name, label)`` for books that share a term with at least one centroid."""
        num_tasks = get_task_count(books.sparkSession)
        num_blocks = max(books.count() // BOOKS_PER_BLOCK + 1, num_tasks)
        indexed, metrics = materialize_with_metrics(
            _assign_blocks(
                books.select("file_name", "terms"),
                "file_name",
                num_blocks,
                "block",
                "slot",
            ),
            spool,
            last_slot=F.max("slot"),
        )
        postings = (
            indexed.select("block", "slot", explode("terms").alias("term"))
            .repartition(num_tasks, "block")
            .groupBy("block", "term")
            .agg(collect_list("slot").alias("slots"))
        )
        max_book_slot = metrics["last_slot"] or 0
        max_label_slot = self.labels.agg(F.max("label_slot")).first()[0] or 0
        score_tiles = partial(
            best_labels, books=max_book_slot + 1, labels=max_label_slot + 1
        )
        tile_keys = ["block", "label_block"]
        scores = (
            LookupTable(self.votes, "term", load=num_blocks)
            .join(postings)
            .drop("term")
            .repartition(num_tasks, *tile_keys)
            .sortWithinPartitions(tile_keys)
            .mapInArrow(score_tiles, _BEST_LABELS_SCHEMA)
        )
        labelled = LookupTable(
            self.labels, ["label_block", "label_slot"], load="books"
        ).join(scores)
        nearest = first_per_group(labelled, ["block", "slot"], [desc("score"), "label"])
        return nearest.join(indexed, ["block", "slot"]).select("file_name", "label")

    def predict(self, books: DataFrame) -> DataFrame:
        """Replace ``terms`` with the nearest centroid's ``label`` for each ``file_name``.

        Books with no known terms fall back to the most frequent label. ``books`` is scanned
        multiple times.
        """
        nearest = self._nearest_labels(books)
        default_label = (
            self.labels.orderBy(desc("books"), "label").select("label").limit(1)
        )
        return (
            books.drop("terms")
            .join(nearest, "file_name", "left")
            .withColumn("label", coalesce("label", default_label.scalar()))
        )
