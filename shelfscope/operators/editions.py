"""Deduplicate a corpus into editions: books with identical term counts share one term vector.

Comparing editions instead of books means that a text with a million copies is compared once.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unhex,
    xxhash64,
)

from shelfscope.kernels.cosines import score_pairs
from shelfscope.operators.tfidf import inverse_document_frequency, build_term_bags
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import block_count, get_task_count
from shelfscope.plans.scratch import materialize_with_metrics, spool
from shelfscope.plans.tiles import ENTRIES_PER_BLOCK, Blocks

VECTORS_PER_BLOCK = 1024
VECTORS_PER_STORED_BLOCK = 4096

# A feature ID holds the term's frequency bucket in the high bits and a serial number in the low
# bits. The serial number supports up to a million partitions.
_SERIAL_BITS = 53


class Editions:
    """L2-normalized TF-IDF vectors for the editions of a corpus.

    ``catalogue``
        ``(id, first_name, copies)``, one row per edition.
    ``books``
        ``(file_name, id, copies)``, one row per book.
    ``vectors``
        ``(id, copies, features, weights, unshared)`` for editions with a positive weight.
        Features are sorted term IDs, with lower IDs for rarer terms; the first ``unshared``
        features of a vector are unique to that edition.
    """

    def __init__(self, books: DataFrame, stop_words: Iterable[str]):
        term_counts = build_term_bags(books.select("file_name", "text"), stop_words)
        serialized_bag = concat_ws(" ", "bag.term", col("bag.tf").cast("array<string>"))
        bags, corpus_metrics = materialize_with_metrics(
            term_counts.withColumn("digest", unhex(sha2(serialized_bag, 256))),
            spool,
            books=count("*"),
        )
        distinct_bags = bags.groupBy("digest").agg(
            F.min("file_name").alias("first_name"), count("*").alias("copies")
        )
        catalogue = LookupTable(
            distinct_bags.withColumn("id", monotonically_increasing_id()),
            "digest",
            load="copies",
        )
        bags_with_ids = catalogue.join(bags)
        edition_bags = bags_with_ids.filter(col("file_name") == col("first_name"))

        self.catalogue = catalogue.table.select("id", "first_name", "copies")
        self.most_copies: int = catalogue.heaviest_load
        self.books = bags_with_ids.select("file_name", "id", "copies")
        self.vectors, vector_metrics = materialize_with_metrics(
            _unit_vectors(edition_bags, corpus_metrics["books"]),
            spool,
            vectors=count("*"),
            entries=F.sum(size("features")),
        )
        self.vector_count: int = vector_metrics["vectors"]
        self.block_count: int = max(
            block_count(
                books.sparkSession, self.vector_count, VECTORS_PER_STORED_BLOCK
            ),
            math.ceil((vector_metrics["entries"] or 0) / ENTRIES_PER_BLOCK),
        )

    def block_of(self, id_col: str) -> Column:
        """Hash the edition ID in ``id_col`` to its block index in :meth:`blocks`."""
        return pmod(xxhash64(id_col), lit(self.block_count)).cast("int")

    def blocks(self, *extra_cols: Column | str) -> Blocks:
        """Materialize the vectors' ``id, features, weights`` and ``extra_cols`` in blocks."""
        vectors = self.vectors.select("id", "features", "weights", *extra_cols)
        return Blocks(
            vectors.withColumn("block", self.block_of("id")), self.block_count, "id"
        )

    def repeated(self) -> DataFrame:
        """Return ``(a, b, similarity)`` self-pairs for non-zero vectors with multiple copies."""
        return self.vectors.filter(col("copies") > 1).select(
            col("id").alias("a"), col("id").alias("b"), lit(1.0).alias("similarity")
        )

    def cosines(self, pairs: DataFrame) -> DataFrame:
        """Return ``(a, b, similarity)`` with the exact cosine similarity of each edition pair.

        Pairs are batched by the blocks of their two editions, and each vector is sent at most once
        per batch. This avoids hot keys for popular editions, and avoids shuffling two vectors per
        pair for dense clusters of editions. Vectors that appear in no pair are not shuffled.
        """
        pairs, metrics = materialize_with_metrics(
            pairs.select("a", "b"), spool, pairs=count("*")
        )
        num_blocks = block_count(
            pairs.sparkSession, self.vector_count, VECTORS_PER_BLOCK
        )
        num_tasks = min(get_task_count(pairs.sparkSession), num_blocks**2)
        max_shuffled_vectors = min(2 * metrics["pairs"], num_blocks * self.vector_count)
        num_batches = max(
            math.ceil(max_shuffled_vectors / (2 * VECTORS_PER_BLOCK)), 4 * num_tasks
        )

        block_ids = [pmod(xxhash64(c), lit(num_blocks)) for c in "ab"]
        batch = pmod(
            xxhash64(least(*block_ids), greatest(*block_ids)), lit(num_batches)
        )
        batches_by_id = (
            pairs.select(batch.alias("batch"), explode(array("a", "b")).alias("id"))
            .groupBy("id")
            .agg(collect_set("batch").alias("batches"))
        )
        batch_vectors = (
            LookupTable(batches_by_id, "id", load=1)
            .join_few(self.vectors.select("id", "features", "weights"))
            .select(explode("batches").alias("batch"), "id", "features", "weights")
        )
        grouped = [
            df.repartition(num_tasks, "batch").groupBy("batch")
            for df in (pairs.withColumn("batch", batch), batch_vectors)
        ]
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(score_pairs, "a long, b long, similarity double")
        )


def _unit_vectors(edition_bags: DataFrame, total_books: int) -> DataFrame:
    postings = edition_bags.select("id", "copies", inline("bag"))
    term_stats = (
        postings.groupBy("term")
        .agg(F.sum("copies").alias("doc_freq"), count("*").alias("editions"))
        .filter(col("doc_freq") < total_books)
    )
    frequency_bucket = floor(log2("editions") * 16)
    vocabulary = term_stats.withColumn(
        "feature",
        shiftleft(frequency_bucket, _SERIAL_BITS) + monotonically_increasing_id(),
    )
    weight = col("weight")
    return (
        LookupTable(vocabulary, "term", load="editions")
        .join(postings)
        .withColumn("weight", col("tf") * inverse_document_frequency(total_books))
        .groupBy("id", "copies")
        .agg(
            sort_array(collect_list(struct("feature", "weight"))).alias("entries"),
            sqrt(F.sum(weight * weight)).alias("length"),
            count_if(col("editions") == 1).cast("int").alias("unshared"),
        )
        .select(
            "id",
            "copies",
            col("entries.feature").alias("features"),
            transform("entries.weight", lambda x: x / col("length")).alias("weights"),
            "unshared",
        )
    )
