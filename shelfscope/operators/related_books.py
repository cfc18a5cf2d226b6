"""Exact all-pairs cosine similarity between books, and the connected groups those pairs form.

Candidates are generated by prefix filtering with L2 bounds (Bayardo, Ma and Srikant, 2007;
Anastasiu and Karypis, 2014). A vector's prefix holds its rarest terms, up to the point where the
remaining norm is too small to reach the threshold. Similar vectors must have overlapping prefixes,
so common terms rarely generate candidates. Candidates are generated and scored within a tile (a
pair of blocks), so each task emits only the similar pairs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfscope.functions.vectors import quantize_score
from shelfscope.kernels.candidates import similar_in_tiles
from shelfscope.operators.editions import Editions
from shelfscope.plans.components import connected_components
from shelfscope.plans.joins import LookupTable, grid_join
from shelfscope.plans.scratch import checkpoint, spool
from shelfscope.plans.tiles import tiles

DEFAULT_SIMILARITY_THRESHOLD = 0.8
NAMES_PER_GRID_CELL = 512
CROWDED_TERM = 1000
NUM_MINHASH_SIGNATURES = 3
TERMS_PER_SIGNATURE = 4

# Similarities are compared at six decimal places, so the bounds allow for rounding error.
_TOLERANCE = 1e-6


def _prefix_size(threshold: float) -> Column:
    """Return the number of entries in a vector's prefix."""
    if not _TOLERANCE < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    squared_norm_bound = 1 - (threshold - _TOLERANCE) ** 2
    return aggregate(
        "weights",
        struct(lit(0).alias("size"), lit(0.0).alias("squares")),
        lambda acc, weight: when(acc["squares"] > squared_norm_bound, acc).otherwise(
            struct(
                (acc["size"] + 1).alias("size"),
                (acc["squares"] + weight * weight).alias("squares"),
            )
        ),
    )["size"]


def _filter_by_similarity(scored_pairs: DataFrame, threshold: float) -> DataFrame:
    return scored_pairs.filter(quantize_score("similarity") >= round(threshold * 1e6))


def _find_similar_editions(
    editions: Editions, threshold: float, clusters: DataFrame | None = None
) -> DataFrame:
    """Return similar pairs ``(a, b, similarity)``, skipping pairs in the same cluster.

    ``clusters`` is an optional ``(id, family)`` table of cluster assignments.
    """
    blocks = editions.blocks("unshared", _prefix_size(threshold).alias("prefix"))
    tile_input = blocks.plain()
    if clusters is not None:
        tile_input = blocks.with_notes(
            clusters.withColumn("block", editions.block_of("id")), "id"
        )
    scored_pairs = tiles(tile_input, tile_input).mapInArrow(
        partial(similar_in_tiles, least=threshold - _TOLERANCE),
        "a long, b long, similarity double",
    )
    return _filter_by_similarity(scored_pairs, threshold)


def similar_book_pairs(
    editions: Editions, threshold: float = DEFAULT_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``(file_a, file_b, similarity)`` for every pair of books at or above the threshold.

    The result includes all pairs of duplicates, so it can be very large. These are expanded last,
    evenly across tasks. See :func:`related_book_groups` for a compact form with one row per book.
    """
    similar_editions = _find_similar_editions(editions, threshold)
    pairs = similar_editions.unionByName(editions.repeated())
    for side in "ab":
        file_names = editions.books.select("id", "file_name").toDF(side, f"{side}_name")
        if editions.most_copies > NAMES_PER_GRID_CELL:
            pairs = grid_join(
                checkpoint(pairs), file_names, [side], NAMES_PER_GRID_CELL
            )
        else:
            pairs = pairs.join(file_names, side)
    return pairs.filter(
        (col("a") != col("b")) | (col("a_name") < col("b_name"))
    ).select(
        least("a_name", "b_name").alias("file_a"),
        greatest("a_name", "b_name").alias("file_b"),
        "similarity",
    )


def _find_near_duplicate_links(editions: Editions, threshold: float) -> DataFrame:
    """Link each edition to one pivot per MinHash signature if their similarity meets the threshold.

    The number of edges is linear in the number of editions.
    """

    def build_signature(seed: int) -> Column:
        hashes = transform("features", lambda feature: xxhash64(lit(seed), feature))
        return xxhash64(F.slice(sort_array(hashes), 1, TERMS_PER_SIGNATURE))

    signatures = array(
        *(build_signature(seed) for seed in range(NUM_MINHASH_SIGNATURES))
    )
    edition_signatures = spool(
        editions.vectors.select("id", explode(signatures)).toDF("b", "key")
    )
    pivots = edition_signatures.groupBy("key").agg(
        F.min("b").alias("a"), count("*").alias("members")
    )
    candidates = LookupTable(
        pivots.filter(col("members") > 1), "key", load="members"
    ).join(edition_signatures)
    pairs = candidates.filter(col("a") != col("b")).select("a", "b").distinct()
    return _filter_by_similarity(editions.cosines(pairs), threshold).select("a", "b")


def _find_spanning_links(editions: Editions, threshold: float) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph.

    A high-frequency prefix term indicates a large cluster of near-duplicates, which would produce
    a quadratic number of pairs. Such clusters are first connected through pivots, and the exact
    search then compares only editions in different clusters.
    """
    shared_prefix_size = greatest(_prefix_size(threshold) - col("unshared"), lit(0))
    prefix_terms = explode(
        F.slice("features", col("unshared") + 1, shared_prefix_size)
    ).alias("feature")
    term_counts = editions.vectors.select(prefix_terms).groupBy("feature").count()
    if term_counts.filter(col("count") > CROWDED_TERM).isEmpty():
        return _find_similar_editions(editions, threshold).select("a", "b")
    clusters = spool(
        connected_components(_find_near_duplicate_links(editions, threshold))
    )
    cross_cluster_pairs = _find_similar_editions(
        editions, threshold, clusters.toDF("id", "family")
    )
    return cross_cluster_pairs.select("a", "b").union(clusters)


def related_book_groups(
    editions: Editions, threshold: float = DEFAULT_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``(file_name, group_name, group_size)`` for connected components of similar books.

    Each group is named after its smallest file name. An unmatched book forms a group of one.
    """
    edges = _find_spanning_links(editions, threshold).union(
        editions.repeated().select("a", "b")
    )
    linked_editions = editions.catalogue.join(
        connected_components(edges).toDF("id", "group"), "id"
    )
    groups = linked_editions.groupBy("group").agg(
        F.min("first_name").alias("group_name"), F.sum("copies").alias("group_size")
    )
    edition_groups = LookupTable(groups, "group", load="group_size").join(
        linked_editions
    )
    return (
        LookupTable(
            edition_groups.select("id", "copies", "group_name", "group_size"),
            "id",
            load="copies",
        )
        .join(editions.books.select("file_name", "id"), "left")
        .select(
            "file_name",
            coalesce("group_name", "file_name").alias("group_name"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
