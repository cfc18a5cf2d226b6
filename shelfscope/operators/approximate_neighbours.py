"""Approximate nearest-neighbour search over the unhashed TF-IDF vectors of books.

Candidates are generated by looking up each book's top-weighted terms in champion lists, which hold
the books with the highest weight for a term. The top candidates by partial score are reranked by
exact cosine similarity. Long books are similar to many others through many low-weight terms, so
champion lists miss them; every book is also compared with these hubs, whose number grows with the
square root of the corpus size.

The numbers of terms, champions and hubs depend on the target quality: the result is audited against
exact search on a random sample of books, and the search is widened until a lower confidence bound
meets the target. It falls back to exact search as soon as longer lists would offer little saving.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfscope.functions.arrays import bind_once
from shelfscope.functions.vectors import quantize_score, norm
from shelfscope.kernels.candidates import select_top_candidates
from shelfscope.kernels.cosines import nearest_in_tiles, score_pairs_in_tiles
from shelfscope.operators.editions import VECTORS_PER_STORED_BLOCK, Editions
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.ranking import top_overall, top_per_group
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics
from shelfscope.plans.tiles import ENTRIES_PER_BLOCK, Blocks, tiles

# Z-score of the audit's confidence bound: a search below the target passes about once in 700 runs.
STANDARD_ERRORS = 3.0

# Below this ratio of editions to champion list length, exact search is more cost-effective.
EDITIONS_PER_CHAMPION = 4096


def _shared_entries() -> Column:
    """Return a vector's ``struct<weights, features>`` entries for terms found in other editions."""
    entries = arrays_zip("weights", "features")
    return F.slice(entries, col("unshared") + 1, size("features"))


def _top_weighted_entries(share: float) -> Column:
    """Return the fewest shared entries that cover ``share`` of their total squared weight."""

    def take_prefix(entries: Column) -> Column:
        def make_state(remaining: Column, num_taken: Column) -> Column:
            return struct(remaining.alias("missing"), num_taken.alias("taken"))

        def accumulate(acc: Column, weight: Column) -> Column:
            is_needed = (acc["missing"] > 0).cast("int")
            return make_state(
                acc["missing"] - weight * weight, acc["taken"] + is_needed
            )

        initial = make_state(share * norm(entries["weights"]) ** 2, lit(0))
        return F.slice(
            entries, 1, aggregate(entries["weights"], initial, accumulate)["taken"]
        )

    shared = _shared_entries()
    return (
        bind_once(sort_array(shared, asc=False), take_prefix) if share < 1 else shared
    )


def _top_k_from_block_pairs(
    block_pairs: DataFrame, k: int, both_ways: bool = True
) -> DataFrame:
    kernel = partial(nearest_in_tiles, k=k, both_ways=both_ways)
    neighbours = block_pairs.mapInArrow(
        kernel, "id long, neighbour long, similarity double"
    )
    return neighbours.toDF("a", "b", "similarity")


def _best(scored: DataFrame, k: int) -> DataFrame:
    """Return each edition's top ``k`` positive ``(a, b, similarity)`` rows, without self-pairs."""
    matches = scored.filter((col("a") != col("b")) & (col("similarity") > 0))
    return top_per_group(
        matches, ["a"], [quantize_score("similarity").desc(), "b"], k
    ).drop("rank")


def _generate_candidates(editions: Editions, share: float, width: int) -> DataFrame:
    """Return ``(a, b)`` for each edition's top ``width`` candidates by partial score.

    A term's champion list is sent to a query block once, however many of its queries use the term.
    """
    postings = editions.vectors.select(
        "id", inline(_shared_entries()).alias("weight", "feature")
    )
    champions = (
        top_per_group(
            postings, ["feature"], [quantize_score("weight", 9).desc(), "id"], width
        )
        .groupBy("feature")
        .agg(collect_list(struct("id", "weight")).alias("list"))
        .select(
            "feature", col("list.id").alias("ids"), col("list.weight").alias("weights")
        )
    )
    queries = checkpoint(
        editions.vectors.select(
            "id", _top_weighted_entries(share).alias("entries")
        ).select(
            editions.block_of("id").alias("block"),
            "id",
            "entries.features",
            "entries.weights",
        )
    )
    queries = queries.repartitionById(editions.block_count, "block")
    query_features = queries.select(
        "block", explode("features").alias("feature")
    ).distinct()
    block_champions = (
        LookupTable(champions, "feature", load=editions.block_count)
        .join(query_features.toDF("seekers", "feature"))
        .repartitionById(editions.block_count, "seekers")
    )
    return (
        queries.groupBy("block")
        .cogroup(block_champions.groupBy("seekers"))
        .applyInArrow(
            lambda left, right: select_top_candidates(left, right, width),
            "a long, b long",
        )
    )


def _nearest_hubs(editions: Editions, blocks: Blocks, count: int, k: int) -> DataFrame:
    """Return ``(a, b, similarity)`` for each edition's ``k`` nearest hubs.

    The hubs are the ``count`` editions with the most terms.
    """
    sizes = editions.vectors.select("id", size("features").alias("entries"))
    longest, metrics = materialize_with_metrics(
        top_overall(sizes, [desc("entries"), "id"], count), entries=F.sum("entries")
    )
    num_hub_blocks = math.ceil(
        max(count / VECTORS_PER_STORED_BLOCK, metrics["entries"] / ENTRIES_PER_BLOCK)
    )
    # Hubs are copied into separate blocks, so fetch k + 1 neighbours to allow for self-matches.
    assignments = longest.select(
        "id", (blocks.count + col("rank") % num_hub_blocks).alias("block")
    )
    hubs = Blocks(
        editions.vectors.join(broadcast(assignments), "id"), num_hub_blocks, "id"
    )
    block_pairs = tiles(blocks.plain(), hubs.plain(), lit(True))
    return _best(_top_k_from_block_pairs(block_pairs, k + 1, both_ways=False), k)


def _search(
    editions: Editions, blocks: Blocks, share: float, width: int, k: int
) -> DataFrame:
    """Run one search pass and return ``(a, b, similarity)`` for up to ``k`` neighbours per edition.

    Query terms cover ``share`` of a book's squared weight. ``width`` sets the champion list length
    and the number of candidates scored exactly, and scales the number of hubs.
    """
    if width >= editions.vector_count:
        return _best(
            _top_k_from_block_pairs(tiles(blocks.plain(), blocks.plain()), k), k
        )
    endpoints = [
        struct(editions.block_of(c).alias("block"), col(c).alias("id")) for c in "ab"
    ]
    low = least(*endpoints)
    high = greatest(*endpoints)
    pairs = (
        _generate_candidates(editions, share, width)
        .select(low["block"], high["block"], low["id"], high["id"])
        .toDF("block", "partner", "a", "b")
        .distinct()
    )
    scored = tiles(blocks.with_notes(pairs, "partner", "a"), blocks.plain()).mapInArrow(
        score_pairs_in_tiles, "a long, b long, similarity double"
    )
    symmetric_pairs = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    champion_matches = _best(scored.select(inline(symmetric_pairs), "similarity"), k)
    num_hubs = min(width * math.isqrt(editions.vector_count), editions.vector_count)
    neighbours = champion_matches.union(_nearest_hubs(editions, blocks, num_hubs, k))
    return _best(
        neighbours.groupBy("a", "b").agg(F.max("similarity").alias("similarity")), k
    )


class _QualityAudit:
    """Validate a search against the exact top-k similarity sums of a random sample of books.

    Editions are weighted by their number of copies. To pass, the ratio of approximate to exact sums
    must reach the midpoint of ``quality`` and 1. The sample is sized so that this margin spans
    :data:`STANDARD_ERRORS` standard errors even if each book scores either its exact sum or zero.
    """

    def __init__(self, editions: Editions, blocks: Blocks, k: int, quality: float):
        self._editions = editions
        self._k = k
        self._quality = quality
        sample_size = math.ceil(
            4 * STANDARD_ERRORS**2 * max(quality, 0.5) / (1 - quality)
        )
        sample = (
            editions.books.orderBy(xxhash64("file_name"), "file_name")
            .select("id")
            .take(sample_size)
        )
        self._probes = [row.id for row in sample]
        self._listed = lit(np.unique(np.array(self._probes, np.int64)))
        queries = editions.vectors.filter(array_contains(self._listed, col("id")))
        # Queries are copied into a separate block, so fetch k + 1 to allow for self-matches.
        query_block = Blocks(queries.withColumn("block", lit(blocks.count)), 1, "id")
        exact = _top_k_from_block_pairs(
            tiles(query_block.plain(), blocks.plain(), lit(True)),
            k + 1,
            both_ways=False,
        )
        # Scores tie at six decimals, so even an exact search may fall short by 1e-6 per neighbour.
        self._best = (self._sums(_best(exact, k)) - k * 1e-6).clip(min=0)

    def _sums(self, neighbours: DataFrame) -> np.ndarray:
        """Sum the top ``k`` scores of each sampled book, counting every copy of its neighbours."""
        sampled = (
            neighbours.select("a", "b", "similarity")
            .union(self._editions.repeated())
            .filter(array_contains(self._listed, col("a")))
            .join(self._editions.catalogue.select(col("id").alias("b"), "copies"), "b")
        )
        scores = defaultdict(list)
        for row in sampled.collect():
            scores[row.a] += [row.similarity] * min(
                row.copies - (row.a == row.b), self._k
            )
        return np.array(
            [sum(sorted(scores[query_id])[-self._k :]) for query_id in self._probes]
        )

    def passes(self, neighbours: DataFrame) -> bool:
        """Return whether the lower bound on the approximate-to-exact ratio meets the target."""
        if not (exact_total := self._best.sum()):
            return True
        approx_sums = self._sums(neighbours)
        ratio = approx_sums.sum() / exact_total
        std_error = np.linalg.norm(approx_sums - ratio * self._best) / exact_total
        return (
            ratio - max(STANDARD_ERRORS * std_error, (1 - self._quality) / 2)
            >= self._quality
        )


def _first_effort(k: int, quality: float) -> tuple[float, int]:
    """Return the initial ``(share, width)``. The miss rate drops quickly as the width grows."""
    return quality, math.ceil(k * (1 - math.log(1 - quality)))


def _audited_search(editions: Editions, k: int, quality: float) -> DataFrame:
    blocks = editions.blocks()
    audit = _QualityAudit(editions, blocks, k, quality)
    share, width = _first_effort(k, quality)
    while width < editions.vector_count:
        neighbours = checkpoint(_search(editions, blocks, share, width, k))
        if audit.passes(neighbours):
            return neighbours
        share, width = 1 - (1 - share) / 4, 2 * width
        if width * EDITIONS_PER_CHAMPION > editions.vector_count:
            break
    return checkpoint(_search(editions, blocks, 1, editions.vector_count, k))


def approximate_nearest_books(
    editions: Editions, k: int = 5, quality: float = 0.9
) -> DataFrame:
    """Return ``(file_name, rank, neighbour, similarity)`` for up to ``k`` neighbours per book.

    Each similarity is the pair's exact cosine. With high confidence, the similarities sum to at
    least ``quality`` times the total from an exact search.
    """
    if not 0 < quality <= 0.999:
        raise ValueError(f"quality must be above 0 and at most 0.999, not {quality}")
    neighbours = _audited_search(editions, k, quality).unionByName(editions.repeated())
    # Break ties between copies by file name. Keep k + 1 names, as one may be the book's own.
    file_names = top_per_group(editions.books, ["id"], ["file_name"], k + 1).select(
        col("id").alias("b"), col("file_name").alias("neighbour")
    )
    order = [quantize_score("similarity").desc(), "neighbour"]
    edition_matches = top_per_group(
        LookupTable(file_names, "b").join(neighbours), ["a"], order, k + 1
    ).select(col("a").alias("id"), "neighbour", "similarity")
    book_matches = LookupTable(edition_matches, "id").join(editions.books)
    non_self_matches = book_matches.filter(col("file_name") != col("neighbour"))
    return top_per_group(non_self_matches.drop("id", "copies"), ["file_name"], order, k)
