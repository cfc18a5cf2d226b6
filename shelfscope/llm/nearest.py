"""Approximate nearest neighbours by inner product: inverted lists with an adaptive dimension scan.

Every vector is filed in the list of its nearest centroid. A query probes the lists nearest to it:
a few at first, whose k-th best score then lets the scans of the others abandon most candidates
early. How many lists it takes to reach the wanted recall is measured against brute force.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from shelfscope.llm import dimension_scan
from shelfscope.llm.batches import make_batched_udf, lengths_to_offsets
from shelfscope.llm.dimension_scan import (
    Rotation,
    Vectors,
    top_k_indices_per_group,
    to_padded_matrix,
)
from shelfscope.llm.rows import drawn
from shelfscope.plans.layout import get_task_count
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import materialize_with_metrics, spool

SAMPLE_SIZE = 20_000
AUDIT_QUERIES = 500
RECALL = 0.95
SIGNIFICANCE = 0.01
CLUSTERING_PASSES = 10
VECTORS_PER_CELL = 1 << 14
QUERIES_PER_CELL = 1 << 11
ROWS_PER_PRODUCT = 1 << 11


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` with one row for each id.

    Rows without an id take no part, nor do vectors that are null, empty, zero, or hold a null or
    non-finite component. If an id has several vectors, the smallest in array order stands for it.
    """
    finite = forall("embedding", lambda part: F.abs(part) < float("inf"))
    moves = exists("embedding", lambda part: part != 0)
    return (
        vectors.filter(col("vec_id").isNotNull() & finite & moves)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _fit_centroids(directions: np.ndarray, lists: int) -> np.ndarray:
    """Spherical k-means on the sample, from its first distinct directions."""
    firsts = np.sort(np.unique(directions, axis=0, return_index=True)[1])
    centroids = directions[firsts[:lists]]
    parts = np.array_split(directions, -(-len(directions) // ROWS_PER_PRODUCT))
    for _ in range(CLUSTERING_PASSES):
        sums = np.zeros_like(centroids)
        for part in parts:
            np.add.at(sums, (part @ centroids.T).argmax(axis=1), part)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


@dataclass(frozen=True)
class Quantizer:
    """The rotation and the centroids, which every task receives."""

    rotation: Rotation
    centroids: np.ndarray

    def closeness(self, embeddings: pa.Array) -> np.ndarray:
        """The cosine of each vector with each list's centroid."""
        vectors = to_padded_matrix(embeddings, self.centroids.shape[1])
        return self.rotation.directions(vectors) @ self.centroids.T

    @property
    def batch_size(self) -> int:
        """How many components to give :meth:`closeness` at once."""
        return ROWS_PER_PRODUCT * self.centroids.shape[1]


@dataclass(frozen=True)
class VectorIndex:
    """``entries`` has ``(vec_id, embedding, list)`` for every usable vector, in shared storage."""

    quantizer: Quantizer
    entries: DataFrame


def build_index(
    vectors: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> VectorIndex:
    """Index all :func:`usable` rows of ``(vec_id, embedding)``.

    Only the centroids are fitted on a sample, of at most ``sample_size`` vectors. There are about
    half the square root of the rows many lists, but at most one for every 16 vectors of the sample.
    """
    stored, figures = materialize_with_metrics(
        filter_valid_vectors(vectors),
        spool,
        rows=count("*"),
        dimensions=F.max(size("embedding")),
    )
    dimensions = figures["dimensions"] or 1
    rotation = Rotation.random(dimensions, SIGNIFICANCE, np.random.default_rng(seed))
    sample = to_padded_matrix(
        drawn(stored, "vec_id", sample_size).toArrow()["embedding"], dimensions
    )
    lists = max(1, min(math.isqrt(figures["rows"]) // 2, len(sample) // 16))
    directions = rotation.directions(
        sample if len(sample) else np.ones((1, dimensions))
    )
    quantizer = Quantizer(rotation, _fit_centroids(directions, lists))

    def nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantizer.closeness(embeddings).argmax(axis=1))

    home = make_batched_udf(
        vectors.sparkSession, nearest_list, "int", quantizer.batch_size
    )
    return VectorIndex(quantizer, spool(stored.withColumn("list", home("embedding"))))


class RecallAudit:
    """The true neighbours of at most :data:`AUDIT_QUERIES` queries, found by brute force."""

    def __init__(self, index: VectorIndex, queries: DataFrame, k: int):
        sample = drawn(queries, "vec_id", AUDIT_QUERIES).toArrow()
        dimensions = index.quantizer.centroids.shape[1]
        ids = sample["vec_id"].to_numpy()
        vectors = to_padded_matrix(sample["embedding"], dimensions)

        def best_in_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pa.Table.from_batches([batch]).to_batches(ROWS_PER_PRODUCT):
                    others = part["vec_id"].to_numpy()
                    scores = vectors @ to_padded_matrix(part["embedding"], dimensions).T
                    floors = np.sort(scores)[:, -min(k + 1, len(others)), None]
                    asking, offered = np.nonzero(
                        (scores >= floors) & (ids[:, None] != others)
                    )
                    best = top_k_indices_per_group(
                        asking, scores[asking, offered], others[offered], k
                    )
                    asking, offered = asking[best], offered[best]
                    found = [
                        asking,
                        scores[asking, offered],
                        part["list"].take(offered),
                    ]
                    yield pa.record_batch(found, ["query", "score", "list"])

        scored = index.entries.mapInArrow(
            best_in_batches, "query long, score double, list int"
        )
        truth = top_per_group(scored, ["query"], [desc("score"), "list"], k).toArrow()
        self._ids = ids
        self._query = truth["query"].to_numpy()
        self._scores = truth["score"].to_numpy()
        nearest_first = np.argsort(
            -index.quantizer.closeness(sample["embedding"]), kind="stable"
        )
        self._probes = (
            np.argsort(nearest_first)[self._query, truth["list"].to_numpy()] + 1
        )

    def probes_for(self, recall: float) -> int:
        """The fewest lists that hold that share of the true neighbours, with a margin of two
        standard errors and of the neighbours that the scan's tests may abandon."""
        wanted = np.bincount(self._query)
        for probes in np.unique(self._probes):
            shares = np.bincount(self._query, self._probes <= probes)[wanted > 0]
            shares /= wanted[wanted > 0]
            if (
                shares.mean() - 2 * shares.std() / math.sqrt(len(shares))
                >= recall + SIGNIFICANCE
            ):
                return int(probes)
        return int(self._probes.max(initial=1))

    def recall_of(self, neighbours: DataFrame) -> float:
        """The share of the true neighbours in a result. Any vector that ties with one counts."""
        floors = np.full(len(self._ids), np.inf)
        np.minimum.at(floors, self._query, self._scores - 1e-9 * np.abs(self._scores))
        floor_of = dict(zip(self._ids.tolist(), floors))
        found = neighbours.filter(col("query_id").isin(*floor_of)).select(
            "query_id", "score"
        )
        hits = sum(score >= floor_of[query_id] for query_id, score in found.collect())
        return hits / len(self._query) if len(self._query) else 1.0


def _list_sizes(rows: DataFrame, lists: int) -> np.ndarray:
    counts = dict(rows.groupBy("list").count().collect())
    return np.array([counts.get(number, 0) for number in range(lists)])


def _scan_lists(
    probes: DataFrame, entries: DataFrame, sizes: np.ndarray, k: int, rotation: Rotation
) -> DataFrame:
    """Scan each list for the queries that probe it. Long or popular lists are cut into a grid."""

    def ways(loads: np.ndarray, per_cell: int) -> Column:
        return get(lit(np.maximum(-(-loads // per_cell), 1)), col("list"))

    extent = {
        "row": ways(_list_sizes(probes, len(sizes)), QUERIES_PER_CELL),
        "column": ways(sizes, VECTORS_PER_CELL),
    }
    cell = ["list", "row", "column"]

    def placed(side: DataFrame, own: str, other: str):
        return (
            side.withColumn(own, pmod(xxhash64("vec_id"), extent[own]))
            .withColumn(
                other, explode(sequence(lit(0).cast("long"), extent[other] - 1))
            )
            .repartition(get_task_count(side.sparkSession), *cell)
            .groupBy(cell)
        )

    def scan_cell(asking: pa.Table, offered: pa.Table) -> pa.Table:
        queries = Vectors(asking, rotation)
        floors = asking["floor"].to_numpy()
        candidates = Vectors(
            offered.sort_by("vec_id") if len(asking) else offered[:0], rotation
        )
        return dimension_scan.scan_top_k(queries, floors, candidates, k, rotation)

    met = placed(probes, "row", "column").cogroup(placed(entries, "column", "row"))
    return met.applyInArrow(scan_cell, "query_id long, vec_id long, score double")


def search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """The ``k`` best found in the ``probes`` nearest lists of each of the :func:`usable` queries.

    A query probes further lists until they hold ``k`` other vectors.
    """
    quantizer = index.quantizer
    # Ties go to the smaller id, so of equal vectors only the first k + 1 can be anyone's answer.
    entries = spool(
        top_per_group(index.entries, ["embedding"], ["vec_id"], k + 1).drop("rank")
    )
    sizes = _list_sizes(entries, len(quantizer.centroids))

    def nearest_lists(embeddings: pa.Array) -> pa.ListArray:
        order = np.argsort(-quantizer.closeness(embeddings), kind="stable")
        held_before = sizes[order].cumsum(axis=1) - sizes[order]
        probed = (np.arange(len(sizes)) < probes) | (held_before <= k)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probed.sum(axis=1)), order[probed]
        )

    def scanned(asking: DataFrame, lists: Column) -> DataFrame:
        floor = coalesce("floor", lit(-math.inf)).alias("floor")
        rows = asking.select("vec_id", "embedding", floor, explode(lists).alias("list"))
        return _scan_lists(rows, entries, sizes, k, quantizer.rotation)

    def best(found: DataFrame) -> DataFrame:
        return top_per_group(found, ["query_id"], [desc("score"), "vec_id"], k)

    route = make_batched_udf(
        queries.sparkSession, nearest_lists, "array<int>", quantizer.batch_size
    )
    routed = spool(queries.withColumn("lists", route("embedding")))
    first = max(1, probes // 10)
    unbounded = routed.withColumn("floor", lit(None))
    early = spool(best(scanned(unbounded, F.slice("lists", 1, first))))
    floors = (
        early.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    late = scanned(
        routed.join(floors, "vec_id", "left"), F.slice("lists", first + 1, len(sizes))
    )
    return best(early.drop("rank").union(late))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = RECALL
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest found among ``vectors``.

    Both tables have ``(vec_id, embedding)``, and only their :func:`usable` rows take part. A query
    never finds its own id, and gets all other vectors if there are fewer than ``k``. ``score`` is
    the exact inner product in double precision, to which components that one vector lacks add
    nothing. Ties go to the smaller id. Other columns are ignored, and if either table is empty, so
    is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = build_index(vectors)
    fitting = F.slice("embedding", 1, index.quantizer.centroids.shape[1])
    asking = spool(filter_valid_vectors(queries).withColumn("embedding", fitting))
    asking = asking.filter(exists("embedding", lambda part: part != 0))
    return search(index, asking, k, RecallAudit(index, asking, k).probes_for(recall))
