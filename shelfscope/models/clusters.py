"""Cluster books by vocabulary using k-means on L2-normalized hashed TF-IDF vectors."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count_if,
    exists,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from shelfscope.functions import vectors
from shelfscope.models.axes import Axes
from shelfscope.operators import hashed
from shelfscope.plans.scratch import materialize_with_metrics, spool

# Convergence tolerance: training stops when no centroid moves farther than this.
_TOLERANCE = 2e-3

# Minimum fraction of books that must be assigned to their nearest centroid.
CONVERGED_FRACTION = 0.95

# Squared distances below this are rounding error: the book coincides with its centroid.
_EPSILON = 1e-13


def _has_weight() -> Column:
    return exists(vectors.values("features"), lambda weight: weight > 0)


def _distance(centres: Axes, cluster: Column) -> Column:
    """Return the Euclidean distance from the unit vector ``features`` to a cluster's centroid."""
    squared_norm = vectors.dense_literal((centres.matrix**2).sum(axis=1))[cluster]
    squared_distance = 1 - 2 * centres.dot(cluster) + squared_norm
    return sqrt(greatest(squared_distance - _EPSILON, lit(0.0))).alias("distance")


def _nearest_centroid(centres: Axes) -> Column:
    """Return ``struct<distance, cluster>`` for the centroid nearest to ``features``."""
    candidates = transform(
        sequence(lit(0), lit(len(centres.matrix) - 1)),
        lambda cluster: struct(_distance(centres, cluster), cluster.alias("cluster")),
    )
    return array_min(candidates)


def _recompute_centroids(
    assigned: DataFrame, idf: Sequence[float]
) -> tuple[Axes, DataFrame, float]:
    """Recompute centroids as the means of the clusters in ``prediction``.

    Returns the centroids, each book's cluster and distance, and the fraction of books that are
    assigned to their nearest centroid.
    """
    means = dict(
        assigned.groupBy("prediction").agg(Summarizer.mean(col("features"))).collect()
    )
    ids = sorted(means)
    centres = Axes(idf, np.array([means[cluster_id].toArray() for cluster_id in ids]))
    cluster = (array_position(lit(ids), col("prediction")).cast("int") - 1).alias(
        "cluster"
    )
    min_distance = _nearest_centroid(centres)["distance"].alias("least")
    clustered, metrics = materialize_with_metrics(
        assigned.select(
            "file_name", cluster, _distance(centres, cluster), min_distance
        ),
        settled=avg((col("distance") <= col("least")).cast("double")),
    )
    return centres, clustered.drop("least"), metrics["settled"]


def cluster_books(
    tfidf: hashed.HashedTfIdf, k: int = 10, max_iterations: int = 20, seed: int = 7
) -> tuple[Axes, DataFrame]:
    """Return up to ``k`` centroids and one ``(file_name, cluster, distance)`` row per book.

    Each centroid is the mean of the books returned in its cluster. Iteration continues past
    ``max_iterations`` until at least :data:`CONVERGED_FRACTION` of the books are assigned to their
    nearest centroid. Books with zero vectors have no direction and get a null cluster and distance.
    """
    normalized, metrics = materialize_with_metrics(
        hashed.unit_length(tfidf.vectors()), spool, points=count_if(_has_weight())
    )
    unclustered = normalized.filter(~_has_weight()).selectExpr(
        "file_name", "int(NULL) AS cluster", "double(NULL) AS distance"
    )
    if not metrics["points"]:
        return Axes(tfidf.idf, np.zeros((1, tfidf.num_features))), unclustered

    points = normalized.filter(_has_weight())
    kmeans = KMeans(k=k, maxIter=max_iterations, tol=_TOLERANCE, seed=seed)
    assigned = kmeans.fit(points).transform(points)
    while True:
        centres, clustered, stable_fraction = _recompute_centroids(assigned, tfidf.idf)
        if stable_fraction >= CONVERGED_FRACTION:
            return centres, clustered.union(unclustered)
        assigned = points.withColumn(
            "prediction", _nearest_centroid(centres)["cluster"]
        )


def assign(centres: Axes, counts: DataFrame) -> DataFrame:
    """Assign new books' ``tf`` vectors to the nearest centroid.

    Returns ``(file_name, cluster, distance)``.
    """
    return (
        centres.unit_vectors(counts)
        .withColumn("nearest", when(_has_weight(), _nearest_centroid(centres)))
        .select("file_name", "nearest.cluster", "nearest.distance")
    )
