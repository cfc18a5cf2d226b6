"""Latent semantic analysis: project books onto the top singular vectors of the corpus."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, sequence, struct, transform

from shelfscope.functions import vectors
from shelfscope.kernels.projection import gram_strips, sum_strips
from shelfscope.models.axes import Axes
from shelfscope.operators import hashed
from shelfscope.plans.layout import get_task_count

VECTORS_PER_TASK = 4096
SUMMED_ROWS_PER_TASK = 1024

# Rank tolerance: eigenvalues below this fraction of the largest are floating-point noise.
_EPSILON = 1e-12


def _gram_matrix(rows: DataFrame, num_rows: int, width: int) -> np.ndarray:
    """Compute ``XᵀX`` from sparse rows, merging per-task partial sums by row strip."""
    num_tasks = min(get_task_count(rows.sparkSession), num_rows // VECTORS_PER_TASK + 1)
    strip_height = max(SUMMED_ROWS_PER_TASK // num_tasks, 1)
    schema = "start long, sums array<double>"
    strips = (
        rows.select("features", "weights")
        .coalesce(num_tasks)
        .mapInArrow(
            partial(gram_strips, width=width, strip_height=strip_height), schema
        )
        .groupBy("start")
        .applyInArrow(sum_strips, schema)
        .toArrow()
    )
    return np.concatenate(strips.sort_by("start")["sums"].to_numpy()).reshape(
        width, width
    )


def truncated_svd(
    rows: DataFrame, num_rows: int, width: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` singular values of a matrix and their right singular vectors.

    The matrix has ``num_rows`` sparse ``(features, weights)`` rows. Its Gram matrix, whose size
    depends only on ``width``, is computed in one distributed pass and eigendecomposed on the
    driver. Values and vectors beyond the matrix rank are zero.
    """
    values = np.zeros(k)
    components = np.zeros((k, width))
    if not num_rows:
        return values, components
    eigenvalues, eigenvectors = np.linalg.eigh(_gram_matrix(rows, num_rows, width))
    rank = min(k, int((eigenvalues > _EPSILON * eigenvalues[-1]).sum()))
    values[:rank] = np.sqrt(eigenvalues[::-1][:rank])
    components[:rank] = eigenvectors.T[::-1][:rank]
    # A singular vector's sign is arbitrary; make its largest-magnitude coordinate positive.
    largest = components[np.arange(k), np.abs(components).argmax(axis=1)]
    return values, components * np.sign(largest)[:, None]


def fit_projection(tfidf: hashed.HashedTfIdf, dimensions: int = 10) -> Axes:
    """Compute the top right singular vectors of the L2-normalized, uncentred TF-IDF vectors."""
    rows = hashed.unit_length(tfidf.vectors()).select(*vectors.as_arrays("features"))
    _, components = truncated_svd(
        rows, tfidf.total_books, tfidf.num_features, dimensions
    )
    return Axes(tfidf.idf, components)


def project(projection: Axes, counts: DataFrame) -> DataFrame:
    """Project ``tf`` vectors to ``(file_name, component, value)``, numbering components from 1."""
    indices = sequence(lit(0), lit(len(projection.matrix) - 1))
    coordinates = transform(
        indices,
        lambda i: struct((i + 1).alias("component"), projection.dot(i).alias("value")),
    )
    return projection.unit_vectors(counts).select("file_name", inline(coordinates))
