"""Scan a single inverted list using adaptive dimension sampling (Gao and Long, 2023).

A candidate can exceed a query's k-th best inner product only if their unit vectors are within a
certain distance. After a random rotation, the fraction of a squared distance in the first ``d`` of
``D`` dimensions follows Beta(d / 2, (D - d) / 2). The distance is therefore accumulated one column
block at a time, and a candidate is pruned once its partial sum is too large for a top-k result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfscope.llm.batches import get_value_lengths

MAX_BLOCK_COLUMNS = 32
MAX_TILE_CELLS = 1 << 22

# Allow for rounding error in single-precision sums so that ties are never pruned.
_PRUNING_TOLERANCE = 1e-4


def to_padded_matrix(
    vectors: pa.ListArray | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter vectors."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < get_value_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def top_k_indices_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each group's top ``k`` scores, best first, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < k
    ]


@dataclass(frozen=True)
class Rotation:
    """A random rotation with column block boundaries and a critical distance fraction per block."""

    matrix: np.ndarray
    block_ends: list[int]
    critical_shares: list[float]

    @classmethod
    def random(
        cls, dimensions: int, significance: float, rng: np.random.Generator
    ) -> "Rotation":
        """Sample a rotation; ``significance`` caps the total chance of pruning a true neighbour."""
        matrix, upper_triangular = np.linalg.qr(
            rng.standard_normal((dimensions, dimensions))
        )
        block_size = min(MAX_BLOCK_COLUMNS, -(-dimensions // 4))
        test_dims = range(block_size, dimensions, block_size)
        beta_samples = (
            rng.beta(d / 2, (dimensions - d) / 2, 200_000) for d in test_dims
        )
        quantiles = [
            float(np.quantile(sample, 1 - significance / len(test_dims)))
            for sample in beta_samples
        ]
        return cls(
            matrix * np.sign(np.diag(upper_triangular)),
            [*test_dims, dimensions],
            [*quantiles, 1.0],
        )

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and rotate the vectors, returning them in single precision."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit_vectors @ self.matrix).astype(np.float32)


class Vectors:
    """A batch of vectors, with their ids and rotated unit vectors in contiguous column blocks."""

    def __init__(self, table: pa.Table, rotation: Rotation):
        self.ids = table["vec_id"].to_numpy()
        self.exact = to_padded_matrix(table["embedding"], len(rotation.matrix))
        self.norms = np.linalg.norm(self.exact, axis=1)
        column_blocks = np.split(
            rotation.directions(self.exact), rotation.block_ends[:-1], axis=1
        )
        self.blocks = [np.ascontiguousarray(block) for block in column_blocks]


def prune_candidates(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    tile: slice,
    rotation: Rotation,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices of the pairs in ``tile`` that may reach ``min_scores``."""
    sq_radii = 2 - 2 * min_scores[:, None] / np.outer(
        queries.norms, candidates.norms[tile]
    )
    query_block = queries.blocks[0]
    candidate_block = candidates.blocks[0][tile]
    partial_sq_dist = (
        (query_block**2).sum(axis=1)[:, None]
        + (candidate_block**2).sum(axis=1)
        - 2 * query_block @ candidate_block.T
    )
    keep = (
        partial_sq_dist <= sq_radii * rotation.critical_shares[0] + _PRUNING_TOLERANCE
    )
    (query_idx, candidate_idx), partial_sq_dist, sq_radii = (
        np.nonzero(keep),
        partial_sq_dist[keep],
        sq_radii[keep],
    )
    candidate_idx = candidate_idx + tile.start
    remaining_blocks = zip(
        queries.blocks[1:], candidates.blocks[1:], rotation.critical_shares[1:]
    )
    for query_block, candidate_block, critical_fraction in remaining_blocks:
        diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        partial_sq_dist += np.einsum("ij,ij->i", diffs, diffs)
        keep = np.flatnonzero(
            partial_sq_dist <= sq_radii * critical_fraction + _PRUNING_TOLERANCE
        )
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        partial_sq_dist = partial_sq_dist[keep]
        sq_radii = sq_radii[keep]
    return query_idx, candidate_idx


def scan_top_k(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    k: int,
    rotation: Rotation,
) -> pa.Table:
    """Return ``(query_id, vec_id, score)`` for each query's top ``k`` that meet its minimum score.

    The minimum scores increase during the scan. Tiles start small to tighten these bounds early.
    """
    min_scores = min_scores.copy()
    start = 0
    tile_size = k + 1
    top_query_idx = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = np.empty(0)
    while start < len(candidates.ids):
        tile_size = max(1, min(tile_size, MAX_TILE_CELLS // queries.exact.size))
        query_idx, candidate_idx = prune_candidates(
            queries, min_scores, candidates, slice(start, start + tile_size), rotation
        )
        start = start + tile_size
        tile_size = 2 * tile_size
        # cumsum adds the products in a fixed order, so identical vectors get identical scores.
        exact_scores = (
            queries.exact[query_idx] * candidates.exact[candidate_idx]
        ).cumsum(axis=1)[:, -1]
        keep = (exact_scores >= min_scores[query_idx]) & (
            queries.ids[query_idx] != candidates.ids[candidate_idx]
        )
        top_query_idx = np.append(top_query_idx, query_idx[keep])
        scores = np.append(scores, exact_scores[keep])
        ids = np.append(ids, candidates.ids[candidate_idx[keep]])
        top_idx = top_k_indices_per_group(top_query_idx, scores, ids, k)
        top_query_idx = top_query_idx[top_idx]
        ids = ids[top_idx]
        scores = scores[top_idx]
        kth_idx = np.flatnonzero(
            np.arange(len(top_query_idx))
            - np.searchsorted(top_query_idx, top_query_idx)
            == k - 1
        )
        min_scores[top_query_idx[kth_idx]] = scores[kth_idx]
    return pa.table(
        {"query_id": queries.ids[top_query_idx], "vec_id": ids, "score": scores}
    )
