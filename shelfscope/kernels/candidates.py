"""Candidate pair generation for cosine similarity, using a subset of each unit vector's entries."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.kernels.cosines import dot_products
from shelfscope.kernels.packs import Block, tiles_of
from shelfscope.kernels.sparse import elements_of, entries_of, portions, ranges

_MATCHES_PER_BATCH = 500_000


class _Prefixes(NamedTuple):
    """Prefix entries with shared features, each with the vector's residual norm ``after`` it.

    Per vector, ``last`` is the final feature of the prefix and ``rest`` is the suffix norm.
    """

    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    after: np.ndarray
    last: np.ndarray
    rest: np.ndarray


def _build_prefixes(vectors: pa.Table) -> _Prefixes:
    lengths = pc.list_value_length(vectors["features"]).to_numpy()
    starts = np.cumsum(lengths) - lengths
    prefix_sizes = vectors["prefix"].to_numpy()
    rows, indices = ranges(starts, prefix_sizes)
    features, weights = (
        pc.list_flatten(vectors[name]).to_numpy()[indices]
        for name in ("features", "weights")
    )
    cum_squares = np.append(0, np.cumsum(weights**2))
    ends = np.cumsum(prefix_sizes)
    residual_norms = np.sqrt(
        (1 - cum_squares[1:] + cum_squares[ends - prefix_sizes][rows]).clip(min=0)
    )
    is_shared = indices - starts[rows] >= vectors["unshared"].to_numpy()[rows]
    entries = (array[is_shared] for array in (rows, features, weights, residual_norms))
    return _Prefixes(*entries, features[ends - 1], residual_norms[ends - 1])


def _iter_feature_matches(
    left: tuple, right: tuple
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join two sets of ``(rows, features)`` entries on feature and yield the matching indices.

    Batches never split a left row. Each is sorted by row pair and includes the pairs' start offsets.
    """
    right_order = np.argsort(right[1])
    features, inverse = np.unique(left[1], return_inverse=True)
    starts, ends = (
        np.searchsorted(right[1][right_order], features, side)[inverse]
        for side in ("left", "right")
    )
    for row_slice in portions(np.bincount(left[0], ends - starts), _MATCHES_PER_BATCH):
        start, stop = np.searchsorted(left[0], [row_slice.start, row_slice.stop])
        left_idx, right_idx = ranges(
            starts[start:stop], ends[start:stop] - starts[start:stop]
        )
        if len(left_idx):
            left_idx = left_idx + start
            right_idx = right_order[right_idx]
            pair_keys = (left[0][left_idx] << 32) + right[0][right_idx]
            order = np.argsort(pair_keys)
            yield left_idx[order], right_idx[order], np.flatnonzero(
                np.diff(pair_keys[order], prepend=-1)
            )


def _get_family_ids(block: Block) -> np.ndarray:
    """Look up each vector's ``family`` in ``block.notes``, falling back to its own id."""
    ids = block.rows["id"]
    if block.notes is None:
        return ids.to_numpy()
    family_ids = block.notes["family"].take(pc.index_in(ids, block.notes["id"]))
    return pc.coalesce(family_ids, ids).to_numpy()


def similar_in_tiles(
    batches: Iterable[pa.RecordBatch], least: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``(a, b, similarity)`` for each tile's cross-family pairs that may reach ``least``.

    The dot product is exact up to the end of whichever prefix ends first. The remainder is bounded
    by the product of the residual norms. Only the few pairs that pass this bound are scored.
    """
    for left, right in tiles_of(batches):
        left_prefixes = _build_prefixes(left.rows)
        right_prefixes = _build_prefixes(right.rows)
        left_families = _get_family_ids(left)
        right_families = _get_family_ids(right)
        for left_idx, right_idx, starts in _iter_feature_matches(
            left_prefixes, right_prefixes
        ):
            a = left_prefixes.rows[left_idx[starts]]
            b = right_prefixes.rows[right_idx[starts]]
            prefix_dot = np.add.reduceat(
                left_prefixes.weights[left_idx] * right_prefixes.weights[right_idx],
                starts,
            )
            suffix_bound = np.where(
                left_prefixes.last[a] <= right_prefixes.last[b],
                left_prefixes.rest[a]
                * np.minimum.reduceat(right_prefixes.after[right_idx], starts),
                right_prefixes.rest[b]
                * np.minimum.reduceat(left_prefixes.after[left_idx], starts),
            )
            is_candidate = (prefix_dot + suffix_bound >= least) & (
                left_families[a] != right_families[b]
            )
            if left.number == right.number:
                is_candidate &= a < b
            a, b = a[is_candidate], b[is_candidate]
            scores = dot_products(left.rows, right.rows, a, b)
            columns = [
                left.rows["id"].take(a),
                right.rows["id"].take(b),
                pa.array(scores),
            ]
            yield from pa.table(columns, ["a", "b", "similarity"]).to_batches()


def select_top_candidates(
    queries: pa.Table, champions: pa.Table, width: int
) -> pa.Table:
    """Return ``(a, b)`` for each query's top ``width`` candidates by champion list score.

    Each row of ``champions`` holds a ``feature`` and the ``ids`` and ``weights`` of its champions.
    Scores are rounded to nine decimals, and ties go to the smaller id.
    """
    results = [pa.table({name: pa.array([], pa.int64()) for name in "ab"})]
    if not (len(queries) and len(champions)):
        return results[0]
    entries = entries_of(queries)
    query_ids = queries["id"].to_numpy()
    list_idx, weights = elements_of(champions, "weights")
    ids, inverse = np.unique(elements_of(champions, "ids")[1], return_inverse=True)
    for left_idx, right_idx, starts in _iter_feature_matches(
        entries, (inverse, champions["feature"].to_numpy()[list_idx])
    ):
        rows = entries[0][left_idx[starts]]
        b = ids[inverse[right_idx[starts]]]
        scores = np.floor(
            np.add.reduceat(entries[2][left_idx] * weights[right_idx], starts) * 1e9
            + 0.5
        )
        order = np.argsort((rows << 32) - scores.astype(np.int64), kind="stable")
        order = order[(query_ids[rows] != b)[order]]
        rows, b = rows[order], b[order]
        in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < width
        results.append(pa.table({"a": query_ids[rows[in_top_k]], "b": b[in_top_k]}))
    return pa.concat_tables(results)
