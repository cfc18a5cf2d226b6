"""Burkhard-Keller trees over 64-bit fingerprints, vectorized across trees one level at a time.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a probe at
distance ``d`` from a node can only match in the subtrees keyed ``d - radius`` to ``d + radius``. A
tree is stored as two parallel lists: its fingerprints, root first, and each one's parent index.
"""

import numpy as np
import pyarrow as pa

from shelfscope.llm.batches import (
    lengths_to_offsets,
    get_value_lengths,
    iter_batch_slices,
    expand_ranges,
)

MAX_VISITS = 1 << 21
_NUM_DISTANCES = 65


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def plant(trees: pa.ListArray) -> pa.ListArray:
    """Insert each list's fingerprints in order and return parent indices. A root points to itself."""
    values = trees.flatten().to_numpy()
    sizes = get_value_lengths(trees)
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(values)))
    while len(pending):
        parent_idx = parents[pending]
        edge_keys = parent_idx * _NUM_DISTANCES + _hamming_distances(
            values[pending], values[parent_idx]
        )
        _, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx][inverse]
        is_occupied = children != pending
        pending = pending[is_occupied]
        parents[pending] = children[is_occupied]
    return pa.ListArray.from_arrays(lengths_to_offsets(sizes), parents - roots)


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to at most one edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[np.stack([non_roots, roots[non_roots]])]


def search(
    trees: pa.ListArray, parents: pa.ListArray, probes: pa.ListArray, radius: int
) -> np.ndarray:
    """Return a spanning forest linking each row's probes to its tree's matches within ``radius``."""
    values = trees.flatten().to_numpy()
    sizes = get_value_lengths(trees)
    roots = lengths_to_offsets(sizes)[:-1]
    parent_idx = parents.flatten().to_numpy() + np.repeat(roots, sizes)
    edge_keys = parent_idx * _NUM_DISTANCES + _hamming_distances(
        values, values[parent_idx]
    )
    edge_keys[roots] = -1
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    tree_idx = np.repeat(np.arange(len(trees)), get_value_lengths(probes))
    all_probes = probes.flatten().to_numpy()
    forests = [np.empty((2, 0), np.int64)]
    for batch_slice in iter_batch_slices(sizes[tree_idx], MAX_VISITS):
        active_probes, nodes, matches = (
            all_probes[batch_slice],
            roots[tree_idx[batch_slice]],
            [],
        )
        while len(nodes):
            distances = _hamming_distances(active_probes, values[nodes])
            is_match = (distances <= radius) & (distances > 0)
            matches.append(np.stack([active_probes[is_match], values[nodes[is_match]]]))
            starts, ends = (
                np.searchsorted(
                    edge_keys, nodes * _NUM_DISTANCES + bound.clip(0, _NUM_DISTANCES)
                )
                for bound in (distances - radius, distances + radius + 1)
            )
            active_probes = np.repeat(active_probes, ends - starts)
            nodes = children[expand_ranges(starts, ends - starts)]
        forests.append(spanning_forest_edges(np.hstack(matches)))
    return spanning_forest_edges(np.hstack(forests))
