"""Non-negative matrix factorization by alternating least squares (Cichocki and Phan, 2009)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.kernels.sparse import entries_of, portions

_SWEEPS = 10
_ENTRIES_PER_BATCH = 100_000
_SUMS_PER_BATCH = 10_000


def solve_nnls(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares for many rows at once, given the normal equations."""
    solution = np.zeros_like(products, order="F")
    for column in np.tile(np.flatnonzero(np.diag(gram) > 0), _SWEEPS):
        step = (products[:, column] - solution @ gram[column]) / gram[column, column]
        solution[:, column] = np.maximum(solution[:, column] + step, 0)
    return solution


def _rebatch_by_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split vector batches of any size into chunks with roughly equal entry counts."""
    for batch in batches:
        lengths = pc.list_value_length(batch["features"]).to_numpy()
        yield from (
            batch[row_slice] for row_slice in portions(lengths, _ENTRIES_PER_BATCH)
        )


def _add_product(
    sums: np.ndarray, entries: tuple[np.ndarray, ...], factor: np.ndarray
) -> None:
    """Add a sparse-dense matrix product to ``sums`` in place, avoiding model-sized copies."""
    rows, columns, weights = entries
    for sum_column, factor_column in zip(sums.T, factor[columns].T):
        np.add.at(sum_column, rows, weights * factor_column)


@dataclass(frozen=True)
class Factors:
    """An NMF model: the sorted ``features``, their ``idf``, and their ``loadings`` per factor."""

    features: np.ndarray
    idf: np.ndarray
    loadings: np.ndarray

    def _unit_entries(self, counts: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        rows, features, tf = entries_of(counts)
        columns = np.searchsorted(self.features, features).clip(
            max=len(self.features) - 1
        )
        weights = (
            (1 + np.log(tf)) * self.idf[columns] * (self.features[columns] == features)
        )
        norms = np.sqrt(np.bincount(rows, weights**2))
        return rows, columns, weights / np.where(norms > 0, norms, 1)[rows]

    def _fitted(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield chunks of counts with their normalized TF-IDF entries and factor coefficients."""
        gram = self.loadings.T @ self.loadings
        for counts in _rebatch_by_entries(batches):
            entries = self._unit_entries(counts)
            products = np.zeros((len(counts), len(gram)))
            _add_product(products, entries, self.loadings)
            yield counts, entries, solve_nnls(products, gram)

    def shares(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``(id, shares)`` per count vector. Shares are uniform if all coefficients are 0."""
        for counts, _, coefficients in self._fitted(batches):
            coefficients[~coefficients.any(axis=1)] = 1
            shares = coefficients / coefficients.sum(axis=1, keepdims=True)
            yield pa.record_batch({"id": counts["id"], "shares": shares.tolist()})

    def equations(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a task's partial normal equations for the loadings update, as indexed rows.

        The per-feature rows come first, followed by the Gram matrix of the factor coefficients.
        """
        num_features, rank = self.loadings.shape
        sums = np.zeros((num_features + rank, rank), order="F")
        for _, (rows, columns, weights), coefficients in self._fitted(batches):
            _add_product(sums, (columns, rows, weights), coefficients)
            sums[num_features:] += coefficients.T @ coefficients
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        for start in range(0, len(nonzero_rows), _SUMS_PER_BATCH):
            indices = nonzero_rows[start : start + _SUMS_PER_BATCH]
            yield pa.record_batch(
                [indices, *sums[indices].T], ["row", *(f"f{n}" for n in range(rank))]
            )
