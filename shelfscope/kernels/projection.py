"""Matrix products for the singular value decomposition of a tall-and-skinny matrix."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.kernels.sparse import dense, entries_of


def gram_strips(
    batches: Iterable[pa.RecordBatch], width: int, strip_height: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial Gram matrix of sparse vectors, as flattened row strips."""
    gram = np.zeros((width, width))
    for batch in batches:
        matrix = dense(entries_of(batch), len(batch), np.arange(width))
        gram += matrix.T @ matrix
    starts = np.arange(0, width, strip_height)
    strips = pa.ListArray.from_arrays(np.append(starts, width) * width, gram.ravel())
    yield pa.record_batch({"start": starts, "sums": strips})


def sum_strips(shares: pa.Table) -> pa.Table:
    """Sum the partial results of all tasks for one strip."""
    sums = (
        pc.list_flatten(shares["sums"]).to_numpy().reshape(len(shares), -1).sum(axis=0)
    )
    return pa.table({"start": shares["start"][:1], "sums": [sums]})


def change_basis(
    batches: Iterable[pa.RecordBatch], basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Project sparse vectors onto a dense ``basis``, yielding ``(id, coordinates)``."""
    for batch in batches:
        matrix = dense(entries_of(batch), len(batch), np.arange(len(basis)))
        yield pa.record_batch({"id": batch["id"], "coordinates": list(matrix @ basis)})
