"""Kernels that operate on tiles of a graph's adjacency matrix."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def pack_tile(entries: pa.Table, side: int) -> pa.Table:
    """Bit-pack one adjacency matrix tile and attach the cohort size of each column."""
    rows = entries["row"].to_numpy()
    columns = entries["column"].to_numpy()
    matrix = np.zeros((side, side), dtype=bool)
    sizes = np.zeros(side)
    matrix[rows, columns] = True
    sizes[columns] = entries["column_size"].to_numpy()
    tile = pa.array([{"bits": np.packbits(matrix).tobytes(), "sizes": sizes}])
    return entries.select(["row_block", "column_block"])[:1].append_column("tile", tile)


def closed_walks(
    batches: Iterable[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    """For each tile triple, count the two-hop walks from each row that a direct edge closes."""

    def unpack_tile(tile: dict) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(tile["bits"], np.uint8), count=side * side)
        return bits.reshape(side, side).astype(float)

    for batch in batches:
        for triple in batch.to_pylist():
            first_leg, second_leg, direct = (
                triple[leg] for leg in ("first_leg", "second_leg", "direct")
            )
            two_hop_paths = (unpack_tile(first_leg) * first_leg["sizes"]) @ unpack_tile(
                second_leg
            )
            walks = (two_hop_paths * unpack_tile(direct)) @ direct["sizes"]
            yield pa.record_batch(
                {
                    "block": np.full(side, triple["block"], dtype=np.int32),
                    "slot": np.arange(side, dtype=np.int32),
                    "walks": np.rint(walks).astype(np.int64),
                }
            )
