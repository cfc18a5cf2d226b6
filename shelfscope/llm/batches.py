"""Helpers for Python steps that process bounded-size Arrow batches inside a Spark task."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_SIZE = 2 << 20
_ROLLING_BASE = 0x9E3779B1


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_batch_slices(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, or of a single oversized item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets into it."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying ``data``. The inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the 32-bit Karp-Rabin hash of each ``width``-symbol window. The high bits mix best.

    Doubles the window length instead of sliding the window, so it takes ``log(width)`` passes.
    """
    if len(symbols) < width:
        return np.empty(0, np.uint32)
    symbol_hashes = (symbols.astype(np.uint32) + np.uint32(1)) * np.uint32(
        _ROLLING_BASE
    )
    hashes, window_size = symbol_hashes, 1
    for bit in f"{width:b}"[1:]:
        shifted = hashes[:-window_size] * np.uint32(
            pow(_ROLLING_BASE, window_size, 1 << 32)
        )
        hashes = np.add(shifted, hashes[window_size:], out=shifted)
        window_size = 2 * window_size
        if bit == "1":
            hashes = (
                hashes[:-1] * np.uint32(_ROLLING_BASE) + symbol_hashes[window_size:]
            )
            window_size += 1
    return hashes


class _PickleByValue:
    """Unpickles as the wrapped object, with its code. Plain broadcasts pickle classes by reference."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object with its code. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def make_batched_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_size: int = BATCH_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to batches of whole texts or lists.

    A batch holds at most ``batch_size`` bytes or elements, unless it is a single oversized value.
    """
    broadcast_kernel = broadcast_by_value(spark, kernel)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_in_batches(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in input_batches:
            for batch_slice in iter_batch_slices(get_value_lengths(values), batch_size):
                yield broadcast_kernel.value(values[batch_slice]).cast(arrow_type)
            # Workers are reused across tasks and would otherwise retain earlier steps' peak memory.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return apply_in_batches
