"""NumPy views of Arrow columns, and array utilities shared by the operators.

Ragged arrays are stored as flat values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process text in slices of this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per row to avoid per-element overhead in Spark."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to row offsets."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and each position where any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def slice_bounds(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` slices that exceed ``budget`` by at most their last row's size."""
    return pairwise(run_offsets(counts_to_offsets(sizes)[:-1] // budget).tolist())


def text_slices(
    texts: pa.Array, budget: int = SLICE_BYTES, row_bytes: int = 64
) -> Iterator[tuple[int, int]]:
    """Apply :func:`slice_bounds` to text byte lengths, counting each text as at least ``row_bytes``."""
    return slice_bounds(
        np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), row_bytes), budget
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    *,
    budget: int = SLICE_BYTES,
    row_bytes: int = 64,
) -> Column:
    """Apply ``func`` to batches of whole texts, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""

    @F.arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[start:stop])
                for start, stop in text_slices(texts, budget, row_bytes)
            ]
        )

    # The optimizer copies deterministic expressions into filters, which would evaluate the UDF twice.
    return map_slices.asNondeterministic()(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )
