"""Ragged arrays stored as flat values plus offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end
