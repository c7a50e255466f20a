"""Ragged array helpers that represent Arrow list and string columns as NumPy arrays of flat values and row offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the integer ranges `[start, stop)` into parallel arrays of range indices and values."""
    offsets = lengths_to_offsets(np.maximum(stops - starts, 0))
    range_indices = offsets_to_row_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    offsets = is_boundary.nonzero()[0]
    return sorted_values[offsets[:-1]], offsets


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), list_offsets(lists)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_lists(lists.flatten(), list_offsets(lists)[offsets])


def from_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    large_binary = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from bytes and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slices_by_size(strings: pa.Array, target_bytes: int = 2**20) -> list[slice]:
    """Split a column into row slices of about `target_bytes`, for operations whose memory use far exceeds the input."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_runs(from_bytes(strings)[1][:-1] // target_bytes)[1]
        )
    ]
