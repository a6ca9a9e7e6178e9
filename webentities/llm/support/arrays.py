"""Convert between variable-length Arrow columns and flat NumPy arrays within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An operator's intermediate arrays use about 30 times as much memory as the input text.
_SLICE_LENGTH = 2 << 20


def iter_slices(values: pa.Array, length: int = _SLICE_LENGTH) -> Iterator[pa.Array]:
    """Split a batch of strings or lists at row boundaries into slices of about ``length`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // length
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(values)]
    ):
        yield values[start:end]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position in that row, for a ragged array with these row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return row_indices, np.arange(len(row_indices)) - offsets(lengths)[row_indices]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, byte_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        offsets(np.bincount(row_indices, minlength=n_rows)), values
    )
