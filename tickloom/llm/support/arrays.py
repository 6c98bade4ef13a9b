"""Utilities for ragged arrays, represented as a flat NumPy array plus the length of each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TOKEN_ID_DTYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning zero for empty rows."""
    non_empty = lengths > 0
    reduced = ufunc.reduceat(values, lengths_to_offsets(lengths)[:-1][non_empty])
    result = np.zeros(len(lengths), reduced.dtype)
    result[non_empty] = reduced
    return result


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs in which every column is constant."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct_in_rows(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts, and the deduplicated row lengths."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = changes(values)
    is_run_start[offsets[:-1][lengths > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(values))
    return values[run_starts], counts, np.diff(np.searchsorted(run_starts, offsets))


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Group consecutive rows into batches by size, returning each batch's start and length.

    A batch exceeds ``limit`` by at most the size of its last row.
    """
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return zip(starts.tolist(), lengths.tolist())


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack a ragged array into an Arrow binary array holding the raw bytes of each row."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and row lengths. The column must have no nulls."""
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    column = _combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into values and row lengths, treating null lists as empty."""
    column = _combine_chunks(column)
    return column.flatten(), column.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
