"""NumPy views of Arrow columns, and array utilities shared by this package's tasks.

Ragged arrays are stored as one flat array plus ``offsets``: row i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert texts to a single array of UTF-8 binary values; nulls become empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def as_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode texts to Python strings; nulls become empty, and invalid UTF-8 bytes become U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts).to_pylist()]


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = as_bytes(texts)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one row."""
    offsets_buffer = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(flat.view(np.uint8))],
    )


def list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all lists and their offsets; null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_row(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row; empty rows sum to 0."""
    return np.diff(lengths_to_offsets(flat)[offsets])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by the per-key sums of each integer column."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    return keys[order[offsets[:-1]]], *(
        sum_by_row(column[order], offsets) for column in columns
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers using the published SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``; an oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(
    texts: pa.Array | pa.ChunkedArray, n_bytes: int
) -> Iterator[slice]:
    """Yield slices of about ``n_bytes`` of text, keeping a task's working arrays small regardless of batch size."""
    return slice_by_size(np.asarray(pc.binary_length(texts).fill_null(0)), n_bytes)
