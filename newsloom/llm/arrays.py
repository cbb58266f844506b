"""Helpers for ragged arrays: n variable-length values stored as one flat array and n + 1 offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ``dtype`` view of a string or binary array's data, along with its offsets."""
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets. This is the inverse of ``flatten``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(data: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat data and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), data)


def as_python(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert n value sizes to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements of ``mask`` in each segment defined by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` and return their integer codes."""
    values = (
        values
        if isinstance(values, pa.Array)
        else pa.array(np.ascontiguousarray(values))
    )
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return zero-padded 8-byte sliding windows as little-endian uint64, at offsets 0 through ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with a bijective bit mixer."""
    for _ in range(2):
        values = values * HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def iter_chunks(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of values totalling at most ``max_size`` elements. An oversized value gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
