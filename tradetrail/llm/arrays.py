"""Ragged NumPy arrays, their Arrow counterparts, and 64-bit hashing.

A ragged array is flat values plus *bounds*: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous batches whose size, excluding the last row, is below ``limit``."""
    return pairwise(run_bounds(lengths_to_bounds(sizes)[:-1] // limit).tolist())


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of int64 or unsigned keys via a value sort, which is twice as fast.

    The row index is packed into each key's low bits. If that truncates the keys, a final pass
    corrects the order.
    """
    n_bits = len(keys).bit_length()
    rebased_keys = (keys - keys.min(initial=0)).astype(np.uint64)
    n_truncated_bits = max(
        0, int(rebased_keys.max(initial=0)).bit_length() + n_bits - 64
    )
    packed = np.sort(
        rebased_keys >> n_truncated_bits << n_bits
        | np.arange(len(keys), dtype=np.uint64)
    )
    order = (packed & 2**n_bits - 1).view(np.int64)
    return (
        order.take(np.argsort(keys.take(order), kind="stable"))
        if n_truncated_bits
        else order
    )


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order, followed by each column's sums per key."""
    order = stable_argsort(keys)
    keys = keys[order]
    starts = run_bounds(keys)[:-1]
    return [
        keys[starts],
        *(np.add.reduceat(column[order], starts) for column in columns),
    ]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    """Look up each query in ascending ``keys``, returning its value or ``default`` if missing."""
    if not len(keys):
        return np.full(len(queries), default)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary array, without copying the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and bounds of a string array."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_bounds(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one byte string per row."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary_array(
    rows: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the output of ``to_binary_array`` back to values and bounds."""
    data, bounds = to_byte_array(rows)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def hash_words(
    data: np.ndarray, bounds: np.ndarray, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word (a run of same-class bytes) in each text. Class 0 bytes are delimiters."""
    padded = data.tobytes() + bytes(8)
    classes = np.frombuffer(
        padded.translate(byte_classes.tobytes()), np.uint8, len(data)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[bounds] = True
    class_bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes.take(class_bounds[:-1]))
    starts = class_bounds.take(word_runs)
    lengths = np.diff(class_bounds).take(word_runs)

    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        """Hash chunks of up to eight bytes together with their distance from the end of the word."""
        n_remaining = n_remaining.view(np.uint64)
        return mix64(
            mix64(uint64_windows[starts] << 64 - 8 * np.minimum(n_remaining, 8))
            + n_remaining
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    np.add.at(
        hashes,
        word_ids,
        hash_chunks(starts[word_ids] + offsets, lengths[word_ids] - offsets),
    )
    return hashes, np.searchsorted(starts, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
