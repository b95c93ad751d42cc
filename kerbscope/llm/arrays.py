"""Moving between Arrow batches and flat NumPy arrays inside tasks.

A ragged array is a flat array of values with ``bounds``: row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of rows that are equal in all columns."""
    is_bound = np.ones(len(columns[0]) + 1, dtype=bool)
    is_bound[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_bound)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows, each lighter than ``limit`` but for its last row."""
    return pairwise(
        find_run_offsets(offsets_from_lengths(weights)[:-1] // limit).tolist()
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = offsets_from_lengths(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Non-null texts as a ragged array of UTF-8 bytes."""
    encoded = texts.cast(pa.large_binary())
    return b"".join(encoded.to_pylist()), offsets_from_lengths(
        pc.binary_length(encoded).to_numpy()
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as one binary value per row."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A ragged array as one list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers as a ragged array of bytes, seven bits in each and the lowest first."""
    lengths = np.ones(len(numbers), dtype=np.uint8)
    for shift in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        lengths += numbers >= 1 << shift
    bounds = offsets_from_lengths(lengths)
    data = np.empty(bounds[-1], np.uint8)
    places = bounds[:-1]
    while len(numbers):
        data[places] = numbers.astype(np.uint8)
        longer = np.flatnonzero(numbers > 127)
        data[places[longer]] |= 128
        numbers = numbers[longer] >> 7
        places = places[longer] + 1
    return data, bounds


def decode_varints(data: bytes) -> np.ndarray:
    """The numbers that ``to_varints`` was given."""
    digits = np.frombuffer(data, np.uint8)
    lasts = np.flatnonzero(digits < 128)
    numbers = digits[lasts].astype(np.int64)
    rows = np.arange(len(lasts))
    back = 1
    while len(rows := rows[np.flatnonzero(digits[lasts[rows] - back] > 127)]):
        numbers[rows] = numbers[rows] << 7 | digits[lasts[rows] - back] & 127
        back += 1
    return numbers
