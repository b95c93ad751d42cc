"""A Roaring-style set of text offsets with fast lookup of the n-th member (select).

Offsets that differ only in their lowest 16 bits share a container, which uses the smallest of three
representations (Lemire et al., "Consistently faster and smaller compressed bitmaps with Roaring",
2016). Character offsets form a single run in ASCII text and a bitmap in other scripts, while line
starts form a short array.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np

CONTAINER_SPAN = 1 << 16

_BYTE_POPCOUNT = np.array([byte.bit_count() for byte in range(256)], dtype=np.uint8)


class ArrayContainer:
    """Stores members as a sorted array, two bytes each."""

    def __init__(self, mask: np.ndarray) -> None:
        self._members = np.flatnonzero(mask).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member at the given zero-based rank."""
        return int(self._members[rank])


class BitmapContainer:
    """Stores members as a bitmap, one bit per offset."""

    def __init__(self, mask: np.ndarray) -> None:
        self._bytes = np.packbits(mask)

    def select(self, rank: int) -> int:
        """Return the member at the given zero-based rank, using cumulative popcounts."""
        cumulative_counts = np.cumsum(_BYTE_POPCOUNT[self._bytes], dtype=np.int64)
        byte_index = int(np.searchsorted(cumulative_counts, rank, "right"))
        set_bits = np.flatnonzero(np.unpackbits(self._bytes[byte_index]))
        return 8 * byte_index + int(set_bits[rank - cumulative_counts[byte_index]])


class RunContainer:
    """Stores the first and last member of each consecutive run, four bytes per run."""

    def __init__(self, mask: np.ndarray) -> None:
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        self._firsts = edges[::2].astype(np.uint16)
        self._lasts = (edges[1::2] - 1).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member at the given zero-based rank."""
        cumulative_counts = np.cumsum(self._lasts.astype(np.int64) - self._firsts + 1)
        run_index = np.searchsorted(cumulative_counts, rank, "right")
        return (
            int(self._lasts[run_index]) + 1 + rank - int(cumulative_counts[run_index])
        )


class BoundarySet:
    """The set of offsets at which a boolean mask is true. Empty spans get no container."""

    def __init__(self, mask: np.ndarray) -> None:
        self.containers: list[ArrayContainer | BitmapContainer | RunContainer] = []
        self._starts, cardinalities = [], []
        for start in range(0, len(mask), CONTAINER_SPAN):
            span = mask[start : start + CONTAINER_SPAN]
            if cardinality := np.count_nonzero(span):
                num_runs = int(span[0]) + np.count_nonzero(span[1:] > span[:-1])
                sizes = {
                    RunContainer: 4 * num_runs,
                    ArrayContainer: 2 * cardinality,
                    BitmapContainer: (len(span) + 7) // 8,
                }
                self.containers.append(min(sizes, key=sizes.get)(span))
                self._starts.append(start)
                cardinalities.append(int(cardinality))
        self._before = [0, *accumulate(cardinalities)]

    def __len__(self) -> int:
        return self._before[-1]

    def select(self, rank: int) -> int:
        """Return the offset at the given zero-based rank, finding its container by binary search."""
        if not 0 <= rank < len(self):
            raise IndexError(f"There is no boundary {rank} among {len(self)}.")
        index = bisect_right(self._before, rank) - 1
        return self._starts[index] + self.containers[index].select(
            rank - self._before[index]
        )
