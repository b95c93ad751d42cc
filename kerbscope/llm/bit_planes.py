"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed in blocks of 64: word ``b`` of a block holds bit ``b`` of each
fingerprint. One word operation therefore updates 64 distances, stored in bit-sliced counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kerbscope.llm.arrays import concat_ranges, split_by_weight

_BLOCKS_PER_BATCH = 1 << 14
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(65)], "<u8").view("<i8")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return 64 bit planes per block. Fingerprint ``i`` is lane ``i % 64`` of block ``i // 64``."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<i8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs ``(i, j)`` within Hamming distance ``radius``, in batches of bounded size.

    Fingerprint ``i`` is compared only with the ``j`` in ``starts[i]:stops[i]``.
    """
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // 64
    block_counts = np.where(stops > starts, (stops + 63) // 64 - first_blocks, 0)
    for low, high in split_by_weight(block_counts, _BLOCKS_PER_BATCH):
        probe_ids = np.repeat(np.arange(low, high), block_counts[low:high])
        block_ids = concat_ranges(first_blocks[low:high], block_counts[low:high])
        stop_mask, start_mask = (
            _LOW_LANE_MASKS[np.clip(bound[probe_ids] - 64 * block_ids, 0, 64)]
            for bound in (stops, starts)
        )
        matched, lane_masks = _match_within_radius(
            planes, fingerprints[probe_ids], block_ids, stop_mask & ~start_mask, radius
        )
        row, lane = np.nonzero(_bits(lane_masks))
        yield probe_ids[matched][row], 64 * block_ids[matched][row] + lane


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with one block; return the indices and lane masks of probes that match."""
    # Initialise the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    initial_value = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probes), -(initial_value >> i & 1)) for i in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    # Candidates share runs of bits, so each step uses planes strided across the fingerprint.
    for step in range(8):
        addends = [
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in range(step, 64, 8)
        ]
        for i in range(counter_bits):
            counters[i], addends = _carry_save_add(counters[i], addends)
        for overflow in addends:
            lane_masks &= ~overflow
        active = np.flatnonzero(lane_masks)
        indices, probes, blocks, lane_masks = (
            indices[active],
            probes[active],
            blocks[active],
            lane_masks[active],
        )
        counters = [counter[active] for counter in counters]
    return indices, lane_masks


def _carry_save_add(
    sum_bits: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add pairs of bit vectors to one counter bit by carry-save addition; return sum and carries."""
    carries = []
    for a, b in zip(addends[::2], [*addends[1::2], 0]):
        half_sum = a ^ b
        carries.append((a & b) | (sum_bits & half_sum))
        sum_bits = sum_bits ^ half_sum
    return sum_bits, carries


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
