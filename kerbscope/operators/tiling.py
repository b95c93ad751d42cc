"""Balanced spatial partitioning with a k-d tree, and nearest-neighbour search within one tile."""

from __future__ import annotations

from collections import deque

import numpy as np

# Within a tile, targets are indexed by a second k-d tree with small leaves (patches), and queries
# are processed in chunks.
_POINTS_PER_PATCH = 32
_QUERIES_PER_CHUNK = 2048


class Tiling:
    """A k-d tree that partitions all of space by median splits along the points' widest axis.

    Nodes (boxes), including internal ones, are numbered in creation order. The leaves are the
    tiles; each holds at most ``tile_size`` points, unless more than that share the same location.
    """

    def __init__(self, points: np.ndarray, tile_size: int) -> None:
        splits, queue, node_count = [], deque([points]), 1
        while queue:
            node_points = queue.popleft()
            if (
                len(node_points) <= tile_size
                or not (spread := np.ptp(node_points, axis=0)).any()
            ):
                splits.append((0, 0.0, -1))
                continue
            axis = spread.argmax()
            threshold = _median_split(node_points[:, axis])
            is_low = node_points[:, axis] < threshold
            splits.append((axis, threshold, node_count))
            queue += [node_points[is_low], node_points[~is_low]]
            node_count += 2
        self.boxes = node_count
        self._axis, self._cut, self._low_half = map(np.array, zip(*splits))

    def tile_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the tile that contains each point."""
        box = np.zeros(len(points), dtype=np.int64)
        while len(rows := np.flatnonzero(self._low_half[box] >= 0)):
            node = box[rows]
            box[rows] = self._low_half[node] + (
                points[rows, self._axis[node]] >= self._cut[node]
            )
        return box

    def margin_of(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point to the nearest boundary of its tile."""
        box = np.zeros(len(points), dtype=np.int64)
        margin = np.full(len(points), np.inf)
        while len(rows := np.flatnonzero(self._low_half[box] >= 0)):
            node = box[rows]
            offset = points[rows, self._axis[node]] - self._cut[node]
            margin[rows] = np.minimum(margin[rows], np.abs(offset))
            box[rows] = self._low_half[node] + (offset >= 0)
        return margin

    def tiles_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and tile ids for every tile within each point's search radius."""
        row = np.arange(len(points))
        box = np.zeros(len(points), dtype=np.int64)
        gaps = np.zeros_like(points)
        found_rows, found_tiles = [row[:0]], [box[:0]]
        while len(row):
            is_tile = self._low_half[box] < 0
            found_rows.append(row[is_tile])
            found_tiles.append(box[is_tile])
            row = row[~is_tile]
            box = box[~is_tile]
            gaps = gaps[~is_tile]

            axis = self._axis[box]
            low_child = self._low_half[box]
            offset = points[row, axis] - self._cut[box]
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(row)), axis] = offset
            crosses = np.linalg.norm(far_gaps, axis=1) <= radius[row]
            box = np.concatenate(
                [low_child + (offset >= 0), (low_child + (offset < 0))[crosses]]
            )
            row = np.concatenate([row, row[crosses]])
            gaps = np.concatenate([gaps, far_gaps[crosses]])
        return np.concatenate(found_rows), np.concatenate(found_tiles)


def _median_split(values: np.ndarray) -> float:
    """Return a threshold between two distinct values, as close to the median as ties allow."""
    values = np.sort(values)
    candidates = np.flatnonzero(values[1:] > values[:-1])
    index = candidates[np.abs(candidates + 1 - len(values) / 2).argmin()]
    midpoint = (values[index] + values[index + 1]) / 2
    return midpoint if midpoint > values[index] else values[index + 1]


def search_tile(
    queries: np.ndarray,
    radius: np.ndarray,
    targets: np.ndarray,
    k: int | None,
    slack: float = 0.0,
) -> tuple[np.ndarray, ...]:
    """Find each query's ``k`` nearest targets within ``radius``, or all of them if ``k`` is None.

    Returns query indices, target indices and distances, sorted by query, distance and target.
    Targets less than ``slack`` beyond the k-th neighbour are also included, but only a limited
    number from any one location.
    """
    if len(queries) == 0 or len(targets) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    patch_size = max(_POINTS_PER_PATCH, 4 * (k or 0))
    patches = Tiling(targets, patch_size)
    # An oversized patch holds only coincident targets, so only its first few can be in the top k.
    members = _members(patches, targets)[:, : patch_size if k else None]
    # Padding slots in a patch index a sentinel target at infinity.
    coordinates = np.vstack([targets, np.full(targets.shape[1], np.inf)]).T[:, members]

    def compute_distances(query: np.ndarray, patch: np.ndarray) -> np.ndarray:
        deltas = (
            axis[patch] - q[:, None] for axis, q in zip(coordinates, queries[query].T)
        )
        return np.sqrt(sum(delta * delta for delta in deltas))

    results = []
    for start in range(0, len(queries), _QUERIES_PER_CHUNK):
        chunk = np.arange(start, min(start + _QUERIES_PER_CHUNK, len(queries)))
        limit = radius[chunk]
        if k and k <= members.shape[1]:
            local_dists = compute_distances(chunk, patches.tile_of(queries[chunk]))
            limit = np.minimum(
                limit, np.partition(local_dists, k - 1, axis=1)[:, k - 1] + slack
            )
        row, patch = patches.tiles_within(queries[chunk], limit)
        candidate_dists = compute_distances(chunk[row], patch)
        pair, slot = np.nonzero(candidate_dists <= limit[row, None])
        query, target = chunk[row[pair]], members[patch[pair], slot]
        distance = candidate_dists[pair, slot]
        order = np.lexsort((target, distance, query))
        if k:
            ranks_past_k = np.maximum(_positions_in_runs(query[order]) - (k - 1), 0)
            kth = order[np.arange(len(order)) - ranks_past_k]
            order = order[
                (ranks_past_k == 0) | (distance[order] < distance[kth] + slack)
            ]
        results.append((query[order], target[order], distance[order]))
    return tuple(map(np.concatenate, zip(*results)))


def _members(tiling: Tiling, points: np.ndarray) -> np.ndarray:
    """Return a matrix with one row of point indices per box, padded with -1."""
    tile = tiling.tile_of(points)
    order = np.argsort(tile, kind="stable")
    slots = _positions_in_runs(tile[order])
    members = np.full((tiling.boxes, slots.max() + 1), -1)
    members[tile[order], slots] = order
    return members


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal values. The input must be sorted."""
    return np.arange(len(values)) - np.searchsorted(values, values)
