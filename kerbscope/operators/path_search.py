"""Task-local shortest-path search, vectorised over many source nodes.

State arrays hold one entry per source and node, at ``source_index * num_nodes + node``.
"""

from __future__ import annotations

import numpy as np

# Relative tolerance for treating path lengths as equal, to absorb floating-point rounding error.
TIE_TOLERANCE = 1e-15

_MAX_STATE_ENTRIES = 250_000


class Arcs:
    """A graph stored as arcs in both directions, sorted by tail, with nodes indexed from 0."""

    def __init__(self, tail: np.ndarray, head: np.ndarray, km: np.ndarray) -> None:
        self.ids, self.first_arc, self._tail, self._degree = np.unique(
            tail, return_index=True, return_inverse=True, return_counts=True
        )
        self._head = np.searchsorted(self.ids, head)
        self._km = km
        self._step = self._head - self._tail

    def distances(self, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return shortest-path lengths (infinite if unreachable) and their minimum hop counts."""
        km = np.full(len(sources) * len(self.ids), np.inf)
        hops = np.zeros(len(km), dtype=np.int32)
        scratch = np.empty(len(km), dtype=np.int64)
        frontier, depth = self._entries(sources), 0
        km[frontier] = 0
        while len(frontier):
            depth += 1
            start, end, arc = self._leaving(frontier)
            candidate_km = km[start] + self._km[arc]
            improved = np.flatnonzero(candidate_km < km[end])
            np.minimum.at(km, end[improved], candidate_km[improved])
            frontier = _deduplicate_entries(end[improved], scratch)
            hops[frontier] = depth
        return km, hops

    def flows(self, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and transit flow of shortest paths from ``sources`` on each arc.

        Transit flow excludes paths that start on the arc. Tied shortest paths between two nodes
        share one unit of flow (Brandes, "A faster algorithm for betweenness centrality", 2001).
        """
        source_flow = np.zeros(len(self._km))
        transit_flow = np.zeros(len(self._km))
        batch_size = max(1, _MAX_STATE_ENTRIES // len(self.ids))
        for offset in range(0, len(sources), batch_size):
            path_counts, levels = self._count_paths(
                sources[offset : offset + batch_size]
            )
            dependency = np.zeros(len(path_counts))
            for depth, (start, end, arc) in reversed(list(enumerate(levels))):
                flow = path_counts[start] / path_counts[end] * (1 + dependency[end])
                np.add.at(dependency, start, flow)
                np.add.at(transit_flow if depth else source_flow, arc, flow)
        return source_flow + transit_flow, transit_flow

    def _count_paths(
        self, sources: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Return shortest-path counts per entry, and their arcs grouped by topological level."""
        km, hops = (
            state.reshape(len(sources), -1) for state in self.distances(sources)
        )
        tail_km = km[:, self._tail]
        head_km = km[:, self._head]
        is_forward = tail_km < head_km
        if not self._km.all():
            is_forward |= (tail_km == head_km) & (
                hops[:, self._tail] < hops[:, self._head]
            )
        is_shortest = is_forward & (tail_km + self._km <= head_km * (1 + TIE_TOLERANCE))
        source, arcs = np.nonzero(is_shortest)
        starts = source * len(self.ids) + self._tail[arcs]
        ends = starts + self._step[arcs]
        out_degree = np.bincount(starts, minlength=km.size)
        arc_offsets = np.cumsum(out_degree) - out_degree
        in_degree = np.bincount(ends, minlength=km.size)

        path_counts = np.zeros(km.size)
        scratch = np.empty(km.size, dtype=np.int64)
        frontier, levels = self._entries(sources), []
        path_counts[frontier] = 1
        while len(frontier):
            _, outgoing = expand_runs(arc_offsets[frontier], out_degree[frontier])
            start, end = starts[outgoing], ends[outgoing]
            np.add.at(path_counts, end, path_counts[start])
            np.subtract.at(in_degree, end, 1)
            levels.append((start, end, arcs[outgoing]))
            frontier = _deduplicate_entries(end[in_degree[end] == 0], scratch)
        return path_counts, levels

    def _entries(self, sources: np.ndarray) -> np.ndarray:
        return np.arange(len(sources)) * len(self.ids) + sources

    def _leaving(
        self, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start entry, end entry and index of each outgoing arc of ``entries``."""
        node = entries % len(self.ids)
        entry_idx, arc = expand_runs(self.first_arc[node], self._degree[node])
        start = entries[entry_idx]
        return start, start + self._step[arc], arc


def _deduplicate_entries(entries: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    positions = np.arange(len(entries))
    scratch[entries] = positions
    return entries[scratch[entries] == positions]


def expand_runs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand runs of consecutive indices, returning each element's run ID and index."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_ids,
        np.arange(len(run_ids)) + (starts - np.cumsum(sizes) + sizes)[run_ids],
    )
