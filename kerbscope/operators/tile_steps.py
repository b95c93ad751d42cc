"""Task-local graph algorithms that run to convergence within one tile (graph partition).

Both steps return ``source``, ``node``, the node's ``tile`` and the computed values. Rows for nodes
in other tiles are flagged ``is_offer``: messages that those tiles process in the next superstep.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kerbscope.operators.path_search import expand_runs

Columns = dict[str, np.ndarray]

_BY_SOURCE_AND_TAIL = [("source", "ascending"), ("tail", "ascending")]


def relax_distances(tile: int, arcs: pa.Table, known: pa.Table) -> Columns:
    """Relax arcs starting from the messages in ``known``; return the improved ``km`` and ``hops``.

    ``arcs`` holds all outgoing arcs of the tile's nodes. Paths are compared by length, then by
    hop count.
    """
    arcs = _columns(arcs.sort_by("tail"))
    offers, existing = (
        known.filter(known["is_offer"].to_numpy() == flag) for flag in (True, False)
    )
    nodes = np.union1d(arcs["tail"], arcs["head"])
    sources = np.unique(offers["source"])
    tail, head = (
        np.searchsorted(nodes, arcs[endpoint]) for endpoint in ("tail", "head")
    )
    km = np.full(len(sources) * len(nodes), np.inf)
    hops = np.zeros(len(km), dtype=np.int32)
    is_changed = np.zeros(len(km), dtype=bool)

    def relax(
        entries: np.ndarray, new_km: np.ndarray, new_hops: np.ndarray
    ) -> np.ndarray:
        wins_tie = (new_km == km[entries]) & (new_hops < hops[entries])
        better = np.flatnonzero((new_km < km[entries]) | wins_tie)
        better = better[np.lexsort((new_hops[better], new_km[better]))]
        improved, best = np.unique(entries[better], return_index=True)
        km[improved], hops[improved] = new_km[better[best]], new_hops[better[best]]
        return improved

    def merge_paths(paths: pa.Table) -> np.ndarray:
        columns = _columns(paths.filter(np.isin(paths["source"], sources)))
        offsets = np.searchsorted(sources, columns["source"]) * len(nodes)
        return relax(
            offsets + np.searchsorted(nodes, columns["node"]),
            columns["km"],
            columns["hops"],
        )

    merge_paths(existing)
    frontier = merge_paths(offers)
    while len(frontier):
        is_changed[frontier] = True
        frontier_idx, arc = _leaving(tail, frontier % len(nodes))
        start = frontier[frontier_idx]
        end = start + head[arc] - tail[arc]
        frontier = relax(end, km[start] + arcs["km"][arc], hops[start] + 1)

    tiles = np.full(len(nodes), tile)
    tiles[head] = arcs["head_tile"]
    source, node = np.divmod(np.flatnonzero(is_changed), len(nodes))
    updates = {"km": km[is_changed], "hops": hops[is_changed]}
    return _rows(sources[source], nodes[node], tiles[node], tile) | updates


def push_amounts(tile: int, links: pa.Table, offers: pa.Table) -> Columns:
    """Propagate ``offers`` along the acyclic ``links`` and return the total ``amount`` per node.

    Each link belongs to one ``source``. The full amount is sent along every outgoing link.
    """
    links = _columns(links.sort_by(_BY_SOURCE_AND_TAIL))
    offers = _columns(offers)
    sources = np.union1d(links["source"], offers["source"])
    nodes = np.unique(np.concatenate([links["tail"], links["head"], offers["node"]]))

    def to_entries(columns: Columns, node_column: str) -> np.ndarray:
        offsets = np.searchsorted(sources, columns["source"]) * len(nodes)
        return offsets + np.searchsorted(nodes, columns[node_column])

    tail = to_entries(links, "tail")
    head = to_entries(links, "head")
    total = np.zeros(len(sources) * len(nodes))
    targets = to_entries(offers, "node")
    amounts = offers["amount"]
    while len(targets):
        frontier, inverse = np.unique(targets, return_inverse=True)
        inflow = np.bincount(inverse, amounts)
        total[frontier] += inflow
        frontier_idx, link = _leaving(tail, frontier)
        targets = head[link]
        amounts = inflow[frontier_idx]

    tiles = np.full(len(nodes), tile)
    tiles[head % len(nodes)] = links["head_tile"]
    source, node = np.divmod(np.flatnonzero(total), len(nodes))
    return _rows(sources[source], nodes[node], tiles[node], tile) | {
        "amount": total[total != 0]
    }


def _leaving(tails: np.ndarray, frontier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the frontier index and arc index of each outgoing arc. ``tails`` must be sorted."""
    start, stop = (np.searchsorted(tails, frontier, side) for side in ("left", "right"))
    return expand_runs(start, stop - start)


def _columns(table: pa.Table) -> Columns:
    return {name: table[name].to_numpy() for name in table.column_names}


def _rows(
    source: np.ndarray, node: np.ndarray, tiles: np.ndarray, current_tile: int
) -> Columns:
    return {
        "source": source,
        "node": node,
        "tile": tiles,
        "is_offer": tiles != current_tile,
    }
