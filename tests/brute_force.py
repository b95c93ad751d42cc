"""Brute-force reference implementations for testing the spatial and graph operators."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import pairwise
from statistics import fmean

from tests.helpers import haversine

LatLon = tuple[float, float]


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def dbscan(points: Sequence[LatLon], eps_km: float, min_samples: int) -> list[int]:
    """Return each point's cluster label, or -1 for noise."""
    adjacency = [
        [j for j, b in enumerate(points) if haversine(a, b) <= eps_km] for a in points
    ]
    cores = {
        i for i, neighbours in enumerate(adjacency) if len(neighbours) >= min_samples
    }
    roots = components((i, j) for i in cores for j in adjacency[i] if j in cores)
    labels = {root: label for label, root in enumerate(sorted(set(roots.values())))}
    return [
        min((labels[roots[j]] for j in neighbours if j in cores), default=-1)
        for neighbours in adjacency
    ]


def shortest_paths(
    edges: Iterable[tuple[int, int, float]],
) -> dict[tuple[int, int], list[tuple]]:
    """Return all shortest paths between each pair of connected nodes, by exhaustive search."""
    edge_lengths = {pair: km for a, b, km in edges for pair in ((a, b), (b, a))}
    stack = [((a,), 0.0) for a in {a for a, _ in edge_lengths}]
    paths_by_pair = {}
    while stack:
        path, km = stack.pop()
        if len(path) > 1:
            paths_by_pair.setdefault((path[0], path[-1]), []).append((km, path))
        stack += [
            ((*path, b), km + edge_km)
            for (a, b), edge_km in edge_lengths.items()
            if a == path[-1] and b not in path
        ]
    return {
        pair: [path for km, path in paths if km == min(paths)[0]]
        for pair, paths in paths_by_pair.items()
    }


def betweenness_centrality(
    edges: Iterable[tuple[int, int, float]],
) -> tuple[Counter, Counter]:
    """Return node and edge betweenness, weighting tied shortest paths equally."""
    node_scores, edge_scores = Counter(), Counter()
    for paths in shortest_paths(edges).values():
        for path in paths:
            node_scores.update(dict.fromkeys(path[1:-1], 1 / len(paths)))
            edge_scores.update(
                {tuple(sorted(edge)): 1 / len(paths) for edge in pairwise(path)}
            )
    return node_scores, edge_scores


def silhouettes(clusters: Mapping[int, Sequence[LatLon]]) -> list[float]:
    """Return the silhouette score of every point, in cluster order."""
    scores = []
    for label, points in clusters.items():
        for point in points:
            other_clusters = (
                members
                for other_label, members in clusters.items()
                if other_label != label
            )
            b = min(
                fmean(math.dist(point, member) for member in members)
                for members in other_clusters
            )
            a = sum(math.dist(point, member) for member in points) / max(
                len(points) - 1, 1
            )
            scores.append((b - a) / max(a, b) if len(points) > 1 else 0.0)
    return scores


def route_length(stops: Sequence[LatLon]) -> float:
    """Return the length in kilometres of the route that visits ``stops`` in order."""
    return sum(haversine(a, b, 6371.0) for a, b in pairwise(stops))


def best_two_opt_saving(stops: Sequence[LatLon]) -> float:
    """Return the largest distance saved by a single 2-opt reversal, keeping the first stop fixed."""
    segments = (
        (i, j) for i in range(1, len(stops)) for j in range(i + 2, len(stops) + 1)
    )
    lengths = (
        route_length([*stops[:i], *stops[i:j][::-1], *stops[j:]]) for i, j in segments
    )
    return route_length(stops) - min(lengths, default=math.inf)
