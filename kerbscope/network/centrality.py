"""Node and edge betweenness centrality on the hotspot graph."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.functions.literals import double
from kerbscope.network.graph import spatial_sort_keys
from kerbscope.operators.frames import assign, materialise, row_count
from kerbscope.operators.ordering import order_groups
from kerbscope.operators.shortest_paths import edge_betweenness, node_betweenness


def with_centrality(
    hotspots: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the exact ``betweenness_centrality``, 0 for a hotspot that no shortest path crosses."""
    hotspots = materialise(hotspots)
    nodes = assign(hotspots, node="cluster_id")
    sort_keys = spatial_sort_keys(hotspots, by)
    scored = node_betweenness(nodes, edges, by, row_count(hotspots), places=sort_keys)
    return scored.drop("node").withColumnRenamed(
        "betweenness", "betweenness_centrality"
    )


def required_sample_size(num_nodes: int, error: float, alpha: float) -> int:
    """Return the source count that keeps all estimates within ``error`` at confidence ``1 - alpha``.

    Uses Serfling's bound (1974) for sampling without replacement, with a union bound over all
    nodes. The result never exceeds ``num_nodes`` and grows only logarithmically with it.
    """
    if not (0 < error < 1 and 0 < alpha < 1):
        raise ValueError("The error and the risk must lie between 0 and 1.")
    num_nodes = max(num_nodes, 1)
    uncorrected_size = math.log(2 * num_nodes / alpha) / (2 * error**2)
    return min(
        num_nodes,
        math.ceil(uncorrected_size * (num_nodes + 1) / (num_nodes + uncorrected_size)),
    )


def with_estimated_centrality(
    hotspots: DataFrame, edges: DataFrame, error: float = 0.02, alpha: float = 0.05
) -> DataFrame:
    """Add ``betweenness_estimate``, extrapolated from ``required_sample_size`` source hotspots.

    The cost is nearly linear in a large network. Sources are sampled systematically along a
    space-filling curve, so every district is represented proportionally. This is deterministic and
    in practice much more accurate than the random sample the bound assumes (Brandes and Pich, 2007).
    """
    hotspots = materialise(hotspots)
    num_nodes = max(row_count(hotspots), 1)
    sample_size = required_sample_size(num_nodes, error, alpha)
    nodes = assign(hotspots, node="cluster_id")
    sort_keys = spatial_sort_keys(hotspots)
    ordered = order_groups(sort_keys, (), ["place", "node"], num_nodes)
    sources = (
        ordered.numbered("place")
        .result()
        .where(f"place * {sample_size} % {num_nodes} < {sample_size}")
    )
    scored = node_betweenness(nodes, edges, (), num_nodes, sources, sort_keys)
    estimate = f"least(betweenness * {double(num_nodes / sample_size)}, 1D)"
    return scored.selectExpr(*hotspots.columns, f"{estimate} AS betweenness_estimate")


def corridor_betweenness(hotspots: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``edge_betweenness``, the exact fraction of all shortest paths that use each edge."""
    return edge_betweenness(edges, row_count(hotspots), spatial_sort_keys(hotspots))
