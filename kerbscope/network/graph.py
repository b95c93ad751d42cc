"""Build the hotspot graph and compute its connected components and shortest paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.functions.geo import haversine_km, z_order
from kerbscope.hotspots.clustering import compute_mean_centroid
from kerbscope.operators.components import connected_components
from kerbscope.operators.frames import (
    aggregate,
    materialise,
    row_count,
    top_rows,
    with_scalars,
)
from kerbscope.operators.joins import lookup_join, with_group_aggregates
from kerbscope.operators.nearest import knn_join
from kerbscope.operators.shortest_paths import single_source_shortest_paths
from kerbscope.settings import DEFAULTS, Settings


def spatial_sort_keys(hotspots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each hotspot as a ``node`` with its Z-order index in ``place``."""
    z_index = z_order("centroid_lat", "centroid_lon")
    return hotspots.selectExpr(*by, "cluster_id AS node", f"{z_index} AS place")


def hotspot_neighbours(
    hotspots: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each hotspot ``src`` with its k nearest ``dst`` at any distance, ranked from 1."""
    hotspots = materialise(hotspots)
    points = hotspots.selectExpr(
        *by,
        "cluster_id AS src",
        "centroid_lat AS latitude",
        "centroid_lon AS longitude",
    )
    return knn_join(points, settings.graph_neighbours, by, row_count(hotspots))


def hotspot_graph(
    hotspots: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Return one edge, lower id first, wherever either hotspot is among the other's k nearest."""
    edges = hotspot_neighbours(hotspots, settings, by).selectExpr(
        *by, "least(src, dst) AS src", "greatest(src, dst) AS dst", "distance_km"
    )
    return aggregate(edges, [*by, "src", "dst"], distance_km="min(distance_km)")


def hotspot_components(hotspots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each hotspot's degree and its connected component's lowest id, size and event count."""
    hotspots = materialise(hotspots)
    edges = materialise(edges)
    num_nodes = row_count(hotspots)
    components = connected_components(edges, rows=row_count(edges))
    endpoints = edges.selectExpr("explode(array(src, dst)) AS node")

    nodes = hotspots.selectExpr("cluster_id AS node", "point_count")
    for lookup in (components, aggregate(endpoints, ["node"], degree="count(*)")):
        nodes = lookup_join(nodes, lookup, ["node"], "left", num_nodes)
    node_stats = with_group_aggregates(
        nodes.selectExpr("*", "coalesce(component, node) AS component_id"),
        ["component_id"],
        num_nodes,
        component_hotspots="count(*)",
        component_events="sum(point_count)",
    )
    return node_stats.selectExpr(
        "node AS cluster_id",
        "component_id",
        "component_hotspots",
        "component_events",
        "coalesce(degree, 0) AS degree",
    )


def depot_network_distances(hotspots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return shortest paths from the hotspot nearest the depot, with nulls where unreachable."""
    hotspots = materialise(hotspots)
    depot_distance = haversine_km(
        "depot_lat", "depot_lon", "centroid_lat", "centroid_lon"
    )
    with_depot = with_scalars(hotspots, compute_mean_centroid(hotspots, "depot"))
    nearest = top_rows(with_depot, [depot_distance, "cluster_id"], 1).first()
    source_id = nearest.cluster_id if nearest else 0

    nodes = hotspots.selectExpr("cluster_id AS node")
    paths = single_source_shortest_paths(edges, source_id, spatial_sort_keys(hotspots))
    node_paths = lookup_join(nodes, paths, ["node"], "left", row_count(hotspots))
    return node_paths.selectExpr(
        "node AS cluster_id",
        f"IF(node = {source_id}, 0D, km) AS network_km",
        f"IF(node = {source_id}, 0, hops) AS hops",
        "previous AS previous_cluster_id",
    )
