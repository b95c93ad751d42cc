"""Named queries on the hotspot network, over a ``Dataset`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.network import centrality, graph
from kerbscope.plans.study import Study


def hotspot_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotspot's four nearest neighbours."""
    return graph.hotspot_neighbours(Study.of(spark, data_dir, measures=()).hotspots)


def hotspot_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected graph that links each hotspot to its nearest neighbours."""
    return Study.of(spark, data_dir, measures=()).edges


def hotspot_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's connected components. Centrality is necessarily low in small ones."""
    study = Study.of(spark, data_dir, measures=())
    return graph.hotspot_components(study.hotspots, study.edges)


def depot_network_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path through the graph from the patrol depot to every hotspot."""
    study = Study.of(spark, data_dir, measures=())
    return graph.depot_network_distances(study.hotspots, study.edges)


def hotspot_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of all shortest paths that pass through each hotspot."""
    study = Study.of(spark, data_dir, measures=())
    scored = centrality.with_centrality(study.hotspots, study.edges)
    return scored.select("cluster_id", "betweenness_centrality")


def corridor_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of all shortest paths that use each edge between two hotspots."""
    study = Study.of(spark, data_dir, measures=())
    return centrality.corridor_betweenness(study.hotspots, study.edges)


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness for the kerb-level hotspots, which are too many to compute exactly."""
    study = Study.of(spark, data_dir, measures=()).at_kerb_level()
    scored = centrality.with_estimated_centrality(study.hotspots, study.edges)
    return scored.select("cluster_id", "point_count", "betweenness_estimate")
