"""Join-based DBSCAN (Ester, Kriegel, Sander and Xu, 1996) with deterministic cluster ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.operators.components import connected_components
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.ordering import order_groups
from kerbscope.operators.radius_join import radius_join

NOISE = -1


def dbscan(
    points: DataFrame,
    id_expr: str,
    eps_km: float,
    min_samples: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Cluster geographic points, adding ``neighbour_count``, ``is_core`` and ``cluster_id``.

    ``points`` must have ``latitude`` and ``longitude``, and ``id_expr`` must be unique within
    each group. See ``label_by_density`` for the clustering rules.
    """
    points = materialise(points)
    rows = row_count(points)
    coordinates = points.selectExpr(*by, f"{id_expr} AS node", "latitude", "longitude")
    neighbours = radius_join(coordinates, eps_km, by, rows)
    pairs = neighbours.selectExpr(*by, "src_node AS src", "dst_node AS dst")
    labels = label_by_density(pairs, min_samples, by, rows)
    labelled = lookup_join(
        assign(points, node=id_expr), labels, [*by, "node"], rows=rows
    )
    return labelled.select(*points.columns, "neighbour_count", "is_core", "cluster_id")


def label_by_density(
    pairs: DataFrame, min_samples: int | str, by: Sequence[str], rows: int
) -> DataFrame:
    """Return ``node``, ``neighbour_count``, ``is_core`` and ``cluster_id`` for each node.

    ``pairs`` must hold ``src``-``dst`` edges in both directions, plus a self-loop for each node.
    ``rows`` is an upper bound on the node count. A node with at least ``min_samples`` neighbours
    (a number or one of the ``by`` columns) is a core node. Connected core nodes form clusters,
    numbered from 0 in order of their smallest core node. Any other node gets the lowest cluster
    id among its core neighbours, or ``NOISE`` if it has none.
    """
    # One shuffle yields both the degrees and the adjacency lists, which the radius keeps short.
    nodes = aggregate(pairs, [*by, "dst"], neighbours="collect_list(src)")
    nodes = assign(nodes, neighbour_count="bigint(size(neighbours))")
    nodes = materialise(assign(nodes, is_core=f"neighbour_count >= {min_samples}"))

    core_nodes = nodes.where("is_core")
    edges = assign(core_nodes, src="explode(neighbours)").where("src <= dst")
    edges = lookup_join(
        edges, core_nodes.selectExpr(*by, "dst AS src"), [*by, "src"], "semi", rows
    )
    # Each cluster's smallest node sorts first, so a running count of those gives the cluster id.
    core_labels = (
        order_groups(connected_components(edges, by), by, ["component", "node"], rows)
        .running_sums(clusters_so_far="CAST(node = component AS INT)")
        .result()
        .selectExpr(*by, "node AS src", "clusters_so_far - 1 AS cluster_id")
    )
    candidates = assign(nodes, src="explode(IF(is_core, array(dst), neighbours))")
    return aggregate(
        lookup_join(
            candidates, core_labels, [*by, "src"], "left", rows
        ).withColumnRenamed("dst", "node"),
        [*by, "node", "neighbour_count", "is_core"],
        cluster_id=f"coalesce(min(cluster_id), {NOISE})",
    )
