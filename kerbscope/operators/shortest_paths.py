"""Shortest paths and betweenness on undirected graphs of ``src``, ``dst`` and ``distance_km``.

The cost is quadratic in the node count while the graph size is only linear, so the work is
partitioned by source node: each task searches from its own sources on a replica of the graph. A
graph above the broadcast limit is never replicated; it is partitioned into tiles and searched in
bounded batches of sources. A single-source search cannot be partitioned by source, so it always
uses tiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join, with_group_aggregates
from kerbscope.operators.path_search import Arcs
from kerbscope.operators.tiled_paths import partition_graph
from kerbscope.session import broadcast_rows, parallelism, path_rows

# Work per task, in sources times edges: the minimum that justifies a task, and the target maximum.
_MIN_TASK_WORK = 200_000
_MAX_TASK_WORK = 50_000_000


def node_betweenness(
    nodes: DataFrame,
    edges: DataFrame,
    by: Sequence[str],
    max_nodes: int,
    sources: DataFrame | None = None,
    places: DataFrame | None = None,
) -> DataFrame:
    """Add ``betweenness`` to a table of at most ``max_nodes`` nodes, identified by ``node``.

    Betweenness is the fraction of shortest paths between other nodes that pass through the node,
    normalised over all ordered pairs, connected or not. If ``sources`` (a table of ``node``) is
    given, only paths starting at those nodes are counted. See ``partition_graph`` for ``places``,
    which has the same meaning throughout this module.
    """
    transit = _arc_flows(edges, by, sources, places).withColumnRenamed("tail", "node")
    transit = aggregate(transit, [*by, "node"], _transit="sum(transit)")
    joined = lookup_join(nodes, transit, [*by, "node"], "left", max_nodes)
    with_counts = with_group_aggregates(joined, by, max_nodes, _nodes="count(*)")
    betweenness = "coalesce(try_divide(_transit, (_nodes - 1D) * (_nodes - 2)), 0D)"
    return with_counts.selectExpr(*nodes.columns, f"{betweenness} AS betweenness")


def edge_betweenness(
    edges: DataFrame, num_nodes: int, places: DataFrame | None = None
) -> DataFrame:
    """Return each edge with the fraction of shortest paths among ``num_nodes`` nodes using it."""
    flows = _arc_flows(edges, (), None, places).selectExpr(
        "least(tail, head) AS src",
        "greatest(tail, head) AS dst",
        "km AS distance_km",
        "flow",
    )
    num_pairs = max(num_nodes * (num_nodes - 1), 1)
    return aggregate(
        flows,
        ["src", "dst", "distance_km"],
        edge_betweenness=f"sum(flow) / {num_pairs}",
    )


def single_source_shortest_paths(
    edges: DataFrame, origin: int, places: DataFrame | None = None
) -> DataFrame:
    """Return ``node``, ``km``, ``hops`` and ``previous`` for other nodes reachable from ``origin``.

    Ties are broken by the fewest edges, then by the lowest ``previous``.
    """
    graph = partition_graph(_to_bidirectional_arcs(materialise(edges), ()), (), places)
    distances = graph.distances(graph.nodes.where(f"node = {origin}"))
    return aggregate(
        graph.shortest_arcs(distances).withColumnRenamed("head", "node"),
        ["node"],
        km="min(head_km)",
        hops="min(head_hops)",
        previous="min_by(tail, struct(tail_hops, tail))",
    )


def _to_bidirectional_arcs(edges: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    endpoints = (
        "stack(2, bigint(src), bigint(dst), bigint(dst), bigint(src)) AS (tail, head)"
    )
    return edges.selectExpr(*extra_columns, endpoints, "distance_km AS km")


def _arc_flows(
    edges: DataFrame,
    by: Sequence[str],
    sources: DataFrame | None,
    places: DataFrame | None,
) -> DataFrame:
    """Return partial sums per arc: total ``flow``, and ``transit`` for paths not starting on it."""
    edges = materialise(edges)
    num_edges = row_count(edges)
    limit = broadcast_rows(edges.sparkSession)
    if by:
        edges = with_group_aggregates(edges, by, num_edges, _edges="count(*)")
    else:
        edges = assign(edges, _edges=f"{num_edges}L")
    arcs = _to_bidirectional_arcs(edges, [*by, "_edges"])
    if sources is None:
        arcs = assign(arcs, is_source="true")
        max_sources = 2 * num_edges
    else:
        sources = materialise(
            sources.selectExpr(*by, "node AS tail", "true AS is_source")
        )
        arcs = lookup_join(arcs, sources, [*by, "tail"], "left").fillna(
            {"is_source": False}
        )
        max_sources = row_count(sources)

    if num_edges <= limit:
        return _arc_flows_by_source_block(arcs, by, num_edges, max_sources)
    small_graph_flows = _arc_flows_by_source_block(
        arcs.where(f"_edges <= {limit}"), by, num_edges, min(max_sources, limit)
    )
    return small_graph_flows.unionByName(
        _arc_flows_by_tile(arcs.where(f"_edges > {limit}"), by, places)
    )


def _arc_flows_by_source_block(
    arcs: DataFrame, by: Sequence[str], num_edges: int, max_sources: int
) -> DataFrame:
    """Compute flows with each graph's sources split into blocks by cost, at most one per task."""
    by, num_cores = list(by), parallelism(arcs.sparkSession)
    # A nearest-neighbour graph has at most half as many nodes as edges.
    cost = f"_edges * least(_edges / 2, {max_sources})"
    min_blocks = f"least(ceil({cost} / {_MIN_TASK_WORK}), {num_cores})"
    max_blocks = math.ceil(num_edges * min(num_edges / 2, max_sources) / _MAX_TASK_WORK)
    num_tasks = min(max(num_cores, max_blocks), 16 * num_cores)
    num_blocks = f"least(greatest(ceil({cost} / {_MAX_TASK_WORK}), {min_blocks}, 1), {num_tasks})"
    replicas = assign(
        assign(arcs, _blocks=num_blocks), _block="explode(sequence(0, _blocks - 1))"
    )
    replicas = assign(
        replicas,
        _task=f"int(pmod(hash({', '.join(['0', *by])}) + _block, {num_tasks}))",
    )

    def compute_block_flows(block: pa.Table) -> pa.Table:
        block, graph, sources = _build_block_graph(block)
        block_sources = sources[
            block["_block"][0].as_py() :: block["_blocks"][0].as_py()
        ]
        flow, transit = graph.flows(block_sources)
        columns = {name: block[name] for name in [*by, "tail", "head", "km"]}
        return pa.table({**columns, "flow": flow, "transit": transit})

    types = dict(arcs.dtypes)
    schema = [f"{name} {types[name]}" for name in [*by, "tail", "head", "km"]]
    # Explicit partition IDs stop Spark from coalescing blocks that are small but slow to process.
    grouped = replicas.repartitionById(num_tasks, "_task").groupBy(
        "_task", *by, "_block"
    )
    return grouped.applyInArrow(
        compute_block_flows, ", ".join([*schema, "flow double, transit double"])
    )


def _build_block_graph(block: pa.Table) -> tuple[pa.Table, Arcs, np.ndarray]:
    """Return the sorted arcs, the graph built from them, and the indices of its source nodes."""
    block = block.sort_by([("tail", "ascending"), ("head", "ascending")])
    graph = Arcs(*(block[name].to_numpy() for name in ("tail", "head", "km")))
    return block, graph, np.flatnonzero(block["is_source"].to_numpy()[graph.first_arc])


def _arc_flows_by_tile(
    arcs: DataFrame, by: Sequence[str], places: DataFrame | None
) -> DataFrame:
    """Sum flows over batches of sources, sized to keep each search within ``path_rows``."""
    arcs = materialise(arcs)
    arc_keys = [*by, "tail", "head", "km"]
    nodes = aggregate(
        assign(arcs, node="tail"), [*by, "node"], is_source="any(is_source)"
    )
    pair_counts = aggregate(nodes, by, pairs="count(*) * double(count_if(is_source))")
    num_pairs = aggregate(pair_counts, pairs="coalesce(sum(pairs), 0D)").first().pairs
    num_batches = math.ceil(num_pairs / path_rows(arcs.sparkSession))
    graph = partition_graph(arcs, by, places)
    sources = graph.nodes.join(nodes.where("is_source"), [*by, "node"], "semi")
    flows = arcs.selectExpr(*arc_keys, "0D AS flow", "0D AS transit")
    for batch in range(num_batches):
        batch_sources = sources.where(f"pmod(xxhash64(node), {num_batches}) = {batch}")
        combined = flows.unionByName(graph.flows(batch_sources))
        flows = materialise(
            aggregate(combined, arc_keys, flow="sum(flow)", transit="sum(transit)")
        )
    return flows
