"""Connected components by repeated local contraction.

Each task contracts the components of its own edge partition. The much smaller contracted graph is
processed recursively until it fits in one task (Łącki, Mirrokni and Włodarczyk,
"Connected components at scale via local contractions", 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbscope.operators.frames import aggregate, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.session import task_rows


def connected_components(
    edges: DataFrame, by: Sequence[str] = (), rows: int | None = None
) -> DataFrame:
    """Return each ``node`` of the ``src``-``dst`` edges with its ``component`` (smallest node id).

    Edges are undirected and may include duplicates and self-loops. Node ids may be numeric or
    strings; neither they nor the ``by`` columns may be null.
    """
    edges = edges.select(*by, "src", "dst")
    max_task_rows = task_rows(edges.sparkSession)
    if rows is None or rows > max_task_rows:
        edges = materialise(edges)
        rows = row_count(edges)
    if rows <= max_task_rows:
        return _merge_in_partitions(edges.coalesce(1), by)

    labels = _contract(edges, by, rows, depth=0)
    min_nodes = aggregate(labels, [*by, "label"], component="min(node)")
    return lookup_join(labels, min_nodes, [*by, "label"]).select(
        *by, "node", "component"
    )


def _contract(edges: DataFrame, by: Sequence[str], rows: int, depth: int) -> DataFrame:
    """Contract the graph recursively, giving each ``node`` a ``label`` unique to its component."""
    max_task_rows = task_rows(edges.sparkSession)
    if rows <= max_task_rows:
        components = _merge_in_partitions(edges.coalesce(1), by)
        return materialise(components.withColumnRenamed("component", "label"))

    # Range partitioning co-locates nearby ids and splits a high-degree node's edges evenly.
    directed_edges = edges.selectExpr(*by, "stack(2, src, dst, dst, src) AS (src, dst)")
    partitioned = directed_edges.repartitionByRange(
        math.ceil(2 * rows / max_task_rows), *by, "src", "dst"
    )
    # A node in several partitions picks a pseudo-random component, so long chains also shrink fast.
    label_expr = f"min_by(component, xxhash64(component, {depth}))"
    labels = materialise(
        aggregate(
            _merge_in_partitions(partitioned, by), [*by, "node"], label=label_expr
        )
    )

    for endpoint in ("src", "dst"):
        label_lookup = labels.withColumnRenamed("node", endpoint)
        edges = lookup_join(
            edges, label_lookup, [*by, endpoint], rows=row_count(labels)
        )
        edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
    contracted_edges = edges.where("src != dst").selectExpr(
        *by, "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    contracted_edges = materialise(contracted_edges.distinct())
    if row_count(contracted_edges) == 0:
        return labels

    parent_labels = _contract(
        contracted_edges, by, row_count(contracted_edges), depth + 1
    )
    label_lookup = parent_labels.selectExpr(*by, "node AS label", "label AS coarser")
    joined = lookup_join(
        labels, label_lookup, [*by, "label"], "left", row_count(parent_labels)
    )
    return materialise(
        joined.selectExpr(*by, "node", "coalesce(coarser, label) AS label")
    )


def _merge_in_partitions(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute connected components independently within each partition."""
    by = list(by)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = [batch for batch in batches if batch.num_rows]
        if not non_empty_batches:
            return
        table = pa.Table.from_batches(non_empty_batches)
        endpoints = pa.concat_tables(
            pa.table([*table.select(by).columns, table[endpoint]], names=[*by, "node"])
            for endpoint in ("src", "dst")
        )
        node_ids, first_indices = _dense_rank_rows(endpoints)
        nodes = endpoints.take(first_indices)
        roots = label_components(len(nodes), *np.split(node_ids, 2))
        yield from nodes.append_column(
            "component", nodes["node"].take(roots)
        ).to_batches()

    dtypes = dict(edges.dtypes)
    fields = [
        *((name, dtypes[name]) for name in by),
        ("node", dtypes["src"]),
        ("component", dtypes["src"]),
    ]
    return edges.mapInArrow(
        label_partition, ", ".join(f"{name} {dtype}" for name, dtype in fields)
    )


def _dense_rank_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's zero-based dense rank and the index of each rank's first occurrence."""
    row_ranks = np.zeros(len(table), dtype=np.int64)
    for column in table.columns:
        column_ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        combined = row_ranks * (len(table) + 1) + column_ranks
        _, first_indices, row_ranks = np.unique(
            combined, return_index=True, return_inverse=True
        )
    return row_ranks, first_indices


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes numbered from 0."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
