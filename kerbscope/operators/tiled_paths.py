"""Distributed shortest paths on a partitioned graph, for graphs too large for one task.

Nodes are partitioned spatially into equal-sized tiles. In each superstep, every tile that received
messages (rows flagged ``is_offer``) extends those paths to local convergence, then sends the paths
that cross its boundary to neighbouring tiles. The number of supersteps therefore depends on the
tiles a path crosses rather than its hop count, and a superstep only shuffles active tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import bloom_semi_join, lookup_join
from kerbscope.operators.ordering import order_groups
from kerbscope.operators.path_search import TIE_TOLERANCE
from kerbscope.operators.tile_steps import Columns, push_amounts, relax_distances
from kerbscope.session import parallelism, task_rows

# Number of superstep outputs a search accumulates before compaction starts.
_UNMERGED = 8

# Approximate number of arcs per node in a nearest-neighbour graph.
_ARCS_PER_NODE = 4

# A (source, node) pair is only a few numbers, so a task can hold more pairs than ordinary rows.
_PAIRS_PER_ROW = 8


@dataclass(frozen=True)
class TiledGraph:
    """One partitioned graph per value of ``by``. Create instances with ``partition_graph``.

    Attributes:
        arcs: ``tail``, ``head`` and ``km`` in both directions, with ``tile`` and ``head_tile``.
        nodes: Each ``node`` that has an arc, and its ``tile``.
        by: The grouping columns that identify each graph.
        tile_nodes: The maximum number of nodes per tile.
    """

    arcs: DataFrame
    nodes: DataFrame
    by: Sequence[str]
    tile_nodes: int

    def distances(self, sources: DataFrame) -> DataFrame:
        """Return ``km`` and ``hops`` from each ``source`` to each reachable ``node``.

        ``sources`` is a subset of ``nodes``. Each superstep writes a delta of improved rows only.
        Deltas of similar size are compacted, which keeps the number of tables small and rewrites
        each row only a logarithmic number of times.
        """
        keys = [*self.by, "source", "node", "tile"]

        def union_state(*deltas: DataFrame) -> DataFrame:
            return reduce(DataFrame.union, deltas).where("NOT is_offer")

        def compact(*deltas: DataFrame) -> DataFrame:
            best = aggregate(
                union_state(*deltas), [*keys, "is_offer"], best="min(struct(km, hops))"
            )
            return materialise(best.select(*keys, "is_offer", "best.*"))

        sources = materialise(sources)
        latest = assign(self._as_offers(sources), km="0D", hops="0")
        deltas, num_updates = [], row_count(sources)
        while num_updates:
            messages = latest.where("is_offer")
            known = messages.union(union_state(*deltas)) if deltas else messages
            size = sum(map(row_count, [self.arcs, *deltas]))
            latest = self._round(
                relax_distances, self.arcs, known, row_count(sources), size
            )
            if num_updates := row_count(latest):
                deltas.append(latest)
            while len(deltas) > _UNMERGED and row_count(deltas[-2]) <= 2 * row_count(
                deltas[-1]
            ):
                deltas[-2:] = [compact(*deltas[-2:])]
        return compact(latest, *deltas)

    def shortest_arcs(self, distances: DataFrame) -> DataFrame:
        """Return the arcs of the shortest-path DAG for each source in ``distances``."""

        def select_endpoint(endpoint: str) -> DataFrame:
            renamed = (
                f"node AS {endpoint}",
                f"km AS {endpoint}_km",
                f"hops AS {endpoint}_hops",
            )
            return distances.selectExpr(*self.by, "source", *renamed)

        return (
            self.arcs.join(select_endpoint("tail"), [*self.by, "tail"])
            .join(select_endpoint("head"), [*self.by, "source", "head"])
            .where(f"tail_km + km <= head_km * (1 + {TIE_TOLERANCE})")
            .where("tail_km < head_km OR tail_km = head_km AND tail_hops < head_hops")
        )

    def flows(self, sources: DataFrame) -> DataFrame:
        """Return the total ``flow`` and ``transit`` flow of shortest paths per source and arc.

        Transit flow excludes paths that start on the arc. An arc's flow is the path count at its
        tail times the path weights (``1 / path count``) accumulated backwards to its head.
        """
        sources = materialise(sources)
        keys = [*self.by, "source"]
        links = self.shortest_arcs(self.distances(sources))
        links = materialise(links.select("source", *self.arcs.columns))
        reversed_columns = (
            "head AS tail",
            "tail AS head",
            "head_tile AS tile",
            "tile AS head_tile",
        )

        row_counts = row_count(sources), row_count(links)
        path_counts = self._spread(
            assign(self._as_offers(sources), amount="1D"), links, *row_counts
        )
        weights = assign(path_counts, is_offer="true", amount="1 / amount")
        downstream = self._spread(
            weights, links.selectExpr(*keys, *reversed_columns), *row_counts
        )
        return (
            links.join(
                path_counts.selectExpr(*keys, "node AS tail", "amount AS paths"),
                [*keys, "tail"],
            )
            .join(
                downstream.selectExpr(*keys, "node AS head", "amount AS ahead"),
                [*keys, "head"],
            )
            .selectExpr(
                *self.by,
                "tail",
                "head",
                "km",
                "paths * ahead AS flow",
                "IF(tail = source, 0, paths * ahead) AS transit",
            )
        )

    def _as_offers(self, sources: DataFrame) -> DataFrame:
        return sources.selectExpr(
            *self.by, "node AS source", "node", "tile", "true AS is_offer"
        )

    def _spread(
        self, messages: DataFrame, links: DataFrame, sources: int, size: int
    ) -> DataFrame:
        """Sum each node's own ``amount`` and those propagated along ``links``, once per path."""
        deltas = [self._round(push_amounts, links, messages, sources, size)]
        while row_count(deltas[-1]):
            pending = deltas[-1].where("is_offer")
            deltas.append(self._round(push_amounts, links, pending, sources, size))
        received = reduce(DataFrame.union, deltas).where("NOT is_offer")
        return materialise(
            aggregate(received, messages.columns[:-1], amount="sum(amount)")
        )

    def _round(
        self,
        step: Callable[[int, pa.Table, pa.Table], Columns],
        links: DataFrame,
        entries: DataFrame,
        sources: int,
        size: int,
    ) -> DataFrame:
        """Run one superstep on each tile with messages, in blocks of sources that fit a task."""
        by = list(self.by)
        limit = task_rows(links.sparkSession)
        num_blocks = max(
            1, math.ceil(sources * self.tile_nodes / (_PAIRS_PER_ROW * limit))
        )
        source_block = f"pmod(hash(source), {num_blocks})"
        keys = [*by, "tile", "block"]
        all_blocks = f"explode(sequence(0, {num_blocks - 1}))"
        sides = [
            assign(
                links, block=source_block if "source" in links.columns else all_blocks
            ),
            assign(entries, block=source_block),
        ]
        if size > limit:
            messages = sides[1].where("is_offer")
            key_hash = f"xxhash64({', '.join(keys)})"
            sides = [bloom_semi_join(side, messages, key_hash) for side in sides]

        def process_tile(tile_links: pa.Table, tile_entries: pa.Table) -> pa.Table:
            tile_entries = tile_entries.drop_columns("block")
            if not tile_entries["is_offer"].to_numpy().any():
                return tile_entries[:0]
            result = step(tile_entries["tile"][0].as_py(), tile_links, tile_entries)
            first_row = np.zeros(len(result["node"]), dtype=np.int64)
            return pa.table(
                {**{name: tile_entries[name].take(first_row) for name in by}, **result}
            )

        # Both sides derive from the arcs, so re-alias their columns to avoid self-join ambiguity.
        link_groups, entry_groups = (
            side.toDF(*side.columns).groupBy(*keys) for side in sides
        )
        return materialise(
            link_groups.cogroup(entry_groups).applyInArrow(
                process_tile, entries.schema.toNullable()
            )
        )


def partition_graph(
    arcs: DataFrame, by: Sequence[str], places: DataFrame | None = None
) -> TiledGraph:
    """Partition graphs into one tile per core, or more if a tile would not fit in a task.

    ``places`` maps each ``node`` to a locality-preserving sort key, ``place``, such as its position
    on a space-filling curve. Without it, nodes are sorted by ID. The order affects the number of
    supersteps, but never the result.
    """
    spark = arcs.sparkSession
    node_keys = [*by, "node"]
    nodes = arcs.selectExpr(*by, "tail AS node").distinct()
    if places is not None:
        nodes = nodes.join(places.select(*node_keys, "place"), node_keys, "left")
    nodes = materialise(nodes)
    num_nodes = row_count(nodes)
    sort_keys = ["node"] if places is None else ["place", "node"]
    tile_size = max(
        1,
        min(
            task_rows(spark) // _ARCS_PER_NODE,
            math.ceil(num_nodes / parallelism(spark)),
        ),
    )
    numbered = order_groups(nodes, by, sort_keys, num_nodes).numbered("number").result()
    nodes = materialise(
        numbered.selectExpr(*node_keys, f"(number - 1) DIV {tile_size} AS tile")
    )
    arcs = arcs.select(*by, "tail", "head", "km")
    for endpoint, tile_column in (("tail", "tile"), ("head", "head_tile")):
        tile_lookup = nodes.selectExpr(
            *by, f"node AS {endpoint}", f"tile AS {tile_column}"
        )
        arcs = lookup_join(arcs, tile_lookup, [*by, endpoint], rows=num_nodes)
    return TiledGraph(materialise(arcs), nodes, by, tile_size)
