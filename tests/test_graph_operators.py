"""Test connected components, shortest paths, betweenness and routing against brute force."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from kerbscope.operators import tiled_paths
from kerbscope.operators.components import connected_components
from kerbscope.operators.path_search import Arcs
from kerbscope.operators.shortest_paths import (
    edge_betweenness,
    node_betweenness,
    single_source_shortest_paths,
)
from kerbscope.operators.tours import (
    order_greedily,
    optimise_routes,
    with_leg_distances,
)
from kerbscope.session import (
    BROADCAST_ROWS_KEY,
    PATH_ROWS_KEY,
    TASK_ROWS_KEY,
    session_conf,
)
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_sorted_rows, table

EDGE_SCHEMA = "src long, dst long, distance_km double"

# A square with three equal-length paths from 0 to 3, a leaf node, and a disconnected edge.
TIED_PATH_EDGES = [
    (0, 1, 1.0),
    (1, 3, 1.0),
    (0, 2, 1.0),
    (2, 3, 1.0),
    (0, 3, 2.0),
    (3, 4, 0.5),
    (5, 6, 1.0),
]

SMALL_GRAPHS = st.dictionaries(
    st.tuples(st.integers(0, 6), st.integers(0, 6)).filter(
        lambda edge: edge[0] < edge[1]
    ),
    st.sampled_from([1.0, 2.0, 3.0]),
    min_size=1,
    max_size=12,
)


def test_connected_components_handles_chains_hubs_and_loops(spark, either_plan):
    chain = [f"c{n}" for n in range(60)]
    random.Random(0).shuffle(chain)
    graphs = {
        1: [*pairwise(chain), ("é", "z"), ("z", "é"), ("🚗", "￮"), ("self", "self")],
        2: [*(("hub", f"c{n}") for n in range(40)), ("x", "y")],
    }
    rows = [(group, *edge) for group, edges in graphs.items() for edge in edges]
    result_df = connected_components(
        table(spark, "g int, src string, dst string", rows), ["g"]
    )
    expected = [
        (g, *pair)
        for g, edges in graphs.items()
        for pair in brute_force.components(edges).items()
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_connected_components_is_empty_without_edges(spark):
    assert (
        collect_sorted_rows(connected_components(table(spark, EDGE_SCHEMA, []))) == []
    )


@settings(deadline=None, database=None)
@given(SMALL_GRAPHS)
def test_in_memory_flows_match_brute_force_with_tied_paths(edge_lengths):
    edges = [(*endpoints, km) for endpoints, km in edge_lengths.items()]
    arcs = sorted(edges + [(b, a, km) for a, b, km in edges])
    src, dst, km = map(np.array, zip(*arcs))
    graph = Arcs(src, dst, km)
    flow, transit = graph.flows(np.arange(len(graph.ids)))
    node_scores, edge_scores = brute_force.betweenness_centrality(edges)
    assert [transit[src == node].sum() for node in graph.ids] == pytest.approx(
        [node_scores[n] for n in graph.ids]
    )
    assert 2 * flow == pytest.approx(
        [edge_scores[min(a, b), max(a, b)] for a, b, _ in arcs]
    )


def test_node_betweenness_is_computed_per_group(spark, either_plan):
    node_scores, _ = brute_force.betweenness_centrality(TIED_PATH_EDGES)
    cases = {
        "path": ([(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)], [0, 2 / 3, 2 / 3, 0]),
        "square": ([(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (0, 3, 1.0)], [1 / 6] * 4),
        "detour": ([(0, 1, 1.0), (1, 2, 1.0), (0, 2, 3.0)], [0, 1, 0]),
        "inexact tie": ([(0, 1, 0.1), (1, 2, 0.2), (0, 2, 0.3)], [0, 0.5, 0]),
        "same place": ([(0, 1, 1.0), (1, 2, 0.0), (2, 3, 1.0)], [0, 2 / 3, 2 / 3, 0]),
        "islands": ([(0, 1, 1.0), (1, 2, 1.0), (3, 4, 1.0)], [0, 1 / 6, 0, 0, 0]),
        "pair": ([(0, 1, 1.0)], [0, 0]),
        "alone": ([], [0]),
        "tied": (TIED_PATH_EDGES, [node_scores[node] / 30 for node in range(7)]),
    }
    edges = table(
        spark,
        f"g string, {EDGE_SCHEMA}",
        [(g, *edge) for g, case in cases.items() for edge in case[0]],
    )
    expected = sorted(
        (g, node, value)
        for g, case in cases.items()
        for node, value in enumerate(case[1])
    )
    nodes = table(spark, "g string, node long", [row[:2] for row in expected])
    assert_rows_equal(
        collect_sorted_rows(node_betweenness(nodes, edges, ["g"], len(expected))),
        expected,
    )


def test_node_betweenness_counts_only_paths_from_given_sources(spark):
    edges = table(spark, EDGE_SCHEMA, [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)])
    nodes = spark.range(4).toDF("node")
    result_df = node_betweenness(nodes, edges, (), 4, sources=nodes.where("node = 0"))
    assert_rows_equal(
        collect_sorted_rows(result_df), [(0, 0), (1, 2 / 6), (2, 1 / 6), (3, 0)]
    )


def test_edge_betweenness_batches_sources_on_large_graphs(spark, monkeypatch):
    monkeypatch.setattr(tiled_paths, "_UNMERGED", 1)
    # The first path found from 0 to 2 is not the shortest.
    edges = [(0, 1, 1.0), (1, 2, 1.0), (0, 2, 3.0), (2, 3, 1.0)]
    _, edge_scores = brute_force.betweenness_centrality(edges)
    with session_conf(spark, {BROADCAST_ROWS_KEY: "3", PATH_ROWS_KEY: "8"}):
        actual = collect_sorted_rows(
            edge_betweenness(table(spark, EDGE_SCHEMA, edges), 4)
        )
    assert_rows_equal(
        actual, sorted((a, b, km, edge_scores[a, b] / 12) for a, b, km in edges)
    )


def test_edge_betweenness_is_split_across_tied_paths(spark, either_plan):
    _, edge_scores = brute_force.betweenness_centrality(TIED_PATH_EDGES)
    expected = sorted(
        (a, b, km, edge_scores[a, b] / 42) for a, b, km in TIED_PATH_EDGES
    )
    assert_rows_equal(
        collect_sorted_rows(
            edge_betweenness(table(spark, EDGE_SCHEMA, TIED_PATH_EDGES), 7)
        ),
        expected,
    )


def test_shortest_paths_break_ties_by_fewest_hops_then_lowest_predecessor(
    spark, either_plan
):
    edges = table(spark, EDGE_SCHEMA, [*TIED_PATH_EDGES, (1, 7, 1.0), (2, 7, 1.0)])
    expected = [
        (1, 1.0, 1, 0),
        (2, 1.0, 1, 0),
        (3, 2.0, 1, 0),
        (4, 2.5, 2, 3),
        (7, 2.0, 2, 1),
    ]
    assert collect_sorted_rows(single_source_shortest_paths(edges, 0)) == expected


def test_single_source_paths_do_not_load_graph_into_one_task(spark, monkeypatch):
    monkeypatch.setattr(
        GroupedData, "applyInArrow", lambda *_: pytest.fail("Graph gathered.")
    )
    # The first path found from 0 to 2 is not the shortest.
    edges = table(
        spark, EDGE_SCHEMA, [(0, 1, 1.0), (1, 2, 1.0), (0, 2, 3.0), (5, 6, 1.0)]
    )
    assert collect_sorted_rows(single_source_shortest_paths(edges, 0)) == [
        (1, 1.0, 1, 0),
        (2, 2.0, 2, 1),
    ]
    assert collect_sorted_rows(single_source_shortest_paths(edges, 9)) == []


def test_tiled_search_runs_one_round_per_tile_not_per_hop(spark, monkeypatch):
    ids = random.Random(0).sample(range(1000), 300)
    chain = table(
        spark, EDGE_SCHEMA, [(*endpoints, 0.5) for endpoints in pairwise(ids)]
    )
    node_positions = table(spark, "place long, node long", list(enumerate(ids)))
    original_round = tiled_paths.TiledGraph._round
    tiles_per_round = []

    def spy_round(*args):
        result_df = original_round(*args)
        tiles_per_round.append(
            {
                tile
                for (tile,) in collect_sorted_rows(
                    result_df.where("NOT is_offer"), "tile"
                )
            }
        )
        return result_df

    monkeypatch.setattr(tiled_paths.TiledGraph, "_round", spy_round)
    expected = [(ids[hops], hops / 2, hops, ids[hops - 1]) for hops in range(1, 300)]
    assert collect_sorted_rows(
        single_source_shortest_paths(chain, ids[0], node_positions)
    ) == sorted(expected)
    assert tiles_per_round == [{0}, {1}, {2}, set()]


def test_tiled_and_replicated_plans_match_on_lattice_with_ties(spark):
    rng, side = random.Random(2), 7
    horizontal = [(node, node + 1) for node in range(side * side) if (node + 1) % side]
    vertical = [(node, node + side) for node in range(side * side - side)]
    edges = table(
        spark,
        EDGE_SCHEMA,
        [
            (*endpoints, rng.choice([1.0, 1.0, 2.0]))
            for endpoints in horizontal + vertical
        ],
    )
    expected = collect_sorted_rows(edge_betweenness(edges, side * side))
    with session_conf(spark, {BROADCAST_ROWS_KEY: "3", TASK_ROWS_KEY: "52"}):
        assert_rows_equal(
            collect_sorted_rows(edge_betweenness(edges, side * side)), expected
        )


def make_routes_df(spark, stop_lists):
    stops_type = "array<struct<rank int, lat double, lon double, score double>>"
    rows = [(n, 13.0, 77.5, stops) for n, stops in enumerate(stop_lists)]
    return table(
        spark, f"n int, depot_lat double, depot_lon double, stops {stops_type}", rows
    )


def test_greedy_order_weights_distance_by_score(spark):
    example_stops = [
        (1, 13.01, 77.5, 0.1),
        (2, 13.03, 77.5, 0.9),
        (3, 12.98, 77.5, 0.4),
    ]
    tied_stops = [(2, 13.01, 77.5, 0.0), (1, 13.01, 77.5, 0.0005)]
    ordered_df = with_leg_distances(
        order_greedily(make_routes_df(spark, [example_stops, tied_stops, []]))
    )
    actual = collect_sorted_rows(ordered_df, "n", "stops.rank", "legs")
    assert [order for _, order, _ in actual] == [[2, 3, 1], [1, 2], []]
    assert sum(actual[0][2]) == pytest.approx(12.231442)


def test_optimised_routes_are_two_opt_optimal(spark):
    rng = random.Random(5)
    stop_lists = [
        [
            (rank, rng.uniform(12.8, 13.2), rng.uniform(77.3, 77.7), 1.0)
            for rank in range(size)
        ]
        for size in (0, 1, 2, 2, 2, 3, 9, 9, 25)
    ]
    stop_lists.append([(rank, 13.1, 77.5, 1.0) for rank in range(4)])
    for n, ranks in collect_sorted_rows(
        optimise_routes(make_routes_df(spark, stop_lists)), "n", "stops.rank"
    ):
        before = [(13.0, 77.5), *(stop[1:3] for stop in stop_lists[n])]
        after = [before[0], *(before[rank + 1] for rank in ranks)]
        assert sorted(ranks) == list(range(len(stop_lists[n])))
        assert brute_force.route_length(after) <= brute_force.route_length(before)
        assert brute_force.best_two_opt_saving(after) < 1e-5
