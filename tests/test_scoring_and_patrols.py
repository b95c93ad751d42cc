"""Tests for scoring, routing, what-if scenarios and map layers on synthetic hotspots."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date

import pytest

from kerbscope.cleaning.events import clean_events
from kerbscope.dashboard import map_layers, what_if
from kerbscope.hotspots.clustering import aggregate_hotspots
from kerbscope.hotspots.persistence import compute_hotspot_persistence
from kerbscope.hotspots.quality import (
    cluster_sample,
    build_noise_cell_report,
    sampled_silhouette,
)
from kerbscope.network import graph
from kerbscope.operators.frames import assign
from kerbscope.patrols import coverage, requests, routes
from kerbscope.patrols.shifts import observed_shifts
from kerbscope.scoring.impact import score_hotspots
from kerbscope.settings import DEFAULTS
from tests.helpers import (
    assert_rows_equal,
    haversine,
    records,
    collect_sorted_rows,
    table,
)

CELL_SCHEMA = """grid_row long, grid_col long, latitude double, longitude double,
           violation_count long, cluster_id long"""


def make_hotspots_df(spark, *rows):
    """Build hotspots at one longitude from (latitude, events, days) tuples, with IDs from 0."""
    schema = (
        "cluster_id long, centroid_lat double, point_count long, distinct_days long"
    )
    hotspots_df = table(
        spark, schema, [(cluster_id, *row) for cluster_id, row in enumerate(rows)]
    )
    return assign(hotspots_df, centroid_lon="77.5D", no_junction_share="0.5D")


def make_ranking_df(spark, *rows):
    """Build a ranking from (latitude, score, events) tuples in rank order, with IDs from 11."""
    schema = """rank long, cluster_id long,
                centroid_lat double, impact_score double, point_count long"""
    ranked_df = table(
        spark,
        schema,
        [(rank, rank + 10, *row) for rank, row in enumerate(rows, start=1)],
    )
    return assign(ranked_df, centroid_lon="77.5D")


def test_hotspot_centroid_is_unweighted_mean_of_cells(spark):
    cells_df = table(
        spark,
        CELL_SCHEMA,
        [
            (0, 0, 13.0, 77.5, 9, 0),
            (1, 1, 13.02, 77.51, 1, 0),
            (2, 2, 12.0, 77.0, 5, -1),
        ],
    )
    actual = collect_sorted_rows(
        aggregate_hotspots(cells_df), "centroid_lat", "point_count", "spatial_extent_km"
    )
    assert_rows_equal(actual, [(13.01, 10, math.hypot(2.22, 1.02))])


def test_central_hotspot_outranks_busier_leaf_node(spark, either_plan):
    hotspots_df = make_hotspots_df(
        spark, (13.00, 70, 10), (13.01, 56, 7), (13.03, 7, 0)
    )
    settings = replace(DEFAULTS, graph_neighbours=1)
    ranked_df = score_hotspots(
        hotspots_df, graph.hotspot_graph(hotspots_df, settings), settings
    )
    central_score = 0.25 * 49 / 63 + 0.2 * (24 / 7 - 3) / 3 + 0.35 + 0.2 * 0.7
    actual = collect_sorted_rows(
        ranked_df, "cluster_id", "capacity_loss_proxy", "impact_score", "rank"
    )
    assert_rows_equal(
        actual, [(0, 3.0, 0.45, 2), (1, 24 / 7, central_score, 1), (2, 6.0, 0.2, 3)]
    )


def test_single_hotspot_scores_zero_and_forms_its_own_component(spark):
    hotspots_df = make_hotspots_df(spark, (13.0, 5, 2))
    edges_df = graph.hotspot_graph(hotspots_df)
    assert collect_sorted_rows(
        score_hotspots(hotspots_df, edges_df), "impact_score", "rank"
    ) == [(0.0, 1)]
    assert collect_sorted_rows(graph.hotspot_components(hotspots_df, edges_df)) == [
        (0, 0, 1, 5, 0)
    ]
    assert collect_sorted_rows(
        graph.depot_network_distances(hotspots_df, edges_df)
    ) == [(0, 0.0, 0, None)]


def test_nearest_hotspot_and_silhouette_are_null_when_all_cells_are_noise(spark):
    cells_df = table(spark, CELL_SCHEMA, [(0, 0, 13.0, 77.5, 9, -1)])
    assert collect_sorted_rows(
        build_noise_cell_report(cells_df, aggregate_hotspots(cells_df))
    ) == [(0, 0, 9, None, None, 0)]
    assert collect_sorted_rows(sampled_silhouette(cells_df)) == [(0, 0, None)]


@pytest.mark.parametrize(("count", "has_figure"), [(10, False), (11, True)])
def test_silhouette_requires_more_than_ten_cells(spark, count, has_figure):
    cells_df = table(
        spark,
        CELL_SCHEMA,
        [(n, 0, n % 2 + n / 100, 77.5, 1, n % 2) for n in range(count)],
    )
    assert (sampled_silhouette(cells_df).first().silhouette is not None) == has_figure


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    cells_df = spark.range(20_000).selectExpr(
        "id DIV 100 AS grid_row",
        "id % 100 AS grid_col",
        "id / 2e4 AS latitude",
        "0D AS longitude",
        "id DIV 7 AS cluster_id",
    )
    sample = collect_sorted_rows(cluster_sample(cells_df), "latitude")
    assert sample == collect_sorted_rows(
        cluster_sample(cells_df.repartition(5)), "latitude"
    )
    assert len(set(sample)) == 5000
    assert (
        max(abs(quantile - index / 5000) for index, (quantile,) in enumerate(sample))
        < 0.04
    )


def test_month_without_hotspots_resets_persistence_streaks(spark, either_plan):
    clusters_by_month = {
        1: {0: [0, 1], 1: [2, 3]},
        2: {0: [1, 2], 1: [9]},
        3: {0: [1], 1: [2]},
        5: {0: [1]},
    }
    rows = [
        (date(2025, month, 1), grid_row, 0, 2, cluster_id)
        for month, clusters in clusters_by_month.items()
        for cluster_id, grid_rows in clusters.items()
        for grid_row in grid_rows
    ]
    cells_df = table(
        spark,
        "month date, grid_row long, grid_col long, violation_count long, cluster_id long",
        rows,
    )
    assert [
        row[1:] for row in collect_sorted_rows(compute_hotspot_persistence(cells_df))
    ][2:] == [
        (0, 4, 0, 4, 1, 2),
        (1, 2, None, None, 0, 1),
        (0, 2, 0, 4, 1, 3),
        (1, 2, 0, 4, 1, 3),
        (0, 2, None, None, 0, 1),
    ]


def test_unit_summaries_include_units_without_hotspots(spark):
    routes_df = routes.plan_routes(
        make_ranking_df(spark, (13.0, 0.9, 1), (13.02, 0.4, 1))
    )
    leg_km = haversine((13.0, 77.5), (13.01, 77.5), 6371.0)
    expected = [
        (1, 1, 0.9, leg_km, "11"),
        (2, 1, 0.4, leg_km, "12"),
        (3, 0, 0.0, 0.0, ""),
    ]
    assert_rows_equal(collect_sorted_rows(routes.unit_summaries(routes_df)), expected)


@pytest.mark.parametrize(("top_k", "gain"), [(1, 0.0), (2, 200.0), (3, 0.0)])
def test_coverage_gain_is_zero_when_baseline_is_zero_or_equal(spark, top_k, gain):
    ranked_df = make_ranking_df(spark, (13.0, 0.8, 1), (13.1, 0.4, 5), (13.2, 0.0, 9))
    gain_df = coverage.coverage_gain(ranked_df, replace(DEFAULTS, top_k=top_k))
    assert_rows_equal(
        collect_sorted_rows(gain_df, "coverage_improvement_pct"), [(gain,)]
    )


def test_requests_fall_back_to_defaults_or_get_no_routes(spark, either_plan):
    ranked_df = make_ranking_df(spark, (13.0, 0.5, 1), (13.01, 0.5, 1), (13.1, 0.5, 1))
    ranked_df = assign(ranked_df, is_citywide="true", station="''")
    schema = """request_id long, police_station string, top_k int, units int,
                start_lat double, start_lon double"""
    request_rows = [
        (1, None, None, 1, 13.2, 77.5),
        (2, None, 2**31 - 1, 1, 13.2, None),
        (3, None, 2, 2**31 - 1, math.nan, 77.5),
        (4, None, 0, 1, None, None),
        (5, None, 3, -1, None, None),
        (6, "", 3, 1, None, None),
    ]
    summaries_df = routes.route_summaries(
        requests.plan_requests(table(spark, schema, request_rows), ranked_df),
        requests.ROUTE_KEY,
    )
    assert collect_sorted_rows(
        summaries_df, *requests.ROUTE_KEY, "hotspot_sequence"
    ) == [
        (1, 1, "13 -> 12 -> 11"),
        (2, 1, "12 -> 11 -> 13"),
        (3, 1, "11"),
        (3, 2, "12"),
    ]


def test_shift_is_not_split_by_midnight_or_gap_of_exactly_one_hour(spark):
    timestamps = [
        "2025-03-03 23:30:00",
        "2025-03-04 00:30:00",
        "2025-03-04 01:30:00.000001",
    ]
    both_labels = '["NO PARKING", "DOUBLE PARKING"]'
    raw_df = records(
        spark,
        *(
            {"device_id": "D", "created_datetime": ts, "violation_type": both_labels}
            for ts in timestamps
        ),
        {},
    )
    shifts_df = observed_shifts(
        assign(clean_events(raw_df), cluster_id="11L"),
        make_ranking_df(spark, (13.0, 0.5, 1)),
    )
    assert collect_sorted_rows(
        shifts_df, "shift_no", "tickets", "hotspot_count", "coverage_score"
    ) == [
        (1, 2, 1, 0.5),
        (2, 1, 1, 0.5),
    ]


def test_scenarios_keep_rank_gaps_and_ignore_duplicate_or_invalid_selections(spark):
    ranked_df = make_ranking_df(spark, (13.0, 0.9, 7), (13.1, 0.5, 5), (13.2, 0.1, 3))
    selections_df = table(
        spark,
        "scenario_id long, list_position int",
        [(1, 2), (1, 2), (2, None), (2, 0), (2, 4), (2, 51)],
    )
    remaining = collect_sorted_rows(
        what_if.get_remaining_hotspots(ranked_df, selections_df, 2),
        "scenario_id",
        "place",
        "rank",
    )
    assert remaining == [(1, 1, 1), (1, 2, 3), (2, 1, 1), (2, 2, 2)]
    assert collect_sorted_rows(what_if.removed_burden(ranked_df, selections_df)) == [
        (1, 1, 0.5, 5),
        (2, 0, 0.0, 0),
    ]


def test_band_scaling_excludes_markers_with_null_coordinates(spark):
    points_df = make_ranking_df(
        spark, *((13.0, score, 1) for score in (0.0, 0.33, 0.66, 1.0)), (None, 9.0, 1)
    )
    layer_df = map_layers.build_banded_layer(
        points_df, "impact_score", ["rank", "impact_score"], 5
    )
    expected = [
        (1, "low", 6),
        (2, "medium", 11.28),
        (3, "high", 16.56),
        (4, "high", 22),
    ]
    assert_rows_equal(
        collect_sorted_rows(layer_df, "rank", "band", "marker_radius"), expected
    )
    assert collect_sorted_rows(
        map_layers.compute_map_centre(points_df.where("rank = 5"))
    ) == [(12.9716, 77.5946)]
