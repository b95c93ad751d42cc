"""Test spatial joins, DBSCAN, silhouette scores and k-means against brute-force results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbscope.hotspots.quality import build_noise_cell_report
from kerbscope.network.graph import hotspot_graph, hotspot_neighbours
from kerbscope.operators.dbscan import dbscan
from kerbscope.operators.frames import assign
from kerbscope.operators.kmeans import k_means
from kerbscope.operators.nearest import knn_join, geo_nearest_neighbours
from kerbscope.operators.radius_join import radius_join
from kerbscope.operators.silhouette import silhouette_scores
from kerbscope.operators.tiling import Tiling, search_tile
from tests import brute_force
from tests.helpers import assert_rows_equal, haversine, collect_sorted_rows, table

LATTICE_POINTS = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), max_size=150
)


def generate_points_around(centre, stddev, count, seed=0):
    rng = random.Random(seed)
    points = (
        (rng.gauss(centre[0], stddev), rng.gauss(centre[1], stddev))
        for _ in range(count)
    )
    return [(min(lat, 90.0), (lon + 180) % 360 - 180) for lat, lon in points]


def numbered(spark, points, id_col="n"):
    rows = [(n, *point) for n, point in enumerate(points)]
    return table(spark, f"{id_col} long, latitude double, longitude double", rows)


def make_meridian_points(*steps):
    return [(13 + step / 10000, 77.5) for step in steps]


def test_radius_join_finds_all_pairs_including_at_pole_and_antimeridian(
    spark, either_plan
):
    centres = [(13, 77.5), (-70, 10), (0, 180), (89.999, 0)]
    points = [
        point
        for centre in centres
        for point in generate_points_around(centre, 0.002, 40)
    ]
    points += [(13.0, 77.5)] * 2
    pairs = [
        (i, j, haversine(a, b))
        for i, a in enumerate(points)
        for j, b in enumerate(points)
    ]
    actual = collect_sorted_rows(
        radius_join(numbered(spark, points), 0.12), "src_n", "dst_n", "distance_km"
    )
    assert_rows_equal(actual, [pair for pair in pairs if pair[2] <= 0.12])


@settings(deadline=None, database=None)
@given(
    LATTICE_POINTS,
    LATTICE_POINTS,
    st.sampled_from([1, 5, None]),
    st.sampled_from([0, 2, 5, 1e50]),
)
def test_search_tile_matches_brute_force_with_ties_and_duplicates(
    queries, targets, k, radius
):
    expected = []
    for query_idx, point in enumerate(queries):
        sq_dists = sorted(
            ((point[0] - x) ** 2 + (point[1] - y) ** 2, target_idx)
            for target_idx, (x, y) in enumerate(targets)
        )
        expected += [
            (query_idx, target_idx, math.sqrt(sq_dist))
            for sq_dist, target_idx in sq_dists
            if sq_dist <= radius**2
        ][:k]
    query_coords, target_coords = (
        np.array(points, dtype=float).reshape(-1, 2) for points in (queries, targets)
    )
    actual = search_tile(
        query_coords, np.full(len(query_coords), float(radius)), target_coords, k
    )
    assert list(zip(*actual)) == expected


def test_tile_sizes_are_balanced_on_skewed_data():
    points = np.array(
        generate_points_around((13, 77.5), 0.1, 2000)
        + generate_points_around((13.1, 77.4), 1e-6, 1000)
    )
    sizes = np.bincount(Tiling(points, 100).tile_of(points))
    assert 50 <= sizes[sizes > 0].min() and sizes.max() <= 100


def test_knn_join_is_exact_within_groups_at_any_density(spark, either_plan):
    groups = {
        "city": [
            *generate_points_around((13, 77.5), 0.1, 60),
            *generate_points_around((13, 77.5), 1e-5, 60, 1),
            (-40.0, 10.0),
        ],
        "same place": [(13.0, 77.5)] * 7,
        "pair": [(0.0, 179.9), (0.0, -179.9)],
        "alone": [(13.0, 77.5)],
    }
    rows = [
        (group, n, *point)
        for group, points in groups.items()
        for n, point in enumerate(points)
    ]
    expected = []
    for group, n, *point in rows:
        neighbours = sorted(
            (haversine(point, other), m)
            for m, other in enumerate(groups[group])
            if m != n
        )[:4]
        expected += [
            (group, n, m, km, rank) for rank, (km, m) in enumerate(neighbours, start=1)
        ]
    points_df = table(
        spark, "area string, src long, latitude double, longitude double", rows
    )
    assert_rows_equal(
        collect_sorted_rows(knn_join(points_df, 4, ["area"], len(rows))),
        sorted(expected),
    )


def test_lattice_distance_ties_are_broken_by_lowest_id(spark, either_plan):
    lattice = [
        (12.75 + row / 64, 77.375 + col / 64) for row in range(8) for col in range(8)
    ]
    midpoints = [(lat, lon + 1 / 128) for lat, lon in lattice]

    def sort_ids_by_distance(point):
        return sorted(range(64), key=lambda idx: haversine(point, lattice[idx]))

    hotspots_df = numbered(spark, lattice).toDF(
        "cluster_id", "centroid_lat", "centroid_lon"
    )
    neighbours = [
        (src, rank, dst)
        for src, point in enumerate(lattice)
        for rank, dst in enumerate(sort_ids_by_distance(point)[1:5], start=1)
    ]
    assert (
        collect_sorted_rows(hotspot_neighbours(hotspots_df), "src", "nn_rank", "dst")
        == neighbours
    )
    edges = {(min(src, dst), max(src, dst)) for src, _, dst in neighbours}
    assert collect_sorted_rows(hotspot_graph(hotspots_df), "src", "dst") == sorted(
        edges
    )

    noise_df = numbered(spark, midpoints, "grid_row")
    noise_df = assign(noise_df, grid_col="0L", violation_count="1L", cluster_id="-1L")
    report_df = build_noise_cell_report(noise_df, assign(hotspots_df, point_count="1L"))
    nearest = [(n, sort_ids_by_distance(point)[0]) for n, point in enumerate(midpoints)]
    assert collect_sorted_rows(report_df, "grid_row", "nearest_cluster_id") == nearest


@pytest.mark.parametrize("count", [0, 2, 30])
def test_nearest_neighbours_with_many_queries_and_few_targets(
    spark, either_plan, count
):
    queries = generate_points_around((13, 77.5), 0.2, 90)
    targets = generate_points_around((13.1, 77.5), 0.01, count, seed=1)
    result_df = geo_nearest_neighbours(
        numbered(spark, queries, "src"),
        numbered(spark, targets, "dst"),
        1,
        (),
        (90, 30),
    )
    expected = [
        (
            n,
            sorted(
                range(count), key=lambda m, point=point: haversine(point, targets[m])
            )[:1],
        )
        for n, point in enumerate(queries)
    ]
    assert collect_sorted_rows(result_df, "src", "neighbours.dst") == expected


@pytest.mark.parametrize(
    ("steps", "min_samples", "clusters"),
    [
        ((0, 10, 20, 30, 100, 110, 200, 205, 210), 3, [0, 0, 0, 0, -1, -1, 1, 1, 1]),
        ((0, 3, 6, 9, 19, 29, 32, 35, 38), 4, [0, 0, 0, 0, 0, 1, 1, 1, 1]),
        ((0, 100), 1, [0, 1]),
        ((0, 100), 3, [-1, -1]),
        ((), 3, []),
    ],
    ids=[
        "borders and noise",
        "a border links nothing",
        "lone cores",
        "only noise",
        "nothing",
    ],
)
def test_dbscan_on_worked_examples(spark, steps, min_samples, clusters):
    labelled_df = dbscan(
        numbered(spark, make_meridian_points(*steps)), "n", 0.12, min_samples
    )
    assert collect_sorted_rows(labelled_df, "n", "cluster_id") == list(
        enumerate(clusters)
    )


def test_dbscan_matches_brute_force_and_does_not_split_elongated_cluster(
    spark, either_plan
):
    points = generate_points_around((12.9, 77.5), 0.004, 120) + make_meridian_points(
        *range(0, 300, 5)
    )
    random.Random(4).shuffle(points)
    labelled_df = dbscan(numbered(spark, points), "n", 0.12, 4)
    assert collect_sorted_rows(labelled_df, "n", "cluster_id") == list(
        enumerate(brute_force.dbscan(points, 0.12, 4))
    )


def make_points_df(spark, clusters):
    rows = [(label, *point) for label, points in clusters.items() for point in points]
    return table(
        spark,
        "node long, cluster_id long, x double, y double",
        [(n, *row) for n, row in enumerate(rows)],
    )


def test_silhouette_scores_are_exact_when_nearest_centroid_is_not_nearest_cluster(
    spark, either_plan
):
    ring = [
        (13 + math.cos(step / 5) / 10, 77.5 + math.sin(step / 5) / 10)
        for step in range(31)
    ]
    clusters = {0: ring, 1: [(13.05, 77.5)]}
    for label, centre in enumerate(
        generate_points_around((13, 77.5), 0.03, 16), start=2
    ):
        clusters[label] = generate_points_around(centre, 0.003, 4, seed=label)
    actual = collect_sorted_rows(
        silhouette_scores(make_points_df(spark, clusters)), "node", "silhouette"
    )
    assert_rows_equal(actual, list(enumerate(brute_force.silhouettes(clusters))))


def test_silhouette_scores_repartition_and_use_map_in_arrow_on_small_input(spark):
    clusters = {
        label: generate_points_around((13, 77.5), 0.01, 5, seed=label)
        for label in range(3)
    }
    scores_df = silhouette_scores(make_points_df(spark, clusters))
    plan = scores_df._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and "MapInArrow" in plan
    actual = collect_sorted_rows(scores_df, "node", "silhouette")
    assert_rows_equal(actual, list(enumerate(brute_force.silhouettes(clusters))))


def test_silhouette_scores_are_empty_for_empty_input(spark):
    assert collect_sorted_rows(silhouette_scores(make_points_df(spark, {}))) == []


def test_silhouette_scores_are_null_for_single_cluster(spark):
    scores_df = silhouette_scores(make_points_df(spark, {0: [(0.0, 0.0), (1.0, 0.0)]}))
    assert collect_sorted_rows(scores_df, "silhouette") == [(None,), (None,)]


def make_weighted_points_df(spark, points):
    rows = [(n, list(point), 1 + n % 5) for n, point in enumerate(points)]
    return table(spark, "n int, at array<double>, weight int", rows)


def test_k_means_converges_and_is_independent_of_partitioning(spark):
    points_df = make_weighted_points_df(spark, generate_points_around((0, 0), 1, 200))
    assignments = collect_sorted_rows(
        k_means(points_df, ["n"], 4, 0.01), "n", "group_id", "at", "weight", "centre"
    )
    centres = {group_id: centre for _, group_id, _, _, centre in assignments}
    assert sorted(centres) == [0, 1, 2, 3]
    for group_id, centre in centres.items():
        members = [
            (point, weight)
            for _, label, point, weight, _ in assignments
            if label == group_id
        ]
        mean = np.average(
            [point for point, _ in members],
            axis=0,
            weights=[weight for _, weight in members],
        )
        assert math.dist(mean, centre) <= 0.01
        assert all(
            math.dist(point, centre) <= math.dist(point, other_centre)
            for point, _ in members
            for other_centre in centres.values()
        )
    repartitioned_result_df = k_means(points_df.repartition(7), ["n"], 4, 0.01)
    assert collect_sorted_rows(repartitioned_result_df, "n", "group_id") == [
        row[:2] for row in assignments
    ]


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_k_means_cluster_count_is_capped_by_distinct_points(spark, distinct):
    points = [(1000.0**step, 0.0) for step in range(distinct)] * 3
    group_ids = collect_sorted_rows(
        k_means(make_weighted_points_df(spark, points), ["n"], 4, 0.01)
        .select("group_id")
        .distinct()
    )
    assert group_ids == [(group_id,) for group_id in range(distinct)]
