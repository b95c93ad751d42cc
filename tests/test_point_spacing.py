"""Test that tiled point spacing is exact and shuffles most points to their tile only once."""

from __future__ import annotations

import random

import pytest

from kerbscope.features.positions import compute_point_spacing
from kerbscope.session import TASK_ROWS_KEY, session_conf
from tests.helpers import assert_rows_equal, haversine, collect_sorted_rows, table
from tests.job_counters import collect_job_metrics


def generate_random_points(count, spread=0.1):
    rng = random.Random(count)
    return [
        (13 + spread * rng.random(), 77.5 + spread * rng.random()) for _ in range(count)
    ]


def collect_point_spacing(spark, points):
    rows = [(order, *point) for order, point in enumerate(points)]
    events = table(spark, "source_order long, latitude double, longitude double", rows)
    return collect_sorted_rows(compute_point_spacing(events))


def test_only_points_near_tile_boundaries_are_reshuffled(spark):
    points = generate_random_points(12_000)
    actual = []
    with session_conf(spark, {TASK_ROWS_KEY: "4000"}):
        metrics = collect_job_metrics(
            spark, lambda: actual.extend(collect_point_spacing(spark, points))
        )
    # Each point is shuffled once to count events per position and once to partition by tile.
    assert 0 < metrics["rows_shuffled"] < 2.8 * len(points)
    assert actual == collect_point_spacing(spark, points)


@pytest.mark.parametrize(
    "places",
    [
        [],
        generate_random_points(3) * 2,
        [
            *generate_random_points(60),
            *generate_random_points(40, 1e-5),
            *[(13.05, 77.55)] * 30,
            (-40.0, 10.0),
        ],
        [(13 + row / 64, 77.5 + col / 64) for row in range(9) for col in range(9)],
    ],
    ids=["none", "too few", "crowded and stray", "equal distances"],
)
def test_tiled_spacing_matches_brute_force(spark, places):
    expected = []
    for point in dict.fromkeys(places):
        distances_km = [
            *sorted(haversine(point, other) for other in set(places) - {point}),
            *[None] * 4,
        ]
        expected.append(
            (
                places.index(point),
                *point,
                places.count(point),
                distances_km[0],
                distances_km[3],
            )
        )
    with session_conf(spark, {TASK_ROWS_KEY: "12"}):
        assert_rows_equal(collect_point_spacing(spark, places), expected)
