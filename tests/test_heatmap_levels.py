"""Test that heat map tiles match plain Python without exploding per-vehicle counts by zoom level."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from kerbscope.features.positions import build_heatmap_pyramid
from kerbscope.settings import DEFAULTS
from tests.helpers import collect_sorted_rows, table


def generate_sightings(count):
    rng = random.Random(0)
    plates = [None, "often", "often", *map(str, range(9))]
    return [
        (
            rng.randrange(-20, 40),
            rng.randrange(-6, 6),
            rng.choice(plates),
            rng.choice("ABC"),
        )
        for _ in range(count)
    ]


def make_events_df(spark, sightings):
    size = DEFAULTS.grid_size
    schema = (
        "latitude double, longitude double, vehicle_number string, violation string"
    )
    return table(
        spark,
        schema,
        [(row * size, col * size, *rest) for row, col, *rest in sightings],
    )


@pytest.mark.parametrize("levels", [1, 6])
def test_vehicle_is_counted_once_per_tile_at_each_level(spark, levels):
    sightings = generate_sightings(900)
    plates = defaultdict(set)
    labels = defaultdict(Counter)
    for row, col, plate, label in sightings:
        for level in range(levels):
            plates[level, row >> level, col >> level].add(plate)
            labels[level, row >> level, col >> level][label] += 1
    tiles = build_heatmap_pyramid(make_events_df(spark, sightings), levels=levels)
    assert collect_sorted_rows(tiles.drop("latitude", "longitude")) == sorted(
        (
            *tile,
            counts.total(),
            len(plates[tile] - {None}),
            max(sorted(counts), key=counts.get),
        )
        for tile, counts in labels.items()
    )


def test_vehicles_are_aggregated_before_exploding_by_level(spark):
    tiles = build_heatmap_pyramid(make_events_df(spark, generate_sightings(5)))
    plan = tiles._jdf.queryExecution().optimizedPlan().toString()
    after_explode, explode_node, _ = plan.partition("Generate explode")
    assert explode_node and "vehicle_number" not in after_explode
