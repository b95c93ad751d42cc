"""Spatial aggregations of events at coarser and finer resolutions than the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.features.fields import with_cell_key
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.nearest import neighbour_distance_km, geo_self_neighbours
from kerbscope.operators.summaries import AggregationSpec
from kerbscope.settings import DEFAULTS, Settings

_TILE_KEY = ("tile_row", "tile_col")
_TILE_SUMMARY = AggregationSpec(
    keys=("level", *_TILE_KEY),
    sums={"violation_count": "1", "lat_total": "latitude", "lon_total": "longitude"},
    distinct={"unique_vehicles": "vehicle_number"},
    modes={"dominant_violation": "violation"},
)


def build_heatmap_pyramid(
    events: DataFrame, settings: Settings = DEFAULTS, levels: int = 6
) -> DataFrame:
    """Build heat map tiles. Level 0 is the grid, and each further level doubles the tile width."""

    def build_tile_key_exprs(prefix: str, level: str) -> dict[str, str]:
        axis_exprs = {
            axis: f"shiftright({prefix}{axis}, {level})" for axis in _TILE_KEY
        }
        return {"level": level, **axis_exprs}

    base_level = assign(
        with_cell_key(events, settings),
        level="0",
        tile_row="grid_row",
        tile_col="grid_col",
    )
    return _TILE_SUMMARY.of_nested(base_level, levels, build_tile_key_exprs).selectExpr(
        *_TILE_SUMMARY.keys,
        "violation_count",
        "unique_vehicles",
        "lat_total / violation_count AS latitude",
        "lon_total / violation_count AS longitude",
        "dominant_violation",
    )


def compute_point_spacing(events: DataFrame) -> DataFrame:
    """Compute the distance from each distinct position to its nearest and fourth-nearest neighbour."""
    points = materialise(
        aggregate(
            events,
            ["latitude", "longitude"],
            src="min(source_order)",
            event_count="count(*)",
        )
    )
    # Positions are distinct, so index 0 of each neighbour list is always the point itself.
    return geo_self_neighbours(points, 5, (), row_count(points)).selectExpr(
        "src AS first_source_order",
        "latitude",
        "longitude",
        "event_count",
        f"{neighbour_distance_km('get(neighbours, 1)')} AS nearest_km",
        f"{neighbour_distance_km('get(neighbours, 4)')} AS fourth_nearest_km",
    )
