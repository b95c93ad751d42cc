"""Map layers as DataFrames: one row per marker, with the attributes needed to render it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.dashboard.what_if import get_remaining_hotspots
from kerbscope.hotspots.clustering import DENSITY_ORDER, compute_mean_centroid
from kerbscope.operators.frames import (
    assign,
    materialise,
    row_count,
    top_rows,
    with_scalars,
)
from kerbscope.operators.joins import with_group_aggregates

MAX_SCORE_MARKERS = 250
MAX_DENSITY_MARKERS = 200

# Fallback centre for a map with no markers.
DEFAULT_MAP_CENTRE = {"center_lat": 12.9716, "center_lon": 77.5946}

_CENTROID_COLUMNS = ("centroid_lat", "centroid_lon")
_SCORE_COLUMNS = (
    "cluster_id",
    "rank",
    *_CENTROID_COLUMNS,
    "impact_score",
    "point_count",
    "distinct_days",
    "betweenness_centrality",
)


def build_banded_layer(
    points: DataFrame,
    value_col: str,
    columns: Sequence[str],
    rows_per_group: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one map per group, adding ``band``, ``marker_radius`` and the map centre to markers.

    ``rows_per_group`` is the expected size of each map. ``value_col`` is min-max scaled over the
    displayed markers only. Points with missing coordinates are dropped.
    """
    output_cols = list(
        dict.fromkeys([*group_cols, *columns, *_CENTROID_COLUMNS, value_col])
    )
    with_stats = with_group_aggregates(
        points.select(*output_cols).dropna(subset=list(_CENTROID_COLUMNS)),
        group_cols,
        rows_per_group,
        low=f"min({value_col})",
        high=f"max({value_col})",
        center_lat="avg(centroid_lat)",
        center_lon="avg(centroid_lon)",
    )
    scaled = assign(
        with_stats, scale=f"coalesce(try_divide({value_col} - low, high - low), 0D)"
    )
    return scaled.selectExpr(
        *output_cols,
        "IF(scale < 0.33D, 'low', IF(scale < 0.66D, 'medium', 'high')) AS band",
        "6 + 16 * scale AS marker_radius",
        "center_lat",
        "center_lon",
    )


def compute_map_centre(points: DataFrame) -> DataFrame:
    """Return one row with the mean coordinates, or ``DEFAULT_MAP_CENTRE`` if there are none."""
    return compute_mean_centroid(
        points.dropna(subset=list(_CENTROID_COLUMNS)), "center"
    ).fillna(DEFAULT_MAP_CENTRE)


def build_score_layer(
    ranked_hotspots: DataFrame, markers: int = MAX_SCORE_MARKERS
) -> DataFrame:
    """Build a layer of the top-ranked hotspots, banded by impact score."""
    return build_banded_layer(
        ranked_hotspots.where(f"rank <= {markers}"),
        "impact_score",
        _SCORE_COLUMNS,
        markers,
    )


def build_what_if_layers(
    ranked_hotspots: DataFrame, removals: DataFrame, markers: int = MAX_SCORE_MARKERS
) -> DataFrame:
    """Build a score layer per scenario, recomputing the bands over its remaining hotspots."""
    remaining = get_remaining_hotspots(
        ranked_hotspots.select(*_SCORE_COLUMNS), removals, markers
    )
    return build_banded_layer(
        remaining, "impact_score", _SCORE_COLUMNS, markers, ["scenario_id"]
    )


def build_route_layer(stops: DataFrame) -> DataFrame:
    """Build a single layer with the stops of all routes, banded by impact score."""
    stops = materialise(assign(stops, route_label="concat('Route ', route_id)"))
    return build_banded_layer(
        stops,
        "impact_score",
        ["route_label", "stop_order", "cluster_id"],
        row_count(stops),
    )


def build_density_layer(
    hotspots: DataFrame, markers: int = MAX_DENSITY_MARKERS
) -> DataFrame:
    """Build a layer of the busiest hotspots, sized by event count and centred on all hotspots."""
    top_hotspots = top_rows(hotspots, DENSITY_ORDER, markers).selectExpr(
        "cluster_id",
        *_CENTROID_COLUMNS,
        "point_count",
        "least(greatest(sqrt(point_count) / 4, 4D), 22D) AS marker_radius",
        "concat('Cluster ', cluster_id, ': ', point_count, ' events') AS caption",
    )
    return with_scalars(top_hotspots, compute_map_centre(hotspots))
