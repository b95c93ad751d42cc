"""Detect hotspots by density-peak clustering with an adaptive radius.

Each cell's radius is set by its k nearest neighbours, from about a block in the city centre to a
kilometre in the suburbs. Each cell is linked to its nearest denser neighbour, forming trees rooted
at density peaks (Vedaldi and Soatto, "Quick shift", 2008). Adjacent hotspots keep separate peaks,
whereas a fixed radius large enough for the suburbs would merge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.functions.geo import cell_id
from kerbscope.functions.literals import double
from kerbscope.hotspots.clustering import drop_noise, aggregate_hotspots
from kerbscope.operators.components import connected_components
from kerbscope.operators.dbscan import NOISE
from kerbscope.operators.frames import (
    aggregate,
    assign,
    materialise,
    row_count,
    with_scalars,
)
from kerbscope.operators.joins import lookup_join, with_group_aggregates
from kerbscope.operators.nearest import neighbour_distance_km, geo_self_neighbours
from kerbscope.operators.ordering import order_groups

# Keeps the density finite when a cell has no neighbours or they are all at zero distance.
_MIN_RADIUS_KM = 0.01

# Maximum distance for linking a cell to a denser neighbour, in multiples of that neighbour's radius.
_MAX_ASCENT_RADII = 2

# A component is a hotspot if its event count is at least this multiple of the expected background
# count for its cells, and exceeds that count by at least this many standard deviations.
_MIN_DENSITY_RATIO = 2
_SIGNIFICANCE_THRESHOLD = 4


def cluster_by_peaks(
    cells: DataFrame, num_neighbours: int = 8, min_peak_fraction: float = 0.05
) -> DataFrame:
    """Add ``radius_km``, ``density`` (events per square km) and ``cluster_id`` (0 for the highest peak).

    A cell's radius covers its ``num_neighbours`` nearest cells. Cells with a density below
    ``min_peak_fraction`` of their peak's density are labelled as noise, as are components whose
    event count is not significantly above the background level.
    """
    cells = materialise(assign(cells, node=cell_id()))
    num_cells = row_count(cells)
    pairs = materialise(_find_neighbourhoods(cells, num_neighbours))
    densities = materialise(_estimate_densities(pairs, cells))
    components = connected_components(_build_ascent_edges(pairs, densities))

    labelled_cells = lookup_join(cells, densities, ["node"], rows=num_cells)
    labelled_cells = materialise(
        lookup_join(labelled_cells, components, ["node"], rows=num_cells)
    )
    labelled_cells = with_group_aggregates(
        labelled_cells, ["component"], num_cells, peak="max(density)"
    )
    labelled_cells = assign(
        labelled_cells,
        component=f"IF(density >= {double(min_peak_fraction)} * peak, component, NULL)",
    )
    ranked_cells = lookup_join(
        labelled_cells,
        _rank_significant_peaks(labelled_cells, cells),
        ["component"],
        "left",
        num_cells,
    )
    return ranked_cells.selectExpr(
        *cells.drop("node").columns,
        "radius_km",
        "density",
        f"coalesce(place - 1, {NOISE}) AS cluster_id",
    )


def aggregate_peak_hotspots(clustered: DataFrame) -> DataFrame:
    """Aggregate ``cluster_by_peaks`` output into hotspots with their mean radius and peak density."""
    clustered = materialise(clustered)
    cluster_stats = aggregate(
        drop_noise(clustered),
        ["cluster_id"],
        local_radius_km="avg(radius_km)",
        peak_density="max(density)",
    )
    return lookup_join(
        aggregate_hotspots(clustered),
        cluster_stats,
        ["cluster_id"],
        rows=row_count(clustered),
    )


def _find_neighbourhoods(cells: DataFrame, num_neighbours: int) -> DataFrame:
    """Pair each cell ``src`` with itself and its nearest cells ``dst``, adding the enclosing radius."""
    points = cells.selectExpr("node AS src", "latitude", "longitude")
    knn = geo_self_neighbours(points, num_neighbours + 1, (), row_count(cells))
    radius_expr = f"greatest({neighbour_distance_km('element_at(neighbours, -1)')}, {double(_MIN_RADIUS_KM)})"
    exploded = assign(assign(knn, radius_km=radius_expr), other="explode(neighbours)")
    return exploded.selectExpr(
        "src",
        "radius_km",
        "other.dst AS dst",
        f"{neighbour_distance_km('other')} AS distance_km",
    )


def _estimate_densities(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Estimate each ``node``'s events per square km with an Epanechnikov kernel over its radius."""
    counts = cells.selectExpr("node AS dst", "violation_count")
    weighted_pairs = lookup_join(pairs, counts, ["dst"], rows=row_count(cells))
    kernel_sum_expr = "2 * sum(violation_count * (1 - pow(distance_km / radius_km, 2)))"
    # Round to single precision so that summation order does not affect density comparisons.
    density_expr = f"double(float({kernel_sum_expr} / (pi() * pow(radius_km, 2))))"
    return aggregate(
        assign(weighted_pairs, node="src"), ["node", "radius_km"], density=density_expr
    )


def _build_ascent_edges(pairs: DataFrame, densities: DataFrame) -> DataFrame:
    """Build one edge per cell ``src``: to its nearest denser neighbour, or a self-loop for a peak."""
    for endpoint in ("src", "dst"):
        endpoint_densities = densities.toDF(
            endpoint, f"{endpoint}_radius", f"{endpoint}_density"
        )
        pairs = lookup_join(
            pairs, endpoint_densities, [endpoint], rows=row_count(densities)
        )
    is_in_range = f"distance_km <= {_MAX_ASCENT_RADII} * dst_radius"
    is_candidate_parent = f"{is_in_range} AND (dst_density, dst) > (src_density, src)"
    parent_expr = (
        f"min_by(dst, struct(distance_km, dst)) FILTER (WHERE {is_candidate_parent})"
    )
    return aggregate(pairs, ["src"], dst=f"coalesce({parent_expr}, src)")


def _rank_significant_peaks(labelled_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Rank components significantly above the background level by peak density, as a 1-based ``place``.

    The background level is the lower quartile of the per-cell event counts.
    """
    # The exact percentile buffers distinct values, of which there are at most sqrt(2 * total events).
    background = aggregate(cells, stray_events="percentile(violation_count, 0.25)")
    components = aggregate(
        labelled_cells.where("component IS NOT NULL"),
        ["component", "peak"],
        events="sum(violation_count)",
        cells="count(*)",
    )
    components = assign(
        with_scalars(components, background), expected="cells * stray_events"
    )
    significant = components.where(
        f"events >= greatest({_MIN_DENSITY_RATIO} * expected, expected + {_SIGNIFICANCE_THRESHOLD} * sqrt(expected))"
    )
    ordered = order_groups(significant, (), ["-peak", "component"], row_count(cells))
    return ordered.numbered("place").result().select("component", "place")
