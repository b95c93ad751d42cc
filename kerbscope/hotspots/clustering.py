"""Detect hotspots with DBSCAN, treating each grid cell as an unweighted point at its mean position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.functions.geo import cell_id, planar_km
from kerbscope.functions.literals import double
from kerbscope.operators.dbscan import NOISE, dbscan, label_by_density
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.radius_join import radius_join
from kerbscope.settings import DEFAULTS, Settings

# Sort hotspots by descending event count, breaking ties by cluster ID.
DENSITY_ORDER = ("-point_count", "cluster_id")

# Aggregate function per cell measure. Summed distinct counts count a vehicle in two cells twice.
_ROLLUP_AGGREGATES = {
    "unique_records": "sum",
    "distinct_days": "max",
    "unique_vehicles": "sum",
    "daytime_count": "sum",
    "overnight_count": "sum",
    "evening_count": "sum",
    "no_junction_share": "avg",
}


class NoHotspotsError(RuntimeError):
    """Raised when clustering labels every cell as noise."""


def find_neighbour_pairs(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ordered pairs of cells within the clustering radius, including self-pairs."""
    points = cells.selectExpr(
        "grid_row AS row", "grid_col AS col", "latitude", "longitude"
    )
    pairs = radius_join(points, settings.eps_km)
    return pairs.select("src_row", "src_col", "dst_row", "dst_col", "distance_km")


def cluster_cells(
    cells: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``neighbour_count``, ``is_core`` and ``cluster_id`` (``NOISE`` for unclustered cells)."""
    return dbscan(cells, cell_id(), settings.eps_km, settings.min_samples, by)


def drop_noise(clustered: DataFrame) -> DataFrame:
    """Filter out rows labelled as noise."""
    return clustered.where(f"cluster_id != {NOISE}")


def aggregate_hotspots(clustered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each cluster into a hotspot: unweighted centroid, size, bounds and cell measures."""
    measure_exprs = {
        name: f"{agg_func}({name})"
        for name, agg_func in _ROLLUP_AGGREGATES.items()
        if name in clustered.columns
    }
    hotspots = aggregate(
        drop_noise(clustered),
        [*by, "cluster_id"],
        centroid_lat="avg(latitude)",
        centroid_lon="avg(longitude)",
        point_count="sum(violation_count)",
        grid_cell_count="count(*)",
        **measure_exprs,
        min_lat="min(latitude)",
        max_lat="max(latitude)",
        min_lon="min(longitude)",
        max_lon="max(longitude)",
    )
    return assign(
        hotspots, spatial_extent_km=planar_km("max_lat - min_lat", "max_lon - min_lon")
    )


def compute_mean_centroid(
    hotspots: DataFrame, prefix: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the unweighted mean centroid as ``<prefix>_lat`` and ``<prefix>_lon``."""
    mean_exprs = {
        f"{prefix}_{axis}": f"avg(centroid_{axis})" for axis in ("lat", "lon")
    }
    return aggregate(hotspots, by, **mean_exprs)


def summarize_clustering(
    clustered: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row with the clustering parameters and the cell, noise and hotspot counts."""
    return aggregate(
        clustered,
        clusterer="'DBSCAN_haversine'",
        eps_km=double(settings.eps_km),
        min_samples=str(settings.min_samples),
        input_grid_cells="count(*)",
        clustered_grid_cells=f"count_if(cluster_id != {NOISE})",
        noise_grid_cells=f"count_if(cluster_id = {NOISE})",
        hotspot_count="coalesce(max(cluster_id) + 1, 0)",
    )


def sweep_parameters(
    cells: DataFrame,
    radii_m: Sequence[int] = (80, 120, 160, 200),
    min_samples: Sequence[int] = (3, 4, 5),
) -> DataFrame:
    """Return one row of clustering statistics per combination of radius and ``min_samples``.

    Neighbours are found once, at the largest radius, and all combinations are clustered together.
    """
    param_columns = ["eps_m", "min_samples"]
    radii_expr = _explode_distinct(radii_m)
    min_samples_expr = _explode_distinct(min_samples)
    cells = materialise(
        cells.selectExpr(
            f"{cell_id()} AS node", "latitude", "longitude", "violation_count"
        )
    )
    num_cells = row_count(cells)

    pairs = radius_join(cells, max(radii_m) / 1000, rows=num_cells).selectExpr(
        "src_node AS src", "dst_node AS dst", "distance_km", f"{radii_expr} AS eps_m"
    )
    pairs = assign(
        pairs.where("distance_km <= eps_m / 1000"), min_samples=min_samples_expr
    )
    labels = label_by_density(
        pairs, "min_samples", param_columns, num_cells * len(radii_m) * len(min_samples)
    )
    clusters = aggregate(
        lookup_join(drop_noise(labels), cells, ["node"], rows=num_cells),
        [*param_columns, "cluster_id"],
        cells="count(*)",
        cores="count_if(is_core)",
        events="sum(violation_count)",
    )
    param_grid = assign(
        cells.sparkSession.sql(f"SELECT {radii_expr} AS eps_m"),
        min_samples=min_samples_expr,
    )
    zero_counts = assign(param_grid, cells="0L", cores="0L", events="0L")
    return aggregate(
        clusters.unionByName(zero_counts, allowMissingColumns=True),
        param_columns,
        hotspot_count="count(cluster_id)",
        core_cells="sum(cores)",
        clustered_cells="sum(cells)",
        noise_cells=f"{num_cells} - sum(cells)",
        largest_hotspot_cells="max(cells)",
        clustered_events="sum(events)",
    )


def _explode_distinct(values: Sequence[int]) -> str:
    return f"explode(array({', '.join(map(str, set(values)))}))"
