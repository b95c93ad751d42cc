"""Clustering quality metrics: silhouette scores and a report on noise cells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.features.fields import CELL_KEY
from kerbscope.functions.geo import cell_id
from kerbscope.hotspots.clustering import drop_noise
from kerbscope.operators.dbscan import NOISE
from kerbscope.operators.frames import (
    aggregate,
    assign,
    materialise,
    row_count,
    top_rows,
    with_scalars,
)
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.nearest import neighbour_distance_km, geo_nearest_neighbours
from kerbscope.operators.ordering import order_groups
from kerbscope.operators.silhouette import silhouette_scores
from kerbscope.settings import DEFAULTS, Settings

# With this many clustered cells or fewer, the silhouette score is not meaningful and is left null.
_SILHOUETTE_CELL_THRESHOLD = 10


def cluster_sample(
    clustered_cells: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a uniform sample of non-noise cells, determined only by the seed and the cell keys."""
    cells = drop_noise(clustered_cells).select(
        *CELL_KEY, "latitude", "longitude", "cluster_id"
    )
    sample_hash = f"xxhash64({settings.sample_seed}, grid_row, grid_col)"
    return top_rows(cells, [sample_hash, *CELL_KEY], settings.sample_size)


def sampled_silhouette(
    clustered_cells: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the mean silhouette score of ``cluster_sample``, using raw degrees."""
    clustered_cells = materialise(clustered_cells)
    scores = silhouette_scores(_as_points(cluster_sample(clustered_cells, settings)))
    sample_stats = aggregate(
        scores, sampled_cells="count(*)", silhouette="avg(silhouette)"
    )
    return with_scalars(
        sample_stats, aggregate(drop_noise(clustered_cells), clustered_cells="count(*)")
    ).selectExpr(
        "clustered_cells",
        "sampled_cells",
        f"IF(clustered_cells > {_SILHOUETTE_CELL_THRESHOLD}, silhouette, NULL) AS silhouette",
    )


def compute_hotspot_silhouette(clustered_cells: DataFrame) -> DataFrame:
    """Compute the mean and minimum silhouette score per hotspot, using all non-noise cells."""
    points = materialise(_as_points(drop_noise(clustered_cells)))
    score_expr = (
        "silhouette"
        if row_count(points) > _SILHOUETTE_CELL_THRESHOLD
        else "double(NULL)"
    )
    return aggregate(
        silhouette_scores(points),
        ["cluster_id"],
        grid_cell_count="count(*)",
        mean_silhouette=f"avg({score_expr})",
        min_silhouette=f"min({score_expr})",
    )


def _as_points(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        f"{cell_id()} AS node", "cluster_id", "latitude AS x", "longitude AS y"
    )


def build_noise_cell_report(
    clustered_cells: DataFrame, hotspots: DataFrame
) -> DataFrame:
    """List each noise cell with its nearest hotspot and how many hotspots have fewer violations."""
    clustered_cells = materialise(clustered_cells)
    hotspots = materialise(hotspots)
    row_counts = (row_count(clustered_cells), row_count(hotspots))
    noise_cells = clustered_cells.where(f"cluster_id = {NOISE}").selectExpr(
        *CELL_KEY, f"{cell_id()} AS src", "latitude", "longitude", "violation_count"
    )
    centroids = hotspots.selectExpr(
        "cluster_id AS dst", "centroid_lat AS latitude", "centroid_lon AS longitude"
    )

    histogram = assign(noise_cells.select("violation_count"), hotspots="0").unionByName(
        hotspots.selectExpr("point_count AS violation_count", "1 AS hotspots")
    )
    histogram = aggregate(histogram, ["violation_count"], hotspots="sum(hotspots)")
    cumulative = order_groups(
        histogram, (), ["violation_count"], row_counts[0]
    ).running_sums(up_to="hotspots")

    nearest = geo_nearest_neighbours(noise_cells, centroids, 1, (), row_counts)
    return lookup_join(
        nearest, cumulative.result(), ["violation_count"], rows=row_counts[0]
    ).selectExpr(
        *CELL_KEY,
        "violation_count",
        "get(neighbours, 0).dst AS nearest_cluster_id",
        f"{neighbour_distance_km('get(neighbours, 0)')} AS distance_km",
        "up_to - hotspots AS smaller_hotspots",
    )
