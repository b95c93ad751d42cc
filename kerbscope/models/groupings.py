"""K-means clustering for patrol planning, by location and by hourly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.features.fields import CELL_KEY
from kerbscope.functions.geo import KM_PER_DEGREE_LAT, KM_PER_DEGREE_LON
from kerbscope.functions.numbers import euclidean_distance
from kerbscope.hotspots.clustering import drop_noise
from kerbscope.operators.frames import aggregate, assign
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.kmeans import k_means

_ZONE_TOLERANCE_KM = 0.05
_PROFILE_TOLERANCE = 0.002
_HOURS = range(24)


def patrol_zones(cells: DataFrame, num_zones: int = 12) -> DataFrame:
    """Assign each cell a zone and centroid, weighted by events so busy areas get smaller zones."""
    coords_km = (
        f"array(latitude * {KM_PER_DEGREE_LAT}, longitude * {KM_PER_DEGREE_LON})"
    )
    points = cells.selectExpr(
        *CELL_KEY, f"{coords_km} AS at", "violation_count AS weight"
    )
    return k_means(points, CELL_KEY, num_zones, _ZONE_TOLERANCE_KM).selectExpr(
        *CELL_KEY,
        "weight AS violation_count",
        "group_id AS zone_id",
        f"centre[0] / {KM_PER_DEGREE_LAT} AS zone_lat",
        f"centre[1] / {KM_PER_DEGREE_LON} AS zone_lon",
    )


def time_profiles(tagged_events: DataFrame, num_profiles: int = 3) -> DataFrame:
    """Cluster hotspots by hourly event distribution and add the distance to the cluster mean."""
    hourly = aggregate(
        drop_noise(tagged_events), ["cluster_id", "hour"], events="count(hour)"
    )
    count_exprs = ", ".join(f"sum(IF(hour = {hour}, events, 0))" for hour in _HOURS)
    hotspots = aggregate(
        hourly,
        ["cluster_id"],
        timed_events="sum(events)",
        counts=f"array({count_exprs})",
    )
    points = assign(
        hotspots.where("timed_events > 0"),
        at="transform(counts, count -> count / timed_events)",
        weight="1",
    )
    clustered = k_means(
        points, ["cluster_id"], num_profiles, _PROFILE_TOLERANCE, starts=3
    )
    mean_exprs = ", ".join(f"avg(at[{hour}])" for hour in _HOURS)
    centroids = aggregate(clustered, ["group_id"], mean=f"array({mean_exprs})")
    return lookup_join(
        clustered, centroids, ["group_id"], rows=num_profiles
    ).selectExpr(
        "cluster_id",
        "timed_events",
        "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
        "group_id AS profile_id",
        f"{euclidean_distance('at', 'mean')} AS profile_distance",
    )
