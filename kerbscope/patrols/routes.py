"""Patrol routes. Each route is one row, with its ``stops`` in visit order and their ``legs``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.functions.numbers import total
from kerbscope.hotspots.clustering import compute_mean_centroid
from kerbscope.operators.frames import aggregate, assign, with_scalars
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.tours import order_greedily, with_leg_distances
from kerbscope.settings import DEFAULTS, Settings

# A route holds at most top_k stops. Rank is the first struct field so that it breaks ties.
COLLECT_STOPS = """sort_array(collect_list(struct(
    rank, cluster_id, centroid_lat AS lat, centroid_lon AS lon, impact_score AS score)))"""


def round_robin_unit(rank: str, units: str | int) -> str:
    """Return a SQL expression that assigns a rank to a 1-based unit number, round-robin."""
    return f"int(pmod({rank} - 1, {units}) + 1)"


def plan_routes(ranked: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Assign the top hotspots to units round-robin and order each unit's stops.

    Every route starts at the mean centroid of all hotspots. Units with no hotspots are omitted.
    """
    assigned = assign(
        ranked.where(f"rank <= {settings.top_k}"),
        route_id=round_robin_unit("rank", settings.units),
    )
    routes = aggregate(assigned, ["route_id"], stops=COLLECT_STOPS)
    return with_leg_distances(
        order_greedily(with_scalars(routes, compute_mean_centroid(ranked, "depot")))
    )


def route_summaries(
    routes: DataFrame, keys: Sequence[str] = ("route_id",)
) -> DataFrame:
    """Return each route's stop count, impact covered, one-way distance and hotspot sequence."""
    return routes.selectExpr(
        *keys,
        "bigint(size(stops)) AS hotspot_count",
        f"{total('stops.score')} AS coverage_score",
        f"{total('legs')} AS distance_km",
        "array_join(CAST(stops.cluster_id AS ARRAY<STRING>), ' -> ') AS hotspot_sequence",
    )


def unit_summaries(routes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``route_summaries`` for every unit, filling in zeros for units with no stops."""
    units = routes.sparkSession.sql(
        f"SELECT explode(sequence(1, {settings.units})) AS route_id"
    )
    summaries = lookup_join(
        units, route_summaries(routes), ["route_id"], "left", settings.units
    )
    return summaries.fillna(0).fillna("")


def route_stops(routes: DataFrame, keys: Sequence[str] = ("route_id",)) -> DataFrame:
    """Explode routes into one row per stop, numbered from 1, with its incoming leg distance."""
    visits = routes.selectExpr(
        *keys, "posexplode(arrays_zip(stops, legs)) AS (at, visit)"
    )
    return visits.selectExpr(
        *keys,
        "at + 1 AS stop_order",
        "visit.stops.cluster_id AS cluster_id",
        "visit.stops.lat AS centroid_lat",
        "visit.stops.lon AS centroid_lon",
        "visit.stops.score AS impact_score",
        "visit.legs AS leg_km",
    )
