"""Batch route planning for any number of patrol requests in one job.

Each request targets an area: one police station or the whole city. Requests with the same area,
``top_k`` and ``units`` share one assignment of hotspots to units. Those that also have the same
depot share their routes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from kerbscope.functions.geo import in_box
from kerbscope.functions.numbers import total
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.tours import (
    order_greedily,
    optimise_routes,
    with_leg_distances,
)
from kerbscope.patrols.routes import COLLECT_STOPS, route_summaries, round_robin_unit
from kerbscope.session import parallelism, task_rows
from kerbscope.settings import DEFAULTS, Settings

AREA_KEY = ("is_citywide", "station")
ROUTE_KEY = ("request_id", "route_id")

_ASSIGNMENT_KEY = (*AREA_KEY, "top_k", "units")
_PLAN_KEY = (*_ASSIGNMENT_KEY, "depot_lat", "depot_lon")


def explode_areas(events: DataFrame) -> DataFrame:
    """Emit each event once for the whole city and once for its station, if it has one."""
    areas = f"stack(2, true, '', false, police_station) AS ({', '.join(AREA_KEY)})"
    return events.selectExpr("*", areas).where("station IS NOT NULL")


def plan_requests(
    requests: DataFrame, ranked: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan the routes for every request from hotspots ranked within each ``AREA_KEY`` group.

    Null ``top_k`` and ``units`` default to ``settings``. A start point outside the bounding box
    falls back to the mean centroid of the area's hotspots. A request produces no routes if its area
    has no hotspots, or if ``top_k`` or ``units`` is below 1.
    """
    spark = requests.sparkSession
    ranked = materialise(ranked)
    resolved = materialise(_resolve_requests(requests, ranked, settings))

    ranks = (
        resolved.select(*_ASSIGNMENT_KEY)
        .distinct()
        .selectExpr("*", "explode(sequence(1L, top_k)) AS rank")
    )
    assigned = lookup_join(ranks, ranked, [*AREA_KEY, "rank"], rows=row_count(ranked))
    assigned = materialise(
        assigned.selectExpr(
            *_ASSIGNMENT_KEY,
            f"{round_robin_unit('rank', 'units')} AS route_id",
            "rank",
            "cluster_id",
            "centroid_lat",
            "centroid_lon",
            "impact_score",
        )
    )
    unit_stops = aggregate(
        assigned, [*_ASSIGNMENT_KEY, "route_id"], stops=COLLECT_STOPS
    )

    # Collapse identical requests into one row. Salting keeps the id lists short for skewed keys.
    num_salts = max(1, math.ceil(row_count(resolved) / task_rows(spark)))
    salted = assign(resolved, share=f"pmod(hash(request_id), {num_salts})")
    salted = salted.repartition(max(parallelism(spark), num_salts), *_PLAN_KEY, "share")
    plans = aggregate(
        salted, [*_PLAN_KEY, "share"], request_ids="collect_list(request_id)"
    )
    units = assign(plans, route_id="explode(sequence(1, int(units)))")
    routes = lookup_join(
        units, unit_stops, [*_ASSIGNMENT_KEY, "route_id"], rows=row_count(assigned)
    )
    ordered = assign(
        with_leg_distances(order_greedily(routes)), request_id="explode(request_ids)"
    )
    return ordered.select(*ROUTE_KEY, "depot_lat", "depot_lon", "stops", "legs")


def compare_optimised_routes(routes: DataFrame) -> DataFrame:
    """Optimise each planned route for distance only and report its length before and after."""
    optimised = with_leg_distances(
        optimise_routes(assign(routes, planned_distance_km=total("legs")))
    )
    summaries = route_summaries(optimised, [*ROUTE_KEY, "planned_distance_km"])
    return summaries.select(
        *ROUTE_KEY,
        "hotspot_count",
        "planned_distance_km",
        "distance_km",
        "hotspot_sequence",
    )


def _resolve_requests(
    requests: DataFrame, ranked: DataFrame, settings: Settings
) -> DataFrame:
    """Return valid requests with their depot, capping ``top_k`` and ``units`` to fit the area."""
    valid_requests = assign(
        requests,
        is_citywide="police_station IS NULL",
        station="coalesce(police_station, '')",
        top_k=f"coalesce(top_k, {settings.top_k})",
        units=f"coalesce(units, {settings.units})",
        has_start=in_box(settings.box, "start_lat", "start_lon"),
    ).where("top_k >= 1 AND units >= 1")
    area_stats = aggregate(
        ranked,
        AREA_KEY,
        hotspots="count(*)",
        mean_lat="avg(centroid_lat)",
        mean_lon="avg(centroid_lon)",
    )
    return lookup_join(
        valid_requests, area_stats, AREA_KEY, rows=row_count(ranked)
    ).selectExpr(
        "request_id",
        *AREA_KEY,
        "least(top_k, hotspots) AS top_k",
        "least(units, top_k, hotspots) AS units",
        "IF(has_start, start_lat, mean_lat) AS depot_lat",
        "IF(has_start, start_lon, mean_lon) AS depot_lon",
    )
