"""Stop ordering for DataFrames with one route per row.

A route has ``depot_lat``, ``depot_lon`` and ``stops``, an array of structs with at least ``lat``,
``lon`` and ``score``. It starts at the depot and ends at its last stop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbscope.functions.geo import ROUTE_RADIUS_KM, route_km
from kerbscope.functions.literals import double
from kerbscope.operators.frames import assign

# Scores are clamped to this minimum so that a zero-impact stop still has a finite cost.
SCORE_FLOOR = 0.001

_MIN_SAVING_KM = 1e-6


def order_greedily(routes: DataFrame) -> DataFrame:
    """Reorder ``stops`` by repeatedly picking the unvisited stop with the least distance per score.

    Ties are broken by struct sort order, starting with the stop's first field.
    """
    leg = route_km("state.lat", "state.lon", "stop.lat", "stop.lon")
    cost = f"{leg} / greatest(stop.score, {double(SCORE_FLOOR)})"
    candidates = f"transform(state.todo, stop -> struct({cost} AS cost, stop AS stop))"
    next_stop = f"array_min({candidates}).stop"
    next_state = """named_struct(
        'lat', next.lat, 'lon', next.lon,
        'todo', array_remove(state.todo, next), 'done', array_append(state.done, next))"""
    initial_state = """named_struct(
        'lat', depot_lat, 'lon', depot_lon, 'todo', stops, 'done', slice(stops, 1, 0))"""
    step = f"(state, unused) -> transform(array({next_stop}), next -> {next_state})[0]"
    return assign(
        routes, stops=f"aggregate(stops, {initial_state}, {step}, state -> state.done)"
    )


def with_leg_distances(routes: DataFrame) -> DataFrame:
    """Add ``legs``, the distance in kilometres to each stop from the previous stop or the depot."""
    lat, lon = (
        f"IF(at = 0, depot_{axis}, stops[at - 1].{axis})" for axis in ("lat", "lon")
    )
    leg = route_km(lat, lon, "stop.lat", "stop.lon")
    return assign(routes, legs=f"transform(stops, (stop, at) -> {leg})")


def optimise_routes(routes: DataFrame) -> DataFrame:
    """Reorder ``stops`` with 2-opt until no segment reversal shortens the route."""

    def optimise_batch(lats: pa.Array, lons: pa.Array) -> pa.Array:
        sizes = lats.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        lat, lon = (np.radians(values.flatten().to_numpy()) for values in (lats, lons))
        points = np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1
        )
        order = np.empty(len(points), dtype=np.int32)
        for size in np.unique(sizes):
            indices = starts[sizes == size, None] + np.arange(size)
            order[indices] = _two_opt(points, indices.copy()) - indices[:, :1]
        return pa.ListArray.from_arrays(
            np.append(starts, len(order)).astype(np.int32), order
        )

    path = [
        F.expr(f"array_prepend(stops.{axis}, depot_{axis})") for axis in ("lat", "lon")
    ]
    ordered = routes.withColumn(
        "_order", F.arrow_udf(optimise_batch, "array<int>")(*path)
    )
    stops = "transform(slice(_order, 2, size(stops)), at -> stops[at - 1])"
    return assign(ordered, stops=stops).drop("_order")


def _two_opt(points: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Run vectorised 2-opt on paths of equal size. Each row indexes ``points``, depot first."""

    def arc_km(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        half_chord = np.linalg.norm(start - end, axis=-1) / 2
        return 2 * ROUTE_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1))

    slots = np.arange(paths.shape[1])
    active = np.arange(len(paths))
    while len(active):
        changed = np.zeros(len(active), dtype=bool)
        for first in slots[1:-1]:
            coords = points[paths[active, first - 1 :]]
            previous, start, ends = coords[:, :1], coords[:, 1:2], coords[:, 2:]
            saving = arc_km(previous, start) - arc_km(previous, ends)
            saving[:, :-1] += arc_km(ends[:, :-1], ends[:, 1:]) - arc_km(
                start, ends[:, 1:]
            )
            improved = saving.max(axis=1) > _MIN_SAVING_KM
            last = first + 1 + saving[improved].argmax(axis=1)[:, None]
            reversal = np.where(
                (slots >= first) & (slots <= last), first + last - slots, slots
            )
            paths[active[improved]] = np.take_along_axis(
                paths[active[improved]], reversal, axis=1
            )
            changed |= improved
        active = active[changed]
    return paths
