"""Spatial radius joins, implemented as equi-joins on spatial buckets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from kerbscope.functions.literals import double
from kerbscope.functions.numbers import is_missing
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import broadcast_if_small

_AXES = ("_x", "_y", "_z")

# Bucket side length in radii. Each point probes 3.4 buckets on average, and 8 at most.
_BUCKET_SIDE = 4

# Search radii are rounded up to powers of two on the unit sphere; the smallest is about 100 m.
_MIN_LEVEL = -16


def radius_join(
    points: DataFrame, radius_km: float, by: Sequence[str] = (), rows: int | None = None
) -> DataFrame:
    """Return all ordered pairs of points at most ``radius_km`` apart, including self-pairs.

    ``points`` must have ``latitude`` and ``longitude``. The result has the ``by`` columns, every
    other column prefixed with both ``src_`` and ``dst_``, and ``distance_km``. Buckets are 3D
    cubes, so the join is correct at the poles and across the date line, and each pair matches in
    exactly one bucket.

    The cost is proportional to the number of pairs found. Aggregate raw positions to grid cells
    first, so that bucket size is bounded by geometry however many events share a location.
    """
    if rows is None:
        points = materialise(points)
        rows = row_count(points)
    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    chord = 2 * math.sin(angle / 2) + 1e-12
    radius = double(chord)
    bucket_size = double(_BUCKET_SIDE * chord)
    value_columns = [column for column in points.columns if column not in by]

    def select_prefixed(prefix: str) -> DataFrame:
        return points.selectExpr(
            *by,
            *(f"{column} AS {prefix}_{column}" for column in value_columns),
            *(
                f"{expr} AS {axis}"
                for axis, expr in zip(_AXES, unit_vector("latitude", "longitude"))
            ),
        )

    bucketed = assign(
        select_prefixed("dst"),
        **{axis: f"floor({axis} / {bucket_size})" for axis in _AXES},
    )
    probes = select_prefixed("src")
    for axis in _AXES:
        first, last = (
            f"floor(({axis} {sign} {radius}) / {bucket_size})" for sign in "-+"
        )
        probes = assign(probes, **{axis: f"explode(sequence({first}, {last}))"})

    candidates = probes.join(broadcast_if_small(bucketed, rows), [*by, *_AXES]).drop(
        *_AXES
    )
    distance = haversine_km(
        "src_latitude", "src_longitude", "dst_latitude", "dst_longitude"
    )
    return assign(candidates, distance_km=distance).where(
        f"distance_km <= {double(radius_km)}"
    )


def variable_radius_join(circles: DataFrame, points: DataFrame, rows: int) -> DataFrame:
    """Join each circle to the points within its own ``radius_km``.

    ``rows`` is an upper bound on the row count of ``points``. Both inputs must have ``latitude``
    and ``longitude``; the result has their remaining columns. A circle with a null or NaN
    coordinate or radius matches nothing. Circles are grouped into power-of-two radius classes,
    each with its own bucket size, so a few large circles do not widen the search for the rest.
    """
    has_missing = " OR ".join(map(is_missing, ("latitude", "longitude", "radius_km")))
    chord = f"2 * sin(least(radius_km / {double(EARTH_RADIUS_KM)}, pi()) / 2) + 1e-12"
    axes = dict(zip(_AXES, unit_vector("latitude", "longitude")))
    probes = assign(
        circles.where(f"NOT ({has_missing}) AND radius_km >= 0"), **axes, _reach=chord
    )
    probes = assign(
        probes, _side=f"pow(2, greatest(ceil(log2(_reach)), {_MIN_LEVEL}) + 1)"
    )
    bucket_sizes = aggregate(probes, sides="collect_set(_side)").first().sides or [1.0]
    for axis in _AXES:
        first, last = (f"floor(({axis} {sign} _reach) / _side)" for sign in "-+")
        probes = assign(probes, **{axis: f"explode(sequence({first}, {last}))"})

    bucketed = assign(
        points, _side=f"explode(array({', '.join(map(double, bucket_sizes))}))"
    )
    bucketed = assign(
        bucketed, **{axis: f"floor({expr} / _side)" for axis, expr in axes.items()}
    )
    bucketed = bucketed.withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
    candidates = probes.join(
        broadcast_if_small(bucketed, rows * len(bucket_sizes)), ["_side", *_AXES]
    )
    matches = candidates.where(
        f"{haversine_km('latitude', 'longitude', '_lat', '_lon')} <= radius_km"
    )
    return matches.drop(
        "_side", *_AXES, "_reach", "latitude", "longitude", "_lat", "_lon"
    )
