"""SQL expressions for distances, bounding boxes and grid indexing. Coordinates are in degrees."""

from __future__ import annotations

from kerbscope.functions.literals import double
from kerbscope.settings import Box

# Mean Earth radius in km for clustering and the network, and a rounded value for route distances.
EARTH_RADIUS_KM = 6371.0088
ROUTE_RADIUS_KM = 6371.0

# Kilometres per degree, for use where a planar approximation is sufficient.
KM_PER_DEGREE_LAT = 111
KM_PER_DEGREE_LON = 102


def haversine_km(
    lat1: str, lon1: str, lat2: str, lon2: str, radius: float = EARTH_RADIUS_KM
) -> str:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    half_chord = (
        f"sqrt({lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term})"
    )
    # For antipodal points, floating-point error can push the argument just outside asin's domain.
    return f"({double(2 * radius)} * nanvl(asin({half_chord}), pi() / 2))"


def route_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the haversine distance used for patrol and vehicle travel between two points."""
    return haversine_km(lat1, lon1, lat2, lon2, ROUTE_RADIUS_KM)


def planar_km(lat_span: str, lon_span: str) -> str:
    """Return the diagonal length of a small bounding box using a planar approximation."""
    return (
        f"hypot(({lat_span}) * {KM_PER_DEGREE_LAT}, ({lon_span}) * {KM_PER_DEGREE_LON})"
    )


def unit_vector(lat: str, lon: str) -> tuple[str, str, str]:
    """Convert a point to unit-sphere x, y and z, avoiding special cases at the poles and date line."""
    return (
        f"cos(radians({lat})) * cos(radians({lon}))",
        f"cos(radians({lat})) * sin(radians({lon}))",
        f"sin(radians({lat}))",
    )


def in_box(box: Box, lat: str = "latitude", lon: str = "longitude") -> str:
    """Check whether a point is in the bounding box: false for NaN, null for null.

    The expression supports predicate pushdown.
    """
    return (
        f"({lat} >= {double(box.min_lat)} AND {lat} <= {double(box.max_lat)}"
        f" AND {lon} >= {double(box.min_lon)} AND {lon} <= {double(box.max_lon)})"
    )


def grid_index(degrees: str, grid_size: float) -> str:
    """Return the index of the nearest grid line, rounding half to even."""
    return f"CAST(rint({degrees} / {double(grid_size)}) AS BIGINT)"


def cell_id(row: str = "grid_row", col: str = "grid_col") -> str:
    """Return a unique numeric grid cell ID that sorts by row, then column."""
    return f"(shiftleft({row}, 32) + {col})"


def z_order(lat: str, lon: str) -> str:
    """Return a point's Z-order (Morton) code, so that nearby points tend to sort together."""
    # Parsing binary digits as base 4 spreads the bits out so the two coordinates can be interleaved.
    lat_bits, lon_bits = (
        f"bigint(conv(bin(floor(({degrees} + 180) * 1e5)), 4, 10))"
        for degrees in (lat, lon)
    )
    return f"(2 * {lat_bits} + {lon_bits})"
