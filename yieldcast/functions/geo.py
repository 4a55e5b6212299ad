"""SQL expressions for coordinates and distances on a spherical Earth."""

from __future__ import annotations

EARTH_RADIUS_M = 6_371_000


def great_circle_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the haversine distance in metres between two points given in degrees."""
    haversine = f"""pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    return f"({2 * EARTH_RADIUS_M} * asin(least(sqrt({haversine}), 1D)))"


def chord_to_arc_m(chord: str) -> str:
    """Convert a chord length to a great-circle distance, both in metres."""
    return f"({2 * EARTH_RADIUS_M} * asin(least(({chord}) / {2 * EARTH_RADIUS_M}, 1D)))"


def cartesian_m(lat: str, lon: str) -> dict[str, str]:
    """Return ``x``, ``y`` and ``z`` in metres from a corner of the Earth's bounding cube.

    A Cartesian grid needs no special handling for the poles or the antimeridian.
    """
    unit_vector = {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }
    return {
        axis: f"{EARTH_RADIUS_M} * (1 + {value})" for axis, value in unit_vector.items()
    }
