"""Grid cells and distances on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def grid_cell(degrees: str, cells_per_degree: float) -> Column:
    """Return the grid cell index along one axis, rounded toward negative infinity."""
    return F.expr(f"cast(floor({degrees} * {cells_per_degree!r}D) AS int)")


def great_circle_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the haversine distance in metres, which is exactly 0 for identical coordinates."""
    haversine = (
        f"pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2) + cos(radians({latitude_a})) "
        f"* cos(radians({latitude_b})) * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1)))")


def to_ecef(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert to Earth-centred (ECEF) x, y and z in metres, avoiding edge cases at the poles and antimeridian."""
    axis_distance = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return {
        "x": F.expr(f"{axis_distance} * cos(radians({longitude}))"),
        "y": F.expr(f"{axis_distance} * sin(radians({longitude}))"),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin(radians({latitude}))"),
    }


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
