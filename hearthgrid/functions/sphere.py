"""Spherical geometry helpers for geographic coordinates and distances."""

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_008.7714
POINT_COLUMNS = ["longitude", "latitude"]


def is_valid_point(
    longitude: Column | str = "longitude", latitude: Column | str = "latitude"
) -> Column:
    """Check that longitude and latitude are in range. Null and NaN are invalid."""
    return coalesce((F.abs(longitude) <= 180) & (F.abs(latitude) <= 90), lit(False))


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    half_angle = asin(
        sqrt(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    )
    # For antipodal points, floating-point error can push the sine above 1, which makes asin return NaN.
    return 2 * EARTH_RADIUS_M * nanvl(half_angle, lit(math.pi / 2))


@cache
def metres_to(struct: str) -> Column:
    """Compute the distance in metres from a row's point to the point in the given struct column."""
    return distance_m(
        *map(col, [*POINT_COLUMNS, f"{struct}.longitude", f"{struct}.latitude"])
    )


def unit_vector(point_columns: Sequence[str] = POINT_COLUMNS) -> dict[str, Column]:
    """Convert a row's point to x, y and z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    longitude, latitude = map(radians, point_columns)
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to the Euclidean distance between unit vectors."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)
