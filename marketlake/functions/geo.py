"""Geospatial distance functions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0

Point = tuple[str, str]
"""Names of a latitude and a longitude column, in degrees."""


def distance_km(start: Point, end: Point) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_a, lng_a, lat_b, lng_b = map(radians, (*start, *end))
    lat_term = sin((lat_b - lat_a) / 2) ** 2
    lng_term = cos(lat_a) * cos(lat_b) * sin((lng_b - lng_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(lat_term + lng_term, lit(1.0))))


def unit_vector(point: Point) -> dict[str, Column]:
    """Convert a point to x, y, z on the unit sphere, avoiding pole and antimeridian edge cases."""
    lat, lng = map(radians, point)
    return {"x": cos(lat) * cos(lng), "y": cos(lat) * sin(lng), "z": sin(lat)}


def chord_length(arc_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
