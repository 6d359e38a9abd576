"""Distances between coordinates given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000


def great_circle_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance on a sphere, or null if any coordinate is null."""
    sin_lat = sin(radians(lat_b - lat_a) / 2)
    sin_lon = sin(radians(lon_b - lon_a) / 2)
    half_chord = sqrt(
        F.abs(
            sin_lat * sin_lat
            + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_lon * sin_lon
        )
    )
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
