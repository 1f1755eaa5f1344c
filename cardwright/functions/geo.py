"""Geospatial expressions for card transaction locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which terminals send when they have no location."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance between two structs with ``latitude`` and ``longitude`` fields."""

    def haversine(field: str) -> Column:
        return F.pow(sin(radians(destination[field] - origin[field]) / 2), 2)

    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
