"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both non-null and in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def position() -> Column:
    """Return a normalized latitude/longitude struct, or null for missing or invalid coordinates.

    Longitude 180 becomes -180 and any longitude at a pole becomes 0, so each point has a single
    representation.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    normalized_lon = (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == 180, -180.0)
        .otherwise(longitude)
    )
    # Adding zero turns -0.0 into 0.0.
    point = struct(
        (latitude + 0.0).alias("latitude"), (normalized_lon + 0.0).alias("longitude")
    )
    return when(has_valid_coordinates(), point)


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two positions using the haversine formula."""
    sin_half_dlat = sin(radians(F.abs(a["latitude"] - b["latitude"])) / 2)
    sin_half_dlon = sin(radians(F.abs(a["longitude"] - b["longitude"])) / 2)
    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    haversine = sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian(point: Column) -> dict[str, Column]:
    """Convert a position to ``x``, ``y``, ``z`` in km, avoiding date line and pole edge cases."""
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
