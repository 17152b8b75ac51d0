"""Geospatial functions using a spherical Earth model. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
AXES = ("x", "y", "z")

Position = tuple[Column, Column]


def position(prefix: str = "") -> Position:
    """Return the ``<prefix>latitude`` and ``<prefix>longitude`` columns."""
    return col(f"{prefix}latitude"), col(f"{prefix}longitude")


def haversine_km(
    start: Position, end: Position, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Compute the great-circle distance. Returns null only for null input. Coordinates are not range-checked."""
    start_lat, start_lon, end_lat, end_lon = (
        radians(degrees) for degrees in (*start, *end)
    )
    lat_term = F.pow(sin((end_lat - start_lat) / 2), 2)
    lon_term = F.pow(sin((end_lon - start_lon) / 2), 2)
    squared_half_chord = lat_term + cos(start_lat) * cos(end_lat) * lon_term
    # Floating-point error can push the value outside [0, 1] at antipodes and for out-of-range latitudes.
    clamped = least(greatest(squared_half_chord, lit(0.0)), lit(1.0))
    all_non_null = (start_lat + start_lon + end_lat + end_lon).isNotNull()
    return when(all_non_null, asin(sqrt(clamped)) * (2 * radius_km))


def km_to_metres(km: Column) -> Column:
    """Convert kilometres to metres, rounded to the nearest integer."""
    return floor(km * 1000 + 0.5)


def is_in_range(coords: Position) -> Column:
    """Check whether latitude is within [-90, 90] and longitude is within [-180, 180]."""
    latitude, longitude = coords
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_zero_position(coords: Position) -> Column:
    """Check whether the position is (0, 0), the placeholder that feeds use for unknown coordinates."""
    latitude, longitude = coords
    return (latitude == 0) & (longitude == 0)


def unit_vector(coords: Position) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    latitude, longitude = (radians(degrees) for degrees in coords)
    cos_lat = cos(latitude)
    return {
        "x": cos_lat * cos(longitude),
        "y": cos_lat * sin(longitude),
        "z": sin(latitude),
    }
