"""Geospatial functions using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: Column, lng: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which phones report without a GPS fix.

    Returns null if a coordinate is null, unless the other is out of range.
    """
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def great_circle_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the haversine distance in metres between two valid positions."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlng = F.sin(F.radians(lng2 - lng1) / 2)
    hav = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlng
        * sin_half_dlng
    )
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(hav), F.sqrt(F.abs(1 - hav)))


def chord_m(arc_m: float) -> float:
    """Return the chord length in metres of a great-circle arc."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def to_ecef(lat: Column, lng: Column) -> list[Column]:
    """Convert to Earth-centred (ECEF) x, y and z in metres, which are continuous at the poles and the antimeridian."""
    axis_distance_m = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return [
        axis_distance_m * F.cos(F.radians(lng)),
        axis_distance_m * F.sin(F.radians(lng)),
        EARTH_RADIUS_M * F.sin(F.radians(lat)),
    ]
