"""Spherical distance and spatial grid helpers. Grids do not wrap around the antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

# Pad bounding boxes so that floating-point error cannot exclude a point exactly at the search radius.
_SAFETY_FACTOR = 1.000001


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))


def grid_index(degrees: Column, step: float) -> Column:
    """Return the index of the grid cell containing a coordinate (lower bound inclusive)."""
    return F.floor(degrees / step)


def cell_diagonal_km(step: float) -> float:
    """Return an upper bound on the distance between two points in the same grid cell."""
    return math.sqrt(2) * step * KM_PER_DEGREE * _SAFETY_FACTOR


def grid_rows_within(lat: Column, radius_km: float, step: float) -> Column:
    """Return an array of the grid rows that may lie within ``radius_km`` of the point."""
    return _grid_index_range(lat, F.lit(radius_km / KM_PER_DEGREE), step)


def grid_columns_within(
    lat: Column, lon: Column, radius_km: float, step: float
) -> Column:
    """Return an array of the grid columns that may lie within ``radius_km``. The range widens toward the poles."""
    sin_dlon = F.least(
        math.sin(radius_km / EARTH_RADIUS_KM) / F.cos(F.radians(lat)), F.lit(1.0)
    )
    return _grid_index_range(lon, F.degrees(F.asin(sin_dlon)), step)


def _grid_index_range(centre: Column, radius_deg: Column, step: float) -> Column:
    radius_deg = radius_deg * _SAFETY_FACTOR
    return F.sequence(
        grid_index(centre - radius_deg, step), grid_index(centre + radius_deg, step)
    )
