"""Geospatial helpers for coordinates, bearings and the forecast models' latitude-longitude grids."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    floor,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
)

from windrow.functions.columns import ColumnOrName, column
from windrow.functions.numbers import floor_div

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111195.0
AXES = ("x", "y", "z")


def wrap_longitude(lon: ColumnOrName) -> Column:
    """Normalize a longitude to [-180, 180). Values already in range are preserved exactly."""
    lon = column(lon)
    return lon - 360.0 * floor_div(lon + 180, 360)


def is_between_meridians(lon: ColumnOrName, west: float, east: float) -> Column:
    """Check whether a longitude is in [``west``, ``east``], using either the -180..180 or 0..360 convention."""
    return pmod(column(lon) - west, lit(360)) <= east - west


def bearing(east: ColumnOrName, north: ColumnOrName) -> Column:
    """Return a vector's bearing in [0, 360), clockwise from north, or 0 for the zero vector."""
    return (degrees(atan2(east, north)) + 360) % 360


def magnitude(east: ColumnOrName, north: ColumnOrName) -> Column:
    """Return a vector's magnitude, e.g. wind speed from its components."""
    east, north = column(east), column(north)
    return sqrt(east * east + north * north)


def wind_direction(eastward: ColumnOrName, northward: ColumnOrName) -> Column:
    """Return the bearing the wind blows from, or 0 when calm."""
    return bearing(-column(eastward), -column(northward))


def nearest_cell(
    lat: ColumnOrName, lon: ColumnOrName, cells_per_degree: int | Column
) -> dict[str, Column]:
    """Return ``lat_idx`` and ``lon_idx`` of the nearest cell on a grid with its origin at 90 N, 0 E."""
    return {
        "lat_idx": floor((90 - column(lat)) * cells_per_degree + 0.5).cast("int"),
        "lon_idx": pmod(
            floor(column(lon) * cells_per_degree + 0.5), lit(360 * cells_per_degree)
        ).cast("int"),
    }


def cell_position(
    lat_idx: ColumnOrName, lon_idx: ColumnOrName, cells_per_degree: int | Column
) -> dict[str, Column]:
    """Return ``lat`` and ``lon`` of a grid cell, with the longitude in [-180, 180)."""
    return {
        "lat": 90 - column(lat_idx) / cells_per_degree,
        "lon": wrap_longitude(column(lon_idx) / cells_per_degree),
    }


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin(radians(column(lat2) - column(lat1)) / 2)
    sin_half_dlon = sin(radians(column(lon2) - column(lon1)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to Earth-centered x, y, z coordinates, which are continuous at the poles and the antimeridian."""
    lat, lon = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)


def cartesian_columns(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Return the ``cartesian_km`` coordinates, keyed by the names in ``AXES``."""
    return dict(zip(AXES, cartesian_km(lat, lon)))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
