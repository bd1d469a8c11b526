"""Spherical distance calculations.

Spatial searches use *positions*: Earth-centered Cartesian ``struct<x, y, z>`` in meters. The Euclidean distance
between positions is monotonic in their great-circle distance, and a 3D grid has no discontinuity at the poles
or the antimeridian. An *extent* is the bounding box ``struct<low, high>`` of a set of positions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    tan,
)

EARTH_RADIUS_METERS = 6_371_008.8
METERS_PER_DEGREE = 111_195.0

AXES = ("x", "y", "z")


def is_valid_lon_lat(point: Column) -> Column:
    """Check whether longitude and latitude are within their valid ranges."""
    return (F.abs(point.x) <= 180) & (F.abs(point.y) <= 90)


def is_origin(point: Column) -> Column:
    """Check whether a point is (0, 0), which geocoders return on failure."""
    return (point.x == 0) & (point.y == 0)


def longitude_scale(latitude: Column) -> Column:
    """Return the length of a degree of longitude relative to a degree of latitude."""
    return F.abs(cos(radians(latitude)))


def distance(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two points in meters, using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    term = haversine(b.y - a.y) + cos(radians(a.y)) * cos(radians(b.y)) * haversine(
        b.x - a.x
    )
    return 2 * EARTH_RADIUS_METERS * asin(sqrt(least(F.abs(term), lit(1.0))))


def chord_length(meters: float) -> float:
    """Convert a great-circle distance in meters to its chord length."""
    return (
        2
        * EARTH_RADIUS_METERS
        * math.sin(min(meters / EARTH_RADIUS_METERS, math.pi) / 2)
    )


def map_axes(func: Callable[[str], Column]) -> Column:
    """Build a ``struct<x, y, z>`` by applying `func` to each axis name."""
    return struct(*(func(axis).alias(axis) for axis in AXES))


def position(point: Column) -> Column:
    """Convert a longitude/latitude point to an Earth-centered Cartesian position."""
    longitude = radians(point.x)
    latitude = radians(point.y)
    unit = {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
    return map_axes(lambda axis: unit[axis] * EARTH_RADIUS_METERS)


def _vector_norm(get_component: Callable[[str], Column]) -> Column:
    x, y, z = map(get_component, AXES)
    return sqrt(x * x + y * y + z * z)


def euclidean_distance(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance between two positions."""
    return _vector_norm(lambda axis: a[axis] - b[axis])


def extent_agg(pos: Column) -> Column:
    """Aggregate a group's positions into their extent."""
    low = map_axes(lambda axis: F.min(pos[axis]))
    high = map_axes(lambda axis: F.max(pos[axis]))
    return struct(low.alias("low"), high.alias("high"))


def min_distance_to_extent(pos: Column, extent: Column) -> Column:
    """Return a lower bound on the distance from `pos` to any position in the extent."""
    low, high = extent.low, extent.high
    return _vector_norm(
        lambda axis: greatest(low[axis] - pos[axis], pos[axis] - high[axis], lit(0.0))
    )


def max_distance_to_extent(pos: Column, extent: Column) -> Column:
    """Return an upper bound on the distance from `pos` to any position in the extent."""
    low, high = extent.low, extent.high
    return _vector_norm(
        lambda axis: greatest(pos[axis] - low[axis], high[axis] - pos[axis])
    )


def map_tile(point: Column, zoom: int) -> tuple[Column, Column]:
    """Return the column and row of the Web Mercator tile containing a point."""
    tiles_per_axis = 2**zoom
    column = floor(tiles_per_axis * (point.x + 180) / 360)
    row = floor(tiles_per_axis * (1 - asinh(tan(radians(point.y))) / math.pi) / 2)
    return column.cast("int"), row.cast("int")
