"""Planar geometry on nested columns.

A *point* is ``struct<x, y>``, where x is the longitude. A *ring* is a closed array of points (first equals
last). A *shape* is an array of polygons, each an array of rings with the shell first. An *edge* is
``struct<x1, y1, x2, y2>`` and a *box* is ``struct<xmin, ymin, xmax, ymax>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    flatten,
    greatest,
    hypot,
    least,
    lit,
    reverse,
    sequence,
    signum,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from venuescout.functions.arrays import flat_map, let, total

POINT_TYPE = "struct<x:double,y:double>"
SHAPE_TYPE = f"array<array<array<{POINT_TYPE}>>>"

# Area in square degrees below which a ring is degenerate and has no orientation.
DEGENERATE_AREA_THRESHOLD = 1e-16

# Relative tolerance: a sum within this fraction of the magnitude of its terms is treated as zero.
_ROUNDING_TOLERANCE = 1e-13


def xy(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def point_or_null(x: Column, y: Column) -> Column:
    """Build a point, or return null if either coordinate is null."""
    return when(x.isNotNull() & y.isNotNull(), xy(x, y))


def vertices(shape: Column) -> Column:
    """Return all vertices of a shape in their original order, including closing vertices."""
    return flatten(flatten(shape))


def box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return struct(
        xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax")
    )


def bounds(shape: Column) -> Column:
    """Return the bounding box of a shape. Its fields are null for a null shape."""
    points = vertices(shape)
    xs, ys = points.x, points.y
    return box(array_min(xs), array_min(ys), array_max(xs), array_max(ys))


def box_holds(area: Column, point: Column) -> Column:
    """Check whether a point lies inside a box or on its boundary."""
    return point.x.between(area.xmin, area.xmax) & point.y.between(area.ymin, area.ymax)


def boxes_intersect(a: Column, b: Column) -> Column:
    """Check whether two boxes intersect, including at their boundaries."""
    return (
        (a.xmin <= b.xmax)
        & (b.xmin <= a.xmax)
        & (a.ymin <= b.ymax)
        & (b.ymin <= a.ymax)
    )


def _edge(start: Column, end: Column) -> Column:
    return struct(
        start.x.alias("x1"), start.y.alias("y1"), end.x.alias("x2"), end.y.alias("y2")
    )


def ring_edges(ring: Column) -> Column:
    """Return the edges between consecutive vertices of a ring."""
    return transform(
        F.slice(ring, 2, size(ring) - 1), lambda end, index: _edge(ring[index], end)
    )


def edges_at_latitude(ring: Column, y: Column) -> Column:
    """Return the `ring_edges` that touch or cross a latitude, without building the other edges."""

    def find_end_indices(y_offsets: Column) -> Column:
        indices = sequence(lit(1), size(y_offsets) - 1)
        return F.filter(
            indices, lambda end, start: y_offsets[start] * y_offsets[end] <= 0
        )

    end_indices = let(
        transform(ring.y, lambda latitude: latitude - y), find_end_indices
    )
    return transform(end_indices, lambda end: _edge(ring[end - 1], ring[end]))


def shape_edges(shape: Column) -> Column:
    """Return the edges of all rings of a shape, including holes."""
    return flat_map(flatten(shape), ring_edges)


def map_rings(shape: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(ring, is_shell)`` to each ring, preserving the nesting."""
    return transform(
        shape,
        lambda rings: transform(rings, lambda ring, index: func(ring, index == 0)),
    )


def _fan_triangles(ring: Column) -> Column:
    """Fan-triangulate a ring, returning each triangle's signed area, centroid and area term magnitude.

    Centroids are relative to the ring's first vertex. Multiplying raw coordinates would lose the precision
    needed to distinguish adjacent building corners.
    """
    origin = ring[0]
    x0, y0 = origin.x, origin.y

    def build_triangle(edge: Column) -> Column:
        x1 = edge.x1
        y1 = edge.y1
        x2 = edge.x2
        y2 = edge.y2
        return struct(
            ((x1 * y2 - x2 * y1) / 2).alias("area"),
            ((x1 + x2) / 3).alias("x"),
            ((y1 + y2) / 3).alias("y"),
            (F.abs(x1 * y2) + F.abs(x2 * y1)).alias("magnitude"),
        )

    translated = transform(ring, lambda vertex: xy(vertex.x - x0, vertex.y - y0))
    return transform(let(translated, ring_edges), build_triangle)


def signed_area(ring: Column) -> Column:
    """Compute the signed area with the shoelace formula. Positive for a counterclockwise ring."""
    return total(_fan_triangles(ring).area)


def _ring_sign(is_shell: Column) -> Column:
    return when(is_shell, 1.0).otherwise(-1.0)


def area(shape: Column) -> Column:
    """Compute the area of the shells minus the holes, regardless of ring orientation."""
    areas = map_rings(
        shape, lambda ring, is_shell: F.abs(signed_area(ring)) * _ring_sign(is_shell)
    )
    return total(flatten(areas))


def edge_length(edge: Column, x_scale: Column | float = 1.0) -> Column:
    return hypot((edge.x2 - edge.x1) * x_scale, edge.y2 - edge.y1)


def perimeter(shape: Column, x_scale: Column | float = 1.0) -> Column:
    """Compute the total length of all rings in units of y, scaling x by `x_scale`."""
    return total(shape_edges(shape), lambda edge: edge_length(edge, x_scale))


def centroid(shape: Column) -> Column:
    """Compute the centroid weighted by area, or by edge length if area is zero. Use the first vertex if both are."""
    origin = shape[0][0][0]
    x0, y0 = origin.x, origin.y

    def moment(weight: Column, x: Column, y: Column, magnitude: Column) -> Column:
        return struct(
            weight.alias("weight"),
            x.alias("x"),
            y.alias("y"),
            magnitude.alias("magnitude"),
        )

    def ring_moment(ring: Column, is_shell: Column) -> Column:
        def sum_triangle_moments(triangles: Column) -> Column:
            ring_area = total(triangles.area)
            sign = signum(ring_area) * _ring_sign(is_shell)
            x = total(
                triangles, lambda triangle: triangle.area * triangle.x
            ) + ring_area * (ring[0].x - x0)
            y = total(
                triangles, lambda triangle: triangle.area * triangle.y
            ) + ring_area * (ring[0].y - y0)
            return moment(
                sign * ring_area, sign * x, sign * y, total(triangles.magnitude)
            )

        return let(_fan_triangles(ring), sum_triangle_moments)

    def edge_moment(edge: Column) -> Column:
        length = edge_length(edge)
        x = (edge.x1 + edge.x2) / 2 - x0
        y = (edge.y1 + edge.y2) / 2 - y0
        return moment(length, length * x, length * y, length)

    def weighted_centroid(moments: Column) -> Column:
        weight = total(moments.weight)
        x = try_divide(total(moments.x), weight)
        y = try_divide(total(moments.y), weight)
        return when(
            F.abs(weight) > _ROUNDING_TOLERANCE * total(moments.magnitude),
            xy(x0 + x, y0 + y),
        )

    area_centroid = let(flatten(map_rings(shape, ring_moment)), weighted_centroid)
    edge_centroid = let(transform(shape_edges(shape), edge_moment), weighted_centroid)
    return coalesce(area_centroid, edge_centroid, origin)


def orient_rings(shape: Column) -> Column:
    """Orient shells counterclockwise and holes clockwise. Degenerate rings are left unchanged."""

    def orient(ring: Column, is_shell: Column) -> Column:
        needs_reversal = (
            signed_area(ring) * _ring_sign(is_shell) <= -DEGENERATE_AREA_THRESHOLD
        )
        return when(needs_reversal, reverse(ring)).otherwise(ring)

    return map_rings(shape, orient)


def distance_to_edges(shape: Column, point: Column, x_scale: Column) -> Column:
    """Compute the distance from a point to the nearest edge in units of y, scaling x by `x_scale`."""

    def distance_to_edge(edge: Column) -> Column:
        x = (edge.x1 - point.x) * x_scale
        y = edge.y1 - point.y
        dx = (edge.x2 - edge.x1) * x_scale
        dy = edge.y2 - edge.y1
        projection = try_divide(-(x * dx + y * dy), dx * dx + dy * dy)
        clamped = least(greatest(projection, lit(0.0)), lit(1.0))
        return let(
            clamped, lambda fraction: hypot(x + fraction * dx, y + fraction * dy)
        )

    return array_min(transform(shape_edges(shape), distance_to_edge))
