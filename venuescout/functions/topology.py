"""Exact planar predicates: containment, edge intersection and shape validity.

An *outline* is a shape with each ring stored as ``struct<is_shell, edges>``. A horizontal ray only intersects
edges at its own latitude, so an outline filtered to a latitude band gives correct results for points in that band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    exists,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from venuescout.functions import geometry
from venuescout.functions.arrays import let, total

# Up to this many edges, pairwise comparison is cheaper than splitting them into latitude bands first.
_SMALL_EDGE_COUNT = 24


def _orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return 1 if (x, y) is left of the edge's line, -1 if right of it, and 0 if collinear."""
    x1, y1 = edge.x1, edge.y1
    return signum((edge.x2 - x1) * (y - y1) - (edge.y2 - y1) * (x - x1))


def ring_parity(edges: Column, point: Column) -> Column:
    """Return 1 if the point is inside the ring by the even-odd rule, 0 if outside, and null if on an edge."""
    x, y = point.x, point.y

    def count_crossings(edge: Column) -> Column:
        x1 = edge.x1
        y1 = edge.y1
        x2 = edge.x2
        y2 = edge.y2
        side = _orientation(edge, x, y)
        return (
            when(
                (least(y1, y2) > y) | (greatest(y1, y2) < y) | (greatest(x1, x2) < x), 0
            )
            .when((side == 0) & (least(x1, x2) <= x), lit(None))
            .when(((y1 > y) != (y2 > y)) & ((side > 0) == (y2 > y1)), 1)
            .otherwise(0)
        )

    return total(edges, count_crossings, zero=0) % 2


def outline_ring(is_shell: Column, edges: Column) -> Column:
    return struct(is_shell.alias("is_shell"), edges.alias("edges"))


def encloses(polygons: Column, point: Column) -> Column:
    """Check whether a point is inside a shell of an outline, outside that shell's holes, and not on any edge."""

    def signed_parity(ring: Column) -> Column:
        return ring_parity(ring.edges, point) * when(ring.is_shell, 1).otherwise(-1)

    def is_inside(rings: Column) -> Column:
        return (total(rings, signed_parity, zero=0) == 1).cast("int")

    return coalesce(total(polygons, is_inside, zero=0) > 0, lit(False))


def contains(shape: Column, point: Column) -> Column:
    """Check whether a shape strictly contains a point."""

    def prune_ring(ring: Column, is_shell: Column) -> Column:
        return outline_ring(is_shell, geometry.edges_at_latitude(ring, point.y))

    return encloses(geometry.map_rings(shape, prune_ring), point)


def edge_box(edge: Column) -> Column:
    x1 = edge.x1
    y1 = edge.y1
    x2 = edge.x2
    y2 = edge.y2
    return geometry.box(
        least(x1, x2), least(y1, y2), greatest(x1, x2), greatest(y1, y2)
    )


def _straddle_sign(edge: Column, other: Column) -> Column:
    """Return -1 if the endpoints of `other` are on opposite sides of the edge's line, 0 if one is on it, else 1."""
    return _orientation(edge, other.x1, other.y1) * _orientation(
        edge, other.x2, other.y2
    )


def edges_cross(a: Column, b: Column) -> Column:
    """Check whether two edges intersect at a single point that is not an endpoint of either."""
    return (_straddle_sign(a, b) < 0) & (_straddle_sign(b, a) < 0)


def edges_intersect(a: Column, b: Column) -> Column:
    """Check whether two edges share at least one point."""
    return (
        geometry.boxes_intersect(edge_box(a), edge_box(b))
        & (_straddle_sign(a, b) <= 0)
        & (_straddle_sign(b, a) <= 0)
    )


def edge_intersects_box(edge: Column, bbox: Column) -> Column:
    """Check whether an edge intersects a box: their bounds intersect and the corners are not all on one side of it."""
    sides = [
        _orientation(edge, x, y)
        for x in (bbox.xmin, bbox.xmax)
        for y in (bbox.ymin, bbox.ymax)
    ]
    return geometry.boxes_intersect(edge_box(edge), bbox) & (
        F.abs(sum(sides[1:], sides[0])) != len(sides)
    )


def has_crossing(shape: Column) -> Column:
    """Check whether any two edges of a shape cross.

    For a large shape with n edges, comparisons are limited to edges within each of about sqrt(n) latitude bands.
    """

    def any_pair_crosses(edges: Column) -> Column:
        return exists(edges, lambda a: exists(edges, lambda b: edges_cross(a, b)))

    def check_edges(edges: Column) -> Column:
        count = size(edges)
        step = ceil(sqrt(count)).cast("int")

        def edges_in_band(low: Column, high: Column) -> Column:
            return F.filter(
                edges,
                lambda e: (greatest(e.y1, e.y2) >= low) & (least(e.y1, e.y2) <= high),
            )

        def check_bands(ys: Column) -> Column:
            return exists(
                sequence(lit(0), count - 1, step),
                lambda start: let(
                    edges_in_band(ys[start], ys[least(start + step, count - 1)]),
                    any_pair_crosses,
                ),
            )

        return when(count <= _SMALL_EDGE_COUNT, any_pair_crosses(edges)).otherwise(
            let(sort_array(edges.y1), check_bands)
        )

    return let(geometry.shape_edges(shape), check_edges)


def has_flat_ring(shape: Column) -> Column:
    """Check whether any ring is degenerate (has near-zero area)."""
    return exists(
        flatten(shape),
        lambda ring: F.abs(geometry.signed_area(ring))
        < geometry.DEGENERATE_AREA_THRESHOLD,
    )


def has_stray_hole(shape: Column) -> Column:
    """Check whether any hole has a vertex strictly outside its shell."""

    def has_hole_outside_shell(rings: Column) -> Column:
        hole_vertices = flatten(F.slice(rings, 2, size(rings)))
        return (size(rings) > 1) & let(
            geometry.ring_edges(rings[0]),
            lambda shell: exists(
                hole_vertices, lambda vertex: ring_parity(shell, vertex).eqNullSafe(0)
            ),
        )

    return exists(shape, has_hole_outside_shell)


def is_sound(shape: Column) -> Column:
    """Check that a shape is non-null and has no degenerate rings, crossing edges or holes outside their shell."""
    is_invalid = has_flat_ring(shape) | has_crossing(shape) | has_stray_hole(shape)
    return when(shape.isNull(), False).otherwise(~is_invalid)
