"""Clip shapes to a window without computing any new coordinates.

A chain of vertices that all lie outside one side of the window is replaced by its chord. The chord also lies outside
that side, so point-in-polygon results (inside, outside or on an edge) are unchanged for every point in the window.
This is Sutherland-Hodgman clipping without the intersection points, whose rounding errors would shift the edges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, exists, get, transform

from venuescout.functions import geometry, topology
from venuescout.functions.arrays import let


def _drop_redundant_outside_vertices(
    ring: Column, is_outside: Callable[[Column], Column]
) -> Column:
    def is_needed(vertex: Column, index: Column) -> Column:
        is_redundant = (
            is_outside(vertex)
            & is_outside(get(ring, index - 1))
            & is_outside(get(ring, index + 1))
        )
        return ~is_redundant.eqNullSafe(True)

    return F.filter(ring, is_needed)


def clip_to_strip(shape: Column, axis: str, low: Column, high: Column) -> Column:
    """Return a simplified shape that matches the original wherever `axis` ("x" or "y") is between `low` and `high`."""

    def clip_ring(ring: Column, _is_shell: Column) -> Column:
        low_clipped = _drop_redundant_outside_vertices(
            ring, lambda vertex: vertex[axis] < low
        )
        return let(
            low_clipped,
            lambda rest: _drop_redundant_outside_vertices(
                rest, lambda vertex: vertex[axis] > high
            ),
        )

    def overlaps_strip(ring: Column) -> Column:
        return (array_max(ring[axis]) >= low) & (array_min(ring[axis]) <= high)

    overlapping = F.filter(shape, lambda rings: exists(rings, overlaps_strip))
    pruned = transform(
        overlapping,
        lambda rings: F.filter(rings, lambda ring, i: (i == 0) | overlaps_strip(ring)),
    )
    return geometry.map_rings(pruned, clip_ring)


def has_edge_in_box(shape: Column, box: Column) -> Column:
    """Check whether any edge of the shape intersects the box. If none does, the box is fully inside or outside it."""
    return exists(
        geometry.shape_edges(shape),
        lambda edge: topology.edge_intersects_box(edge, box),
    )
