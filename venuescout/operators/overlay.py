"""Union and intersection of shapes, which Spark's built-in functions cannot express.

The plane is decomposed into horizontal slabs at every vertex and edge intersection. Edges do not cross within
a slab, so a left-to-right sweep determines coverage regardless of ring orientation or overlap. Each row is
processed independently, with vectorized operations over a whole Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from venuescout.functions.geometry import DEGENERATE_AREA_THRESHOLD, SHAPE_TYPE
from venuescout.operators.batches import expand_ranges, unnest

# Distance in degrees within which two computed points are treated as equal: a tenth of a micrometer.
_COORDINATE_TOLERANCE = 1e-12

# Maximum deviation in degrees for a point to count as collinear: about the spacing of doubles at typical longitudes.
_COLLINEAR_TOLERANCE = 3e-14

_MAX_BATCH_BYTES = 1 << 19


class _SlabEdges(NamedTuple):
    """Edges where coverage begins (`change` 1) or ends (-1) in each slab, relative to the row's `origin`."""

    row: np.ndarray
    change: np.ndarray
    x_low: np.ndarray
    y_low: np.ndarray
    x_high: np.ndarray
    y_high: np.ndarray
    origin: np.ndarray


def _coverage_transitions(
    deltas: np.ndarray,
    groups: np.ndarray,
    is_inside: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Mark where each group's running sum of `deltas` starts (1) or stops (-1) satisfying `is_inside`."""
    order = np.argsort(groups, kind="stable")
    changes = np.empty_like(deltas)
    changes[order] = np.diff(
        is_inside(np.cumsum(deltas[order])).astype(deltas.dtype), prepend=0
    )
    return changes


def _compute_slab_edges(batch: pa.Array, depth: int) -> _SlabEdges:
    """Compute the slab edges that bound the area covered by at least `depth` of each row's shapes."""
    x, y, (shape_row, polygon_shape, ring_polygon, ring) = unnest(batch)
    row = shape_row[polygon_shape[ring_polygon[ring]]]
    origin = np.zeros((len(batch), 2))
    origin[row] = np.column_stack([x, y])
    x, y = x - origin[row, 0], y - origin[row, 1]
    start = np.flatnonzero((ring[:-1] == ring[1:]) & (y[:-1] != y[1:]))
    low = start + (y[start] > y[start + 1])
    high = start + (y[start] < y[start + 1])

    # Complex numbers sort by their real part first, which keeps the slab boundaries of different rows separate.
    level = row + 1j * y
    cuts = np.unique(level)
    while True:
        edge, slab = expand_ranges(
            np.searchsorted(cuts, level[low]), np.searchsorted(cuts, level[high])
        )
        a, b = low[edge], high[edge]
        heights = cuts.imag[[slab, slab + 1]]
        xs = x[a] + (x[b] - x[a]) * ((heights - y[a]) / (y[b] - y[a]))
        order = np.lexsort((xs.sum(axis=0), slab))
        a = a[order]
        slab = slab[order]
        heights = heights[:, order]
        xs = xs[:, order]
        gap_low, gap_high = np.diff(xs)
        swaps = np.flatnonzero(
            (np.diff(slab) == 0)
            & (np.minimum(gap_low, gap_high) < -_COORDINATE_TOLERANCE)
        )
        fraction = gap_low[swaps] / (gap_low[swaps] - gap_high[swaps])
        crossings = cuts[slab[swaps]] + 1j * fraction * (
            heights[1, swaps] - heights[0, swaps]
        )
        refined = np.union1d(cuts, crossings)
        if len(refined) == len(cuts):
            break
        cuts = refined

    is_shell = np.diff(ring_polygon, prepend=-1) != 0
    polygon = ring_polygon[ring[a]]
    change = _coverage_transitions(
        np.ones(len(a), np.int64), ring[a], lambda edges: edges % 2 == 1
    )
    change = _coverage_transitions(
        np.where(is_shell[ring[a]], change, -change), polygon, lambda rings: rings == 1
    )
    change = _coverage_transitions(
        change, polygon_shape[polygon], lambda polygons: polygons > 0
    )
    change = _coverage_transitions(change, slab, lambda shapes: shapes >= depth)
    mask = change != 0
    return _SlabEdges(
        row[a][mask],
        change[mask],
        xs[0, mask],
        heights[0, mask],
        xs[1, mask],
        heights[1, mask],
        origin,
    )


class _BoundarySegments(NamedTuple):
    """Directed segments with the interior on their left, sorted by the row, x and y of their `start`.

    `start` and `end` are vertex indexes. Each vertex has a `row`, and its coordinates in `place` as x + iy.
    """

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    place: np.ndarray


def _build_boundary_segments(edges: _SlabEdges) -> _BoundarySegments:
    row = np.tile(edges.row, 2)
    x = np.r_[edges.x_low, edges.x_high]
    y = np.r_[edges.y_low, edges.y_high]
    order = np.lexsort((x, y, row))
    row, x, y = row[order], x[order], y[order]
    is_new = (
        (np.diff(row, prepend=-1) != 0)
        | (np.diff(y, prepend=0) != 0)
        | (np.diff(x, prepend=0) > _COORDINATE_TOLERANCE)
    )
    low, high = np.split((np.cumsum(is_new) - 1)[np.argsort(order)], 2)
    row = row[is_new]
    coords = (x + 1j * y)[is_new]
    count = is_new.sum()

    # Edges shared by two pieces cancel out. Net flow into a slab boundary continues horizontally to the next edge.
    edge_keys, edge_index = np.unique(high * count + low, return_inverse=True)
    horizontal_flow = np.cumsum(
        np.bincount(low, edges.change, count) - np.bincount(high, edges.change, count)
    )
    endpoints = np.c_[
        np.array(np.divmod(edge_keys, count)), np.arange(count) + [[0], [1]]
    ]
    flow = np.r_[np.bincount(edge_index, edges.change), horizontal_flow].astype(int)
    start, end = np.repeat(
        np.where(flow > 0, endpoints, endpoints[::-1]), np.abs(flow), axis=1
    )
    order = np.lexsort((coords.imag[start], coords.real[start], row[start]))
    return _BoundarySegments(start[order], end[order], row, coords)


def _next_index_in_group(groups: np.ndarray) -> np.ndarray:
    """Return the next index within each run of equal `groups`, wrapping around at the end of the run."""
    next_index = np.arange(1, len(groups) + 1)
    next_index[np.diff(groups, append=-1) != 0] = np.flatnonzero(
        np.diff(groups, prepend=-1)
    )
    return next_index


def _find_successors(
    boundary: _BoundarySegments, loop: np.ndarray, turn: int
) -> np.ndarray:
    """Find each segment's successor in its `loop`, taking the leftmost (`turn` 1) or rightmost (-1) turn at its end.

    Incoming and outgoing segments around a vertex are matched like parentheses, so each is used exactly once.
    """
    count = len(loop)
    heading = boundary.place[boundary.end] - boundary.place[boundary.start]
    vertex_key = np.r_[boundary.end, boundary.start] * count + np.tile(loop, 2)
    by_angle = np.lexsort((-turn * np.angle(np.r_[-heading, heading]), vertex_key))
    is_outgoing = by_angle >= count
    depth = np.cumsum(1 - 2 * is_outgoing) + is_outgoing
    by_depth = np.lexsort((depth, vertex_key[by_angle]))
    event = by_angle[by_depth]
    paired = event[
        _next_index_in_group(
            np.cumsum(
                np.diff([vertex_key[event], depth[by_depth]], prepend=0).any(axis=0)
            )
        )
    ]
    successors = np.empty(count, np.intp)
    successors[event[event < count]] = paired[event < count] - count
    return successors


def _find_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of a permutation, return its cycle's minimum and the steps from that minimum to the element."""
    root = np.arange(len(successors))
    steps = np.zeros(len(successors), int)
    prev = np.argsort(successors)
    stride = 1
    while (is_less := root[prev] < root).any():
        root = np.where(is_less, root[prev], root)
        steps = np.where(is_less, steps[prev] + stride, steps)
        prev, stride = prev[prev], 2 * stride
    return root, steps


def _trace_rings(boundary: _BoundarySegments) -> tuple[np.ndarray, np.ndarray]:
    """Trace the boundary into simple rings, returning ring and vertex indexes in traversal order."""
    # Turning left separates touching pieces. Turning right within each loop then separates the holes that touch it.
    loop, _ = _find_cycles(
        _find_successors(boundary, np.zeros(len(boundary.start), int), 1)
    )
    ring, steps = _find_cycles(_find_successors(boundary, loop, -1))
    order = np.lexsort((steps, ring))
    ring = np.cumsum(steps[order] == 0) - 1
    vertex = boundary.start[order]
    is_required = (steps[order] == 0) | (np.bincount(boundary.start)[vertex] > 1)
    # Drop collinear points left by the slabs, but never adjacent ones in one pass, as both may mark the same corner.
    while True:
        next_index = _next_index_in_group(ring)
        outgoing = boundary.place[vertex[next_index]] - boundary.place[vertex]
        incoming = np.roll(outgoing, 1)
        offset = np.abs((incoming.conj() * outgoing).imag) / np.maximum(
            np.abs(incoming), np.abs(outgoing)
        ).clip(1e-300)
        is_redundant = ~is_required & (offset <= _COLLINEAR_TOLERANCE)
        if not is_redundant.any():
            return ring, vertex
        position = np.arange(len(ring))
        keep = (
            position - np.maximum.accumulate(np.where(is_redundant, 0, position))
        ) % 2 == 0
        ring = ring[keep]
        vertex = vertex[keep]
        is_required = is_required[keep]


def _assign_shells(
    ring: np.ndarray, coords: np.ndarray, row: np.ndarray, area: np.ndarray
) -> np.ndarray:
    """Map shells to themselves, holes to their smallest enclosing shell, and degenerate or orphaned rings to -1."""
    shells = np.flatnonzero(area >= DEGENERATE_AREA_THRESHOLD)
    holes = np.flatnonzero(area <= -DEGENERATE_AREA_THRESHOLD)
    shell_of = np.full(len(area), -1)
    shell_of[shells] = shells
    offsets = np.searchsorted(ring, np.arange(len(area) + 1))
    next_index = _next_index_in_group(ring)
    hole, shell = expand_ranges(
        *(np.searchsorted(row[shells], row[holes], side) for side in ("left", "right"))
    )
    hole, shell = holes[hole], shells[shell]
    pair, edge = expand_ranges(offsets[shell], offsets[shell + 1])
    probe = ((coords[offsets[hole]] + coords[offsets[hole] + 1]) / 2)[pair]
    a = coords[edge] - probe
    b = coords[next_index[edge]] - probe
    crosses_ray = ((a.imag > 0) != (b.imag > 0)) & (
        ((a.conj() * b).imag > 0) == (b.imag > 0)
    )
    enclosing = np.flatnonzero(np.bincount(pair, crosses_ray, len(hole)) % 2)
    enclosing = enclosing[np.argsort(area[shell[enclosing]], kind="stable")]
    enclosed_holes, smallest = np.unique(hole[enclosing], return_index=True)
    shell_of[enclosed_holes] = shell[enclosing[smallest]]
    return shell_of


def _compute_unions(batch: pa.Array) -> pa.Array:
    edges = _compute_slab_edges(batch, 1)
    boundary = _build_boundary_segments(edges)
    ring, vertex = _trace_rings(boundary)
    coords = boundary.place[vertex]
    first = np.flatnonzero(np.diff(ring, prepend=-1))
    local_coords = coords - coords[first][ring]
    sizes = np.bincount(ring)
    row = boundary.row[vertex[first]]
    area = (
        np.bincount(
            ring, (local_coords.conj() * local_coords[_next_index_in_group(ring)]).imag
        )
        / 2
    )
    shell = _assign_shells(ring, coords, row, area)
    order = np.lexsort((area, area < 0, shell, area[shell], row))
    order = order[shell[order] >= 0]

    def to_list_array(starts: np.ndarray, items: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(starts, len(items)).astype(np.int32), items
        )

    out_ring, position = expand_ranges(np.zeros(len(order), int), sizes[order] + 1)
    points = coords[first[order][out_ring] + position % sizes[order][out_ring]]
    origin = edges.origin[row[order][out_ring]]
    vertices = pa.StructArray.from_arrays(
        [points.real + origin[:, 0], points.imag + origin[:, 1]], ["x", "y"]
    )
    shells = np.flatnonzero(area[order] > 0)
    polygons = to_list_array(
        shells, to_list_array(np.flatnonzero(position == 0), vertices)
    )
    return to_list_array(
        np.searchsorted(row[order][shells], np.arange(len(batch))), polygons
    )


def _split_batch(batch: pa.Array) -> Iterator[pa.Array]:
    """Halve a batch until its parts are small enough for their slabs to fit in memory."""
    if len(batch) > 1 and batch.nbytes > _MAX_BATCH_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    else:
        yield batch


def union(shapes: Column) -> Column:
    """Return the union of an array of shapes as one valid shape. Self-intersecting rings use the even-odd rule."""

    @arrow_udf(SHAPE_TYPE)
    def union_of_shapes(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([_compute_unions(part) for part in _split_batch(batch)])

    return union_of_shapes(shapes)


def covered_area(shapes: Column, depth: int = 1) -> Column:
    """Return the area covered by at least `depth` of the shapes in an array."""

    def compute_areas(batch: pa.Array) -> np.ndarray:
        edges = _compute_slab_edges(batch, depth)
        signed_areas = (
            -edges.change
            * (edges.x_low + edges.x_high)
            / 2
            * (edges.y_high - edges.y_low)
        )
        return np.bincount(edges.row, signed_areas, len(batch))

    @arrow_udf("double")
    def area_of_shapes(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([compute_areas(part) for part in _split_batch(batch)]),
            pa.float64(),
        )

    return area_of_shapes(shapes)
