"""Convex hulls of grouped points, and ring simplification."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id

from venuescout.functions.geometry import POINT_TYPE, SHAPE_TYPE
from venuescout.operators.batches import map_chunks, expand_ranges, unnest

_MERGE_TASKS = 256


def _half_hull(points: pd.DataFrame) -> pd.DataFrame:
    """Return one monotone chain of each key's hull, keeping only left turns. The points must be sorted."""
    key = pd.factorize(points["key"])[0]
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    chain = np.arange(len(points))
    while True:
        a, b, c = chain[:-2], chain[1:-1], chain[2:]
        is_nonconvex = (key[a] == key[c]) & (
            (x[b] - x[a]) * (y[c] - y[a]) <= (y[b] - y[a]) * (x[c] - x[a])
        )
        if not is_nonconvex.any():
            return points.iloc[chain]
        chain = np.delete(chain, np.flatnonzero(is_nonconvex) + 1)


def _hull_vertices(points: pd.DataFrame) -> pd.DataFrame:
    """Return the vertices of each key's convex hull in counterclockwise order."""
    ordered = points.drop_duplicates().sort_values(["key", "x", "y"])
    return pd.concat([_half_hull(ordered), _half_hull(ordered[::-1])]).drop_duplicates()


def _hull_ring(points: pd.DataFrame) -> pd.DataFrame:
    vertices = _hull_vertices(points)[["x", "y"]].to_dict("records")
    return pd.DataFrame(
        {"key": [points["key"].iloc[0]], "hull": [vertices + vertices[:1]]}
    )


def convex_hulls(points: DataFrame) -> DataFrame:
    """Compute the convex hull of the points (`x`, `y`) for each string `key`, as the closed ring `hull`.

    The hull of partial hulls equals the hull of all points. Each task reduces its own points and a second stage
    merges the results, so the final aggregation receives only hull vertices, regardless of group size.
    """
    partial_hulls = map_chunks(points, _hull_vertices, points.schema)
    repartitioned = partial_hulls.withColumn(
        "part", spark_partition_id() % _MERGE_TASKS
    ).repartition("key", "part")
    merged = map_chunks(repartitioned.drop("part"), _hull_vertices, points.schema)
    return merged.groupBy("key").applyInPandas(
        _hull_ring, f"key string, hull array<{POINT_TYPE}>"
    )


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, ring: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the vertices Douglas-Peucker keeps, processing all rings one recursion level at a time."""
    start = np.flatnonzero(np.diff(ring, prepend=-1))
    end = np.flatnonzero(np.diff(ring, append=-1))
    keep = np.zeros(len(ring), bool)
    keep[start] = keep[end] = True
    while (has_inner := end - start > 1).any():
        start, end = start[has_inner], end[has_inner]
        span, vertex = expand_ranges(start + 1, end)
        dx = (x[end] - x[start])[span]
        dy = (y[end] - y[start])[span]
        px = x[vertex] - x[start][span]
        py = y[vertex] - y[start][span]
        projection = np.clip(
            (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, np.finfo(float).tiny),
            0,
            1,
        )
        distance = np.hypot(px - projection * dx, py - projection * dy)
        farthest = np.lexsort((distance, span))[np.cumsum(end - start - 1) - 1]

        # A ring with fewer than four vertices so far keeps its farthest vertex even if it is within the tolerance.
        by_ring = np.lexsort((distance[farthest], ring[start]))
        max_error_spans = by_ring[np.diff(ring[start][by_ring], append=-1) != 0]
        should_split = distance[farthest] > tolerance
        should_split[max_error_spans] |= (
            np.bincount(ring, keep)[ring[start][max_error_spans]] < 4
        )
        pivot = vertex[farthest][should_split]
        keep[pivot] = True
        start = np.concatenate([start[should_split], pivot])
        end = np.concatenate([pivot, end[should_split]])
    return keep


def simplified(shape: Column, tolerance: float) -> Column:
    """Simplify a shape by removing vertices within `tolerance` degrees of the edge that replaces them."""

    @arrow_udf(SHAPE_TYPE)
    def simplify(shapes: pa.Array) -> pa.Array:
        x, y, (polygon_shape, ring_polygon, ring) = unnest(shapes)
        keep = _douglas_peucker(x, y, ring, tolerance)
        nested = pa.StructArray.from_arrays(
            [pa.array(x[keep]), pa.array(y[keep])], ["x", "y"]
        )
        for parent, lists in (
            (ring[keep], ring_polygon),
            (ring_polygon, polygon_shape),
            (polygon_shape, shapes),
        ):
            offsets = np.searchsorted(parent, np.arange(len(lists) + 1))
            nested = pa.ListArray.from_arrays(offsets.astype(np.int32), nested)
        return nested

    return simplify(shape)
