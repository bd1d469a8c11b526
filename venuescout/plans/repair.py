"""Repair invalid footprint geometries so that their buildings can be matched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    atan2,
    col,
    cos,
    flatten,
    forall,
    lit,
    regexp_replace,
    sin,
    size,
    transform,
    when,
)

from venuescout.functions import geometry, topology, wkt
from venuescout.functions.arrays import let, evaluate_once
from venuescout.operators import overlay
from venuescout.plans import loads
from venuescout.plans.shapes import ground_area
from venuescout.scratch import materialize

# Buffer distance for zero-area geometries, in degrees (about half a meter).
HALF_WIDTH = 0.000005

_LINESTRING_PATTERN = r"(?is)\A\s*LINESTRING\s*(\(.*\))\s*\z"


def _close_ring(ring: Column, _is_shell: Column) -> Column:
    is_closed = wkt.is_closed(ring) & (size(ring) > 1)
    return when(is_closed, ring).otherwise(array_append(ring, ring[0]))


def _buffer_edge(edge: Column) -> Column:
    """Return a rectangular buffer extending `HALF_WIDTH` beyond the edge on all sides."""
    angle = atan2(edge.y2 - edge.y1, edge.x2 - edge.x1)
    dx = cos(angle) * HALF_WIDTH
    dy = sin(angle) * HALF_WIDTH
    corners = [
        geometry.xy(edge.x1 - dx + dy, edge.y1 - dy - dx),
        geometry.xy(edge.x2 + dx + dy, edge.y2 + dy - dx),
        geometry.xy(edge.x2 + dx - dy, edge.y2 + dy + dx),
        geometry.xy(edge.x1 - dx - dy, edge.y1 - dy + dx),
    ]
    return array(array(array(*corners, corners[0])))


def _buffer_edges(shape: Column) -> Column:
    """Buffer each edge of nonzero length, or return one square if the geometry is a single point."""
    edges = geometry.shape_edges(shape)
    nonzero_edges = F.filter(edges, lambda edge: geometry.edge_length(edge) > 0)
    return transform(
        when(size(nonzero_edges) > 0, nonzero_edges).otherwise(F.slice(edges, 1, 1)),
        _buffer_edge,
    )


def _diagnose_shapes(raw_footprints: DataFrame) -> DataFrame:
    wkt_text = col("the_geom")
    original_shape = col("written")
    shape = col("geometry")
    rings = wkt.parse_rings(
        regexp_replace(wkt_text, _LINESTRING_PATTERN, "POLYGON ($1)")
    )
    finite_rings = let(
        rings,
        lambda parsed: when(wkt.has_finite_vertices(geometry.vertices(parsed)), parsed),
    )
    defect_checks = {
        "line": wkt_text.rlike(_LINESTRING_PATTERN),
        "unclosed_ring": ~forall(flatten(original_shape), wkt.is_closed),
        "flat_ring": topology.has_flat_ring(shape),
        "crossing": topology.has_crossing(shape),
        "stray_hole": topology.has_stray_hole(shape),
    }
    detected_defects = array_compact(
        array(*(when(condition, name) for name, condition in defect_checks.items()))
    )
    defects = when(shape.isNull(), lit(["unreadable"])).otherwise(detected_defects)
    return (
        loads.empty_as_null(raw_footprints, ["objectid", "bin", "the_geom"])
        .where(~wkt.is_empty_shape(wkt_text))
        .withColumn("written", evaluate_once(finite_rings))
        .withColumn(
            "geometry", evaluate_once(geometry.map_rings(original_shape, _close_ring))
        )
        .select("objectid", "bin", shape, defects.alias("defects"))
    )


def repair_shapes(raw_footprints: DataFrame) -> DataFrame:
    """Return each non-empty raw footprint with its `defects` and a valid `geometry`.

    Unclosed rings and linestrings are closed. Intersecting rings are split into simple polygons covering the
    same area under the even-odd rule, and holes are clipped to their shell. A geometry left with zero area is
    buffered along its edges to a width of about a meter. `status` is 'sound' for an unchanged geometry,
    'repaired', or 'unrepairable' for WKT that is truncated or does not describe an outline.
    """
    shape = col("geometry")
    diagnosed = materialize(_diagnose_shapes(raw_footprints))
    needs_repair = shape.isNotNull() & (size("defects") > 0)
    rebuilt = materialize(
        diagnosed.where(needs_repair).withColumn("rebuilt", overlay.union(array(shape)))
    )
    has_area = size("rebuilt") > 0
    buffered = rebuilt.where(~has_area).withColumn(
        "strips", evaluate_once(_buffer_edges(shape))
    )
    buffered = buffered.withColumn("rebuilt", overlay.union(col("strips"))).drop(
        "strips"
    )
    repaired = (
        rebuilt.where(has_area).union(buffered).withColumn("geometry", col("rebuilt"))
    )
    status = (
        when(shape.isNull(), "unrepairable")
        .when(needs_repair, "repaired")
        .otherwise("sound")
    )
    combined = diagnosed.where(~needs_repair).unionByName(
        repaired.select(*diagnosed.columns)
    )
    return combined.select(
        "objectid",
        "bin",
        status.alias("status"),
        "defects",
        ground_area(shape).alias("area_m2"),
        shape,
    )
