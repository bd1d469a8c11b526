"""Footprint and district geometry: validation, measurements, overlaps and map outlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from venuescout.functions import geometry, sphere, topology, wkt
from venuescout.functions.arrays import evaluate_once
from venuescout.functions.identifiers import is_placeholder_bin
from venuescout.functions.text import ZERO, is_populated
from venuescout.operators import cells, graph, grid_join, outlines, overlay
from venuescout.operators.dissolve import dissolve_shapes
from venuescout.operators.regions import RegionIndex
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import named
from venuescout.scratch import materialize
from venuescout.sources.geojson import FEATURE_KEY

METERS_PER_FOOT = 0.3048
MIN_AREA_M2 = 1e-6

_SHARE_DECIMALS = 12


def _drop_null_geometries(df: DataFrame) -> DataFrame:
    return df.where(col("geometry").isNotNull())


def _filter_valid_footprints(footprints: DataFrame) -> DataFrame:
    shapes = footprints.select("objectid", "bin", "geometry")
    return (
        shapes.withColumn("is_sound", evaluate_once(topology.is_sound(col("geometry"))))
        .where("is_sound")
        .drop("is_sound")
    )


def validate_geometries(footprints: DataFrame) -> DataFrame:
    """Check each parsed geometry for defects that distort centroids and containment tests."""
    shape = col("geometry")
    defect_checks = {
        "has_flat_ring": topology.has_flat_ring(shape),
        "has_crossing": topology.has_crossing(shape),
        "has_stray_hole": topology.has_stray_hole(shape),
    }
    zero_length_edges = F.filter(
        geometry.shape_edges(shape),
        lambda edge: (edge.x1 == edge.x2) & (edge.y1 == edge.y2),
    )
    audit = _drop_null_geometries(footprints).select(
        "objectid",
        *named(defect_checks),
        size(zero_length_edges).alias("n_repeated_vertices"),
    )
    return audit.withColumn("is_sound", ~greatest(*defect_checks))


def _ground_scale(shape: Column) -> Column:
    latitudes = geometry.vertices(shape).y
    return sphere.longitude_scale((array_min(latitudes) + array_max(latitudes)) / 2)


def ground_area(shape: Column) -> Column:
    """Return the area in square meters, using an equirectangular projection at the geometry's middle latitude."""
    return geometry.area(shape) * _ground_scale(shape) * sphere.METERS_PER_DEGREE**2


def measures(footprints: DataFrame) -> DataFrame:
    """Compute each footprint's area and perimeter, and their ratios to the source values declared in feet."""
    shape = col("geometry")
    area = col("area_m2")
    perimeter = col("perimeter_m")

    def ratio_to_declared(
        measured: Column, declared_col: str, unit_factor: float
    ) -> Column:
        return when(col(declared_col) > 0, measured / unit_factor / col(declared_col))

    return (
        _drop_null_geometries(footprints)
        .withColumn("scale", evaluate_once(_ground_scale(shape)))
        .withColumn(
            "perimeter_m",
            geometry.perimeter(shape, col("scale")) * sphere.METERS_PER_DEGREE,
        )
        .withColumn("area_m2", ground_area(shape))
        .withColumn("area_m2", when(area < MIN_AREA_M2, 0.0).otherwise(area))
        .select(
            "objectid",
            area,
            perimeter,
            ratio_to_declared(area, "shape_area", METERS_PER_FOOT**2).alias(
                "area_ratio"
            ),
            ratio_to_declared(perimeter, "length", METERS_PER_FOOT).alias(
                "perimeter_ratio"
            ),
        )
    )


def classify_against_boundary(footprints: DataFrame, boundary: DataFrame) -> DataFrame:
    """Classify each footprint as inside a boundary feature, crossing the boundary or outside it."""
    relations = RegionIndex(boundary, FEATURE_KEY).relate(
        footprints, ["objectid", "bin"]
    )
    relation = (
        when(col("is_inside"), "inside")
        .when(col("n_regions") == 0, "outside")
        .otherwise("crossing")
    )
    return relations.select(
        "objectid",
        "bin",
        col("n_regions").alias("n_features"),
        relation.alias("relation"),
    )


def find_overlaps(footprints: DataFrame, min_overlap_ratio: float = 0.01) -> DataFrame:
    """Find pairs of valid footprints whose intersection covers at least `min_overlap_ratio` of the smaller one.

    Pairs are prefiltered by bounding box overlap. Ratios are rounded so that identical geometries give exactly 1.
    """
    a = col("a")
    b = col("b")
    overlap_ratio = col("overlap_share")
    shapes = cells.with_box(_filter_valid_footprints(footprints)).withColumn(
        "area", overlay.covered_area(array("geometry"))
    )
    width = least(a.box.xmax, b.box.xmax) - greatest(a.box.xmin, b.box.xmin)
    height = least(a.box.ymax, b.box.ymax) - greatest(a.box.ymin, b.box.ymin)
    intersection_area = overlay.covered_area(array(a.geometry, b.geometry), depth=2)

    def ratio_to_smaller(area: Column) -> Column:
        return F.round(try_divide(area, least(a.area, b.area)), _SHARE_DECIMALS)

    return (
        grid_join.find_intersecting_boxes(materialize(shapes), "objectid")
        .where(ratio_to_smaller(width * height) >= min_overlap_ratio)
        .withColumn("overlap_share", evaluate_once(ratio_to_smaller(intersection_area)))
        .where(overlap_ratio >= min_overlap_ratio)
        .select(
            least(a.objectid, b.objectid).alias("objectid_a"),
            greatest(a.objectid, b.objectid).alias("objectid_b"),
            overlap_ratio,
            coalesce(a.bin == b.bin, lit(False)).alias("same_bin"),
        )
    )


def dissolve_by_bin(footprints: DataFrame) -> DataFrame:
    """Dissolve valid footprints into one geometry per non-placeholder BIN, counting overlapping area once.

    Each part is measured and serialized to WKT within its partition, so the final aggregation shuffles only
    measurements and text.
    """
    bin_col = col("bin")
    shape = col("geometry")
    bbox = col("box")
    valid_footprints = _filter_valid_footprints(
        footprints.where(is_populated(bin_col) & ~is_placeholder_bin(bin_col))
    )
    shapes = materialize(valid_footprints.withColumnRenamed("objectid", "node"))
    parts = dissolve_shapes(shapes, "bin").select(
        bin_col,
        geometry.area(shape).alias("area"),
        geometry.bounds(shape).alias("box"),
        transform(shape, wkt.rings_text).alias("texts"),
    )
    merged = parts.groupBy(bin_col).agg(
        F.sum("area").alias("area"),
        *named(
            {
                "xmin": F.min(bbox.xmin),
                "ymin": F.min(bbox.ymin),
                "xmax": F.max(bbox.xmax),
                "ymax": F.max(bbox.ymax),
            }
        ),
        wkt.format_multipolygon(sort_array(flatten(collect_list("texts")))).alias(
            "merged_wkt"
        ),
    )
    return (
        shapes.groupBy(bin_col)
        .agg(count("*").alias("n_footprints"))
        .join(merged, "bin")
    )


def district_outlines(landmarks: DataFrame) -> DataFrame:
    """Compute the convex hull of the landmark entries in each historic district."""
    district = col("historic_district")
    hull = col("hull")
    entries = materialize(
        _drop_null_geometries(landmarks)
        .where(is_populated(district, ZERO))
        .select(district.alias("key"), "geometry")
    )
    hulls = outlines.convex_hulls(
        entries.select("key", inline(geometry.vertices(col("geometry"))))
    )
    shape = array(array(hull))
    return hulls.join(entries.groupBy("key").count(), "key").select(
        col("key").alias("historic_district"),
        col("count").alias("n_entries"),
        geometry.area(shape).alias("hull_area"),
        geometry.perimeter(shape).alias("hull_perimeter"),
        when(size(hull) >= 4, wkt.format_polygon(array(hull))).alias("hull_wkt"),
    )


def simplify(footprints: DataFrame, tolerance: float = 0.000005) -> DataFrame:
    """Simplify each footprint to reduce its vertex count. The default tolerance is about half a meter."""
    shape = col("geometry")
    simplified = col("simplified")
    return (
        _drop_null_geometries(footprints)
        .withColumn("simplified", outlines.simplified(shape, tolerance))
        .select(
            "objectid",
            size(geometry.vertices(shape)).alias("n_vertices"),
            size(geometry.vertices(simplified)).alias("n_kept"),
            simplified,
        )
    )


def find_attached_groups(footprints: DataFrame) -> DataFrame:
    """Assign each footprint to a connected component of buildings linked by shared vertices."""
    distinct_vertices = array_distinct(geometry.vertices(col("geometry"))).alias(
        "corners"
    )
    shapes = materialize(
        _drop_null_geometries(footprints).select("objectid", "bin", distinct_vertices)
    )
    vertices = shapes.select(col("objectid").alias("source"), inline("corners"))
    # Link all footprints at a vertex to the one with the lowest ID, which connects them without an all-pairs join.
    targets = vertices.groupBy("x", "y").agg(
        F.min("source").alias("target"), count("*").alias("count")
    )
    links = skew_join(
        vertices,
        targets.where("count > 1"),
        ["x", "y"],
        where=col("source") != col("target"),
    )
    return graph.group_by_links(
        shapes.drop("corners"),
        "objectid",
        links,
        group_id=F.min("objectid"),
        n_footprints=count("*"),
        n_bins=count_distinct("bin"),
    )
