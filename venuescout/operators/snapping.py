"""Snap points to the nearest shape within a small search radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, min_by, when

from venuescout.functions import geometry, sphere, topology
from venuescout.functions.arrays import evaluate_once
from venuescout.operators import cells, grid_join

# Tolerance in meters for treating two distances as equal.
MICROMETER = 1e-6

# Sentinel distance that ranks a shape containing the point ahead of all others.
_INSIDE_SENTINEL = -1.0


def _expand_box(box: Column, meters: float) -> Column:
    """Expand a bounding box to cover every point within `meters` of it."""
    y_margin = (meters + MICROMETER) / sphere.METERS_PER_DEGREE
    max_abs_latitude = least(
        greatest(F.abs(box.ymin), F.abs(box.ymax)) + y_margin, lit(90.0)
    )
    x_margin = y_margin / sphere.longitude_scale(max_abs_latitude)
    return geometry.box(
        box.xmin - x_margin,
        box.ymin - y_margin,
        box.xmax + x_margin,
        box.ymax + y_margin,
    )


def _distance_to_shape(shape: Column, point: Column) -> Column:
    degrees = geometry.distance_to_edges(shape, point, sphere.longitude_scale(point.y))
    return when(topology.contains(shape, point), _INSIDE_SENTINEL).otherwise(
        degrees * sphere.METERS_PER_DEGREE
    )


def nearest_shapes(points: DataFrame, shapes: DataFrame, meters: float) -> DataFrame:
    """Return `label`, `is_inside` and `distance_m` of the nearest shape for each distinct `point` with one within `meters`.

    `shapes` must have `geometry` and a sortable `label`. Distance is measured to the nearest edge in a planar projection
    true to scale at the point, and is 0 inside the shape. Ties within a micrometer go to the smallest label.
    """
    point = col("point")
    distance = col("distance_m")
    search_boxes = cells.with_box(shapes).withColumn(
        "box", evaluate_once(_expand_box(col("box"), meters))
    )
    return (
        grid_join.points_in_boxes(points.select(point).distinct(), search_boxes)
        .withColumn(
            "distance_m", evaluate_once(_distance_to_shape(col("geometry"), point))
        )
        .where(distance <= meters)
        # Deduplicate identical shapes to keep the window partitions below small.
        .groupBy(point, distance)
        .agg(F.min("label").alias("label"))
        .withColumn("least", F.min(distance).over(Window.partitionBy(point)))
        .where(distance <= col("least") + MICROMETER)
        .groupBy(point)
        .agg(
            F.min("label").alias("label"), min_by(distance, "label").alias("distance_m")
        )
        .withColumn("is_inside", distance == _INSIDE_SENTINEL)
        .withColumn("distance_m", when(distance < MICROMETER, 0.0).otherwise(distance))
    )
