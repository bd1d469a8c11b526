"""Spatially partitioned footprints, for querying a map window without a full table scan."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, when

from venuescout.functions import geometry
from venuescout.functions.arrays import evaluate_once
from venuescout.plans.places import Extent
from venuescout.sources.warehouse import Warehouse

FOOTPRINTS_BY_LOCATION = "footprints_by_location"

_STRIPS_PER_TILE = 64


def store_by_location(
    warehouse: Warehouse, footprints: DataFrame, tile_degrees: float = 0.5
) -> None:
    """Write all footprints with their bounding boxes, partitioned by tile and sorted by latitude strip.

    Each geometry is stored once, in the tile of its lower-left corner. Oversized, out-of-range and missing
    geometries go to the null partition. Range partitioning splits dense tiles across multiple files.
    """
    bbox_df = (
        footprints.withColumn("box", evaluate_once(geometry.bounds(col("geometry"))))
        .select("*", "box.*")
        .drop("box")
    )
    xmin, ymin, xmax, ymax = map(col, ("xmin", "ymin", "xmax", "ymax"))
    fits_tile = (greatest(xmax - xmin, ymax - ymin) < tile_degrees) & (
        greatest(F.abs(xmin), F.abs(ymin)) <= 180
    )
    tile = {
        "tile_x": when(fits_tile, floor(xmin / tile_degrees)),
        "tile_y": when(fits_tile, floor(ymin / tile_degrees)),
    }
    sort_keys = [
        *tile,
        when(fits_tile, floor(ymin / tile_degrees * _STRIPS_PER_TILE)),
        xmin,
        "objectid",
    ]
    sorted_df = (
        bbox_df.withColumns(tile)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    warehouse.replace(
        FOOTPRINTS_BY_LOCATION,
        sorted_df,
        {"tile_degrees": tile_degrees},
        partition_by=list(tile),
    )


def fetch_window(warehouse: Warehouse, window: Extent) -> DataFrame:
    """Return the stored footprints whose bounding box intersects the window.

    The tile filter prunes partitions, and the bounding box filter skips Parquet row groups and pages.
    """
    tile_size = warehouse.notes(FOOTPRINTS_BY_LOCATION)["tile_degrees"]

    def tile_filter(column: str, low: float, high: float) -> Column:
        return col(column).isNull() | col(column).between(
            math.floor(low / tile_size) - 1, math.floor(high / tile_size)
        )

    return (
        warehouse.read(FOOTPRINTS_BY_LOCATION)
        .where(
            tile_filter("tile_x", window.west, window.east)
            & tile_filter("tile_y", window.south, window.north)
        )
        .where((col("xmin") <= window.east) & (col("xmax") >= window.west))
        .where((col("ymin") <= window.north) & (col("ymax") >= window.south))
        .drop("tile_x", "tile_y")
    )
