"""Flatten OSM elements into a table of places with coordinates."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    map_filter,
    nullif,
    size,
    to_json,
    when,
)

from venuescout.functions.geometry import point_or_null

PLACE_KEY = ("osm_type", "osm_id")

# Tags that determine an element's category, in order of precedence.
CATEGORY_TAGS = ("amenity", "shop", "tourism", "craft", "office", "leisure")

# Tags promoted to top-level columns.
COLUMN_TAGS = (
    "name",
    *CATEGORY_TAGS,
    "cuisine",
    "brand",
    "opening_hours",
    "phone",
    "website",
    "addr:street",
    "addr:housenumber",
    "addr:city",
    "addr:postcode",
)


class Extent(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    south: float
    west: float
    north: float
    east: float


NEW_YORK_STATE = Extent(south=40.477, west=-79.763, north=45.016, east=-71.856)


def tag_column(key: str) -> str:
    return key.replace(":", "_")


def _with_geometry(elements: DataFrame) -> DataFrame:
    """Add `geometry` from a node's coordinates or any other element's center, dropping rows where it is null."""
    node_point = point_or_null(col("lon"), col("lat"))
    center = point_or_null(col("center.lon"), col("center.lat"))
    return elements.withColumns(
        {
            "geometry": when(col("type") == "node", node_point).otherwise(center),
            "osm_type": coalesce("type", lit("")),
            "osm_id": col("id"),
        }
    ).where(col("geometry").isNotNull())


def _coordinate_columns() -> list[Column]:
    return [col("geometry.y").alias("latitude"), col("geometry.x").alias("longitude")]


def extra_tags_json(tags: Column) -> Column:
    """Serialize the tags not in `COLUMN_TAGS` as a JSON object, or return null if there are none."""
    extra_tags = map_filter(tags, lambda key, _value: ~key.isin(*COLUMN_TAGS))
    return nullif(to_json(extra_tags), lit("{}"))


def flatten_elements(elements: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten elements that have coordinates, with `COLUMN_TAGS` as columns and the rest as JSON in `other_tags`."""
    tags = col("tags")
    return _with_geometry(elements).select(
        "geometry",
        *PLACE_KEY,
        *(tags[key].alias(tag_column(key)) for key in COLUMN_TAGS),
        extra_tags_json(tags).alias("other_tags"),
        *_coordinate_columns(),
        *carry,
    )


def select_tagged(
    elements: DataFrame,
    tag_keys: Sequence[str] = CATEGORY_TAGS,
    extent: Extent = NEW_YORK_STATE,
) -> DataFrame:
    """Return the distinct elements within `extent` that have any of `tag_keys`, along with their `matched_keys`."""
    matched_keys = array_compact(
        array(*(when(col("tags")[key].isNotNull(), key) for key in tag_keys))
    )
    return (
        _with_geometry(elements)
        .select(*PLACE_KEY, *_coordinate_columns(), matched_keys.alias("matched_keys"))
        .where(col("latitude").between(extent.south, extent.north))
        .where(col("longitude").between(extent.west, extent.east))
        .where(size("matched_keys") > 0)
        .distinct()
    )
