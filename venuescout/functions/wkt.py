"""Two-dimensional well-known text (WKT) for points, polygons and multipolygons."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    element_at,
    flatten,
    forall,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from venuescout.functions.arrays import let
from venuescout.functions.geometry import xy
from venuescout.functions.numbers import NUMBER, is_finite, shortest_decimal
from venuescout.functions.text import matches


def _parenthesized_list_pattern(item: str) -> str:
    # Possessive quantifiers match iteratively; greedy ones overflow the stack on rings with thousands of vertices.
    return rf"\(\s*+{item}\s*+(?:,\s*+{item}\s*+)*+\)"


_POLYGON = _parenthesized_list_pattern(
    _parenthesized_list_pattern(rf"{NUMBER}\s++{NUMBER}")
)
_SHAPE = rf"\s*+(?:(?i:MULTIPOLYGON)\s*+{_parenthesized_list_pattern(_POLYGON)}|(?i:POLYGON)\s*+{_POLYGON})\s*+"
_POINT = rf"\A\s*(?i:POINT)\s*\(\s*({NUMBER})\s+({NUMBER})\s*\)\s*\z"


def is_empty_shape(text: Column) -> Column:
    """Whether the text is POLYGON EMPTY or MULTIPOLYGON EMPTY, in any case."""
    return matches(text, r"(?i)\s*(?:MULTI)?POLYGON\s+EMPTY\s*")


def is_empty_point(text: Column) -> Column:
    return matches(text, r"(?i)\s*POINT\s+EMPTY\s*")


def parse_point(text: Column) -> Column:
    """Parse a POINT, returning null if it is malformed or has non-finite coordinates."""
    x, y = (regexp_extract(text, _POINT, group).try_cast("double") for group in (1, 2))
    return when(is_finite(x) & is_finite(y), xy(x, y))


def parse_rings(text: Column) -> Column:
    """Parse the rings of a POLYGON or MULTIPOLYGON without checking closure. Return null on invalid syntax."""

    def parse_vertex(pair: Column) -> Column:
        return xy(
            *(
                substring_index(trim(pair), " ", index).try_cast("double")
                for index in (1, -1)
            )
        )

    def parse_polygon(part: Column) -> Column:
        rings = regexp_extract_all(part, lit(r"\(([^()]++)(?!\()"), 1)
        return transform(rings, lambda ring: transform(split(ring, ","), parse_vertex))

    parts = split(regexp_replace(text, r"[\t-\r]", " "), r"\) *\) *,")
    return when(matches(text, _SHAPE), transform(parts, parse_polygon))


def has_finite_vertices(ring: Column) -> Column:
    return forall(ring, lambda vertex: is_finite(vertex.x) & is_finite(vertex.y))


def is_closed(ring: Column) -> Column:
    return ring[0] == element_at(ring, -1)


def is_proper_ring(ring: Column) -> Column:
    """Check whether a ring is closed and has at least four vertices, all finite."""
    return when(size(ring) >= 4, is_closed(ring) & has_finite_vertices(ring)).otherwise(
        False
    )


def parse_shape(text: Column) -> Column:
    """Parse a POLYGON or MULTIPOLYGON, returning null if it is malformed or any ring fails `is_proper_ring`."""
    return let(
        parse_rings(text),
        lambda shape: when(forall(flatten(shape), is_proper_ring), shape),
    )


def _format_coordinates(point: Column) -> Column:
    return array_join(transform(array(point.x, point.y), shortest_decimal), " ")


def _format_list(items: Column, format_item: Callable[[Column], Column]) -> Column:
    return concat(lit("("), array_join(transform(items, format_item), ", "), lit(")"))


def rings_text(rings: Column) -> Column:
    """Format a polygon's rings as a parenthesized list, without the geometry type keyword."""
    return _format_list(rings, lambda ring: _format_list(ring, _format_coordinates))


def format_point(point: Column) -> Column:
    """Format a point as 'POINT (x y)' with round-trip precision. Null input returns null."""
    return when(
        point.isNotNull(), concat(lit("POINT ("), _format_coordinates(point), lit(")"))
    )


def format_polygon(rings: Column) -> Column:
    return concat(lit("POLYGON "), rings_text(rings))


def format_multipolygon(polygons: Column) -> Column:
    """Format a MULTIPOLYGON from the `rings_text` of each of its polygons."""
    body = when(size(polygons) == 0, "EMPTY").otherwise(
        _format_list(polygons, lambda text: text)
    )
    return concat(lit("MULTIPOLYGON "), body)
