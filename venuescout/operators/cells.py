"""A hierarchical grid index, with clipping of shapes to grid cells.

Typical buildings are indexed at level 0. A bounding box that would cover too many cells there uses a coarser level,
so it produces at most a few hundred rows. Tiny shapes, thousands of which would fit in one cell, and shapes with a
high vertex count use a finer level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
    struct,
    when,
)

from venuescout.functions import clipping, geometry, topology
from venuescout.functions.arrays import evaluate_once
from venuescout.functions.reuse import applied, reused

# Cell size at level 0: about 100 meters, or a few buildings wide.
CELL_DEGREES = 0.001

# A sort-merge join sorts fastest when its first key has high cardinality, so the level comes last.
CELL_KEY = ("_column", "_row", "_level")

# Cells grow by this factor per level, and a bounding box is at most this many cells wide at its own level.
_LEVEL_FACTOR = 16
_FINEST_LEVEL = -2
_TINY_SHAPE_WIDTH_CELLS = 1 / 32
_TILE_WIDTH_CELLS = 256

# Shapes with few vertices are only worth clipping if wider than a cell. Those with many are clipped at any size.
_FEW_VERTICES, _MANY_VERTICES = 16, 128

# Clip bounds are padded by this fraction of a cell to tolerate rounding errors in a point's cell index.
_OVERLAP = 1 / 64


def _clamp_degrees(degrees: Column) -> Column:
    """Clamp coordinates to [-360, 360], so out-of-range values share the outermost cells and indices stay small."""
    return least(greatest(degrees, lit(-360.0)), lit(360.0))


def _cell_size(cell_degrees: float) -> Column:
    return F.pow(lit(_LEVEL_FACTOR), "_level") * cell_degrees


def cell_index(degrees: Column, cell_degrees: float) -> Column:
    """Return the grid column or row index of a coordinate at the record's `_level`."""
    return floor(_clamp_degrees(degrees) / _cell_size(cell_degrees))


def tile() -> Column:
    """Return the id of the square tile containing the record's cell. A level 0 tile is about the size of a city."""
    return concat_ws(
        "_", "_level", *(floor(col(name) / _TILE_WIDTH_CELLS) for name in CELL_KEY[:2])
    )


def _extent_in_cells(box: Column, cell_degrees: float) -> Column:
    return (
        greatest(
            _clamp_degrees(box.xmax) - _clamp_degrees(box.xmin),
            _clamp_degrees(box.ymax) - _clamp_degrees(box.ymin),
        )
        / cell_degrees
    )


def level_for_box(
    box: Column, cell_degrees: float, min_level: Column | int = 0
) -> Column:
    """Return the level at which a bounding box is 1 to 16 cells wide, or `min_level` if that is coarser."""
    level = floor(log(float(_LEVEL_FACTOR), _extent_in_cells(box, cell_degrees)))
    return greatest(level, lit(min_level)).cast("int")


def _explode_cell_range(low: Column, high: Column, cell_degrees: float) -> Column:
    return explode(
        sequence(cell_index(low, cell_degrees), cell_index(high, cell_degrees))
    )


def with_covered_cells(boxes: DataFrame, cell_degrees: float) -> DataFrame:
    """Explode each record into one row per cell that its `box` covers at its `_level`."""
    box = col("box")
    by_grid_column = boxes.withColumn(
        "_column", _explode_cell_range(box.xmin, box.xmax, cell_degrees)
    )
    return by_grid_column.withColumn(
        "_row", _explode_cell_range(box.ymin, box.ymax, cell_degrees)
    )


def with_box(shapes: DataFrame) -> DataFrame:
    """Drop rows with a null `geometry` and add the bounding `box` column."""
    return shapes.where(col("geometry").isNotNull()).withColumn(
        "box", evaluate_once(applied(geometry.bounds, "geometry"))
    )


def _strip_bounds(number: Column, cell_degrees: float) -> Column:
    """Return the `low`, `middle` and `high` coordinates of a grid column or row. The outermost extend to infinity."""
    cell_size = _cell_size(cell_degrees)
    infinity = float("inf")
    min_index, max_index = (
        cell_index(lit(bound), cell_degrees) for bound in (-infinity, infinity)
    )
    return struct(
        when(number == min_index, -infinity)
        .otherwise((number - _OVERLAP) * cell_size)
        .alias("low"),
        ((number + 0.5) * cell_size).alias("middle"),
        when(number == max_index, infinity)
        .otherwise((number + 1 + _OVERLAP) * cell_size)
        .alias("high"),
    )


def _prune_piece(piece: Column, x: Column, y: Column) -> Column:
    """Return an array holding the piece for a boundary cell, an empty piece for an interior cell, or else null."""
    is_unbounded = x.high - x.low + y.high - y.low == float("inf")
    is_boundary = is_unbounded | clipping.has_edge_in_box(
        piece, geometry.box(x.low, y.low, x.high, y.high)
    )
    contains_center = applied(topology.contains, "_piece", "point")
    return when(is_boundary, array(piece)).when(
        contains_center, array(F.slice(piece, 1, 0))
    )


@reused
def _clipping_steps(cell_degrees: float) -> list[dict[str, Column]]:
    """Return the `withColumns` steps in order. Clipping by x and then y scans a large ring 17 times instead of 289."""
    shape, piece, box, should_clip, x, y = map(
        col, ("geometry", "_piece", "box", "_is_cut", "_x", "_y")
    )
    num_vertices = size(geometry.vertices(shape))
    extent = _extent_in_cells(box, cell_degrees)
    min_level = when(
        (extent < _TINY_SHAPE_WIDTH_CELLS) | (num_vertices > _MANY_VERTICES),
        _FINEST_LEVEL,
    ).otherwise(0)
    return [
        {
            "_level": level_for_box(box, cell_degrees, min_level),
            "_is_cut": (num_vertices > _FEW_VERTICES) | (extent > 1),
        },
        {"_column": _explode_cell_range(box.xmin, box.xmax, cell_degrees)},
        {"_x": when(should_clip, _strip_bounds(col("_column"), cell_degrees))},
        {
            "geometry": when(
                should_clip, clipping.clip_to_strip(shape, "x", x.low, x.high)
            ).otherwise(shape)
        },
        {"_row": _explode_cell_range(box.ymin, box.ymax, cell_degrees)},
        {"_y": when(should_clip, _strip_bounds(col("_row"), cell_degrees))},
        {
            "_piece": when(
                should_clip, clipping.clip_to_strip(shape, "y", y.low, y.high)
            ).otherwise(shape),
            "point": geometry.xy(x.middle, y.middle),
        },
        {
            "_piece": explode(
                when(should_clip, _prune_piece(piece, x, y)).otherwise(array(piece))
            )
        },
    ]


def clip_to_cells(shapes: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Return one row per shape and `CELL_KEY` it may intersect, with its `box` and a `_piece` replacing `geometry`.

    Within the cell, the piece contains the same points as the shape. An empty piece means the cell is fully inside.
    """
    pieces = with_box(shapes)
    for columns in _clipping_steps(cell_degrees):
        pieces = pieces.withColumns(columns)
    return pieces.drop("geometry", "_is_cut", "_x", "_y", "point")
