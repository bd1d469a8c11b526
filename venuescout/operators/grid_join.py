"""Spatial joins between two large tables, implemented as equi-joins on grid cells followed by an exact predicate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from venuescout.functions import geometry, topology
from venuescout.functions.reuse import applied, reused
from venuescout.operators import cells
from venuescout.operators.cells import (
    CELL_KEY,
    CELL_DEGREES,
    cell_index,
    level_for_box,
    with_covered_cells,
)
from venuescout.operators.skew import (
    exceeds_task_capacity,
    semi_join,
    skew_join,
    tiled_join,
)
from venuescout.operators.tables import top_per_group
from venuescout.scratch import materialize, materialize_all
from venuescout.settings import PAIRS_PER_ROW

TILE = "tile"

_NUM_BUCKETS = 1 << 14
_BUCKET_EXPR = f"pmod(xxhash64({', '.join(CELL_KEY)}), {_NUM_BUCKETS})"
_PIECE_COLUMNS = (*CELL_KEY, "box", "_piece")
_INITIAL_PROBE_POINTS = 16
_MOST_NAMED_CELLS, _MOST_NAMED_TILES = 200, 10_000


def _bucket_filter_sql(buckets: Sequence[int]) -> str:
    return f"{_BUCKET_EXPR} IN ({', '.join(map(str, buckets))})"


class CellTableStats(NamedTuple):
    """Statistics for planning a join against a cell table. Their size is independent of the table's size.

    Cells are tracked by hash bucket. `other_levels` pairs each nonzero level in use with its occupied buckets, or
    with None if most are occupied. `crowded` lists the buckets of skewed cells, which exceed `PAIRS_PER_ROW` rows.
    """

    cell_degrees: float
    other_levels: Sequence[tuple[int, Sequence[int] | None]]
    crowded: Sequence[int]

    @classmethod
    def of(
        cls, indexed: DataFrame, cell_degrees: float = CELL_DEGREES
    ) -> CellTableStats:
        used_buckets, skewed_buckets = (
            expr(f"sort_array(collect_set({_BUCKET_EXPR}) FILTER (WHERE {predicate}))")
            for predicate in (
                "_level != 0",
                f"count > {PAIRS_PER_ROW.get(indexed.sparkSession)}",
            )
        )
        levels = sorted(
            indexed.groupBy(*CELL_KEY)
            .count()
            .groupBy("_level")
            .agg(used_buckets, skewed_buckets)
            .collect()
        )
        other_levels = [
            (level, used if len(used) < _NUM_BUCKETS / 2 else None)
            for level, used, _ in levels
            if level
        ]
        return cls(
            cell_degrees,
            other_levels,
            sorted({bucket for _, _, skewed in levels for bucket in skewed}),
        )

    def probes(self, points: DataFrame) -> DataFrame:
        """Assign each point to its level-0 cell, and to its cell at other levels only if that cell may be occupied."""
        point, size = col("point"), self.cell_degrees
        predicates = (
            f"(_level != {level} OR {_bucket_filter_sql(used)})"
            for level, used in self.other_levels
            if used
        )
        return (
            points.where(point.isNotNull())
            .withColumn(
                "_level", explode(lit([0, *(level for level, _ in self.other_levels)]))
            )
            .withColumns(
                {
                    "_column": cell_index(point.x, size),
                    "_row": cell_index(point.y, size),
                }
            )
            .where(" AND ".join(predicates) or "true")
        )

    def join(self, points: DataFrame, indexed: DataFrame, where: Column) -> DataFrame:
        """Join points to rows in their cells matching `where`. A point has one cell per level, so pairs are unique."""
        join = tiled_join if self.crowded else skew_join
        return join(self.probes(points), indexed, CELL_KEY, where=where).drop(*CELL_KEY)


@reused
def _is_in_piece() -> Column:
    is_inside = (F.size("_piece") == 0) | applied(topology.contains, "_piece", "point")
    return when(applied(geometry.box_holds, "box", "point"), is_inside)


def _match_overlapping_pieces(pieces: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the pieces that contain at least one probe, for cells where many shapes overlap.

    Pieces are deduplicated and first tested against a small sample of their cell's points. Only unmatched pieces are
    replicated across the tasks that hold all of the cell's points.
    """
    sample = top_per_group(probes, CELL_KEY, [xxhash64("point")], _INITIAL_PROBE_POINTS)
    deduped, sample = materialize_all(pieces.select(*_PIECE_COLUMNS).distinct(), sample)
    matched, unmatched = (
        skew_join(deduped, sample, CELL_KEY, how, _is_in_piece())
        for how in ("left_semi", "left_anti")
    )
    remaining_matches = tiled_join(
        materialize(unmatched), probes, CELL_KEY, "left_semi", _is_in_piece()
    )
    return semi_join(pieces, matched.union(remaining_matches), _PIECE_COLUMNS)


@dataclass(frozen=True)
class CellIndex:
    """A materialized index of shapes clipped to grid cells, for repeated point-in-polygon queries.

    Containment is strict. `pieces` retains every shape column except `geometry`, and may have a `TILE` column.
    """

    pieces: DataFrame
    survey: CellTableStats

    @classmethod
    def of(cls, shapes: DataFrame, cell_degrees: float = CELL_DEGREES) -> CellIndex:
        """Index the `geometry` column into a scratch table, reading the input once."""
        pieces = materialize(cells.clip_to_cells(shapes, cell_degrees))
        return cls(pieces, CellTableStats.of(pieces, cell_degrees))

    def where(self, condition: Column) -> CellIndex:
        return replace(self, pieces=self.pieces.where(condition))

    def around(self, points: DataFrame) -> CellIndex:
        """Prune a tile-partitioned index to the tiles and cells of `points`, without changing their results.

        The filter size is capped: with too many cells it lists only tiles, and with too many tiles nothing is pruned.
        """
        probe_cells = self.survey.probes(points).select(
            cells.tile().alias(TILE), "_column", "_row"
        )
        cell_rows = probe_cells.distinct().limit(_MOST_NAMED_CELLS + 1).collect()
        if len(cell_rows) <= _MOST_NAMED_CELLS:
            in_cells = (
                " OR ".join(
                    f"(_column = {column} AND _row = {row})"
                    for _, column, row in cell_rows
                )
                or "false"
            )
            return self.where(
                col(TILE).isin(sorted({cell[TILE] for cell in cell_rows}))
                & expr(in_cells)
            )
        tiles = [
            row[TILE]
            for row in probe_cells.select(TILE)
            .distinct()
            .limit(_MOST_NAMED_TILES + 1)
            .collect()
        ]
        return (
            self.where(col(TILE).isin(tiles))
            if len(tiles) <= _MOST_NAMED_TILES
            else self
        )

    def pairs(self, points: DataFrame) -> DataFrame:
        """Join each row of `points` to every shape that contains its `point`. Duplicate rows yield duplicate pairs."""
        return self.survey.join(points, self.pieces.drop(TILE), _is_in_piece()).drop(
            *_PIECE_COLUMNS
        )

    def keys_containing(self, points: DataFrame, *keys: str) -> DataFrame:
        """Return the distinct `keys` of shapes containing any `point`. Each piece is tested until its first match."""
        probes = self.survey.probes(points.select("point").distinct())
        skewed = self.survey.crowded
        join = tiled_join if exceeds_task_capacity(points) else skew_join
        if skewed or exceeds_task_capacity(points):
            probes = materialize(probes)
        sides = self.pieces, probes
        unskewed_sides = (
            df.where(f"NOT {_bucket_filter_sql(skewed)}") if skewed else df
            for df in sides
        )
        matched = join(*unskewed_sides, CELL_KEY, "left_semi", _is_in_piece())
        if skewed:
            matched = matched.union(
                _match_overlapping_pieces(
                    *(df.where(_bucket_filter_sql(skewed)) for df in sides)
                )
            )
        return matched.select(*keys).distinct()


def partition_by_tile(pieces: DataFrame) -> DataFrame:
    """Prepare pieces for a write partitioned by `TILE`, splitting large tiles across tasks and sorting by cell."""
    return (
        pieces.withColumn(TILE, cells.tile())
        .hint("rebalance", TILE)
        .sortWithinPartitions(TILE, *CELL_KEY)
    )


def points_in_shapes(
    points: DataFrame, shapes: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Join each row of `points` to the rows of `shapes` whose `geometry` contains its `point`, dropping `geometry`."""
    return CellIndex.of(shapes, cell_degrees).pairs(points)


def points_in_boxes(
    points: DataFrame, boxes: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Join each row of `points` to the rows of `boxes` whose `box` contains its `point`."""
    box = col("box")
    indexed = with_covered_cells(
        boxes.withColumn("_level", level_for_box(box, cell_degrees)), cell_degrees
    )
    return CellTableStats.of(indexed, cell_degrees).join(
        points, indexed, geometry.box_holds(box, col("point"))
    )


def _index_boxes_by_level(
    boxes: DataFrame, cell_degrees: float
) -> tuple[DataFrame, DataFrame]:
    """Return two cell tables: boxes at their `_own` and every coarser level in use, and at their own level only."""
    df = boxes.withColumn("_own", level_for_box(col("box"), cell_degrees))
    levels_in_use = sorted(
        row[0] for row in df.select("_own").distinct().collect()
    ) or [0]
    probes = df.withColumn("_level", explode(lit(levels_in_use))).where(
        "_level >= _own"
    )
    at_own_level = df.withColumnRenamed("_own", "_level")
    return with_covered_cells(probes, cell_degrees), with_covered_cells(
        at_own_level, cell_degrees
    )


def find_intersecting_boxes(
    boxes: DataFrame, key: str, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Return each unordered pair of rows with intersecting `box` values once, as the structs `a` and `b`.

    `key` uniquely identifies a row. Two boxes are compared at the level of the larger one, and only in the cell
    containing the lower-left corner of their intersection.
    """
    probes, at_own_level = _index_boxes_by_level(
        boxes.select("box", struct("*").alias("a")), cell_degrees
    )
    a, b = col("a"), col("b")
    is_canonical_match = (
        geometry.boxes_intersect(a.box, b.box)
        & ((col("_own") < col("_level")) | (a[key] < b[key]))
        & (cell_index(greatest(a.box.xmin, b.box.xmin), cell_degrees) == col("_column"))
        & (cell_index(greatest(a.box.ymin, b.box.ymin), cell_degrees) == col("_row"))
    )
    comparison_weight = lit(1 / PAIRS_PER_ROW.get(boxes.sparkSession))
    indexed = at_own_level.select(*CELL_KEY, a.alias("b"))
    return skew_join(
        probes, indexed, CELL_KEY, where=is_canonical_match, weight=comparison_weight
    ).select(a, b)


def build_cell_edges(
    boxes: DataFrame, key: str, group_keys: Sequence[str], cell_degrees: float
) -> DataFrame:
    """Build edges (`source`, `target`) between `key` values, connecting intersecting boxes with equal `group_keys`.

    Each box is linked to the box with the smallest key in every cell it covers. This bounds the number of edges per
    box however many boxes overlap, but also connects boxes that merely share a cell.
    """
    probes, at_own_level = _index_boxes_by_level(
        boxes.select(*group_keys, "box", col(key).alias("source")), cell_degrees
    )
    min_key_per_cell = at_own_level.groupBy(*group_keys, *CELL_KEY).agg(
        F.min("source").alias("target")
    )
    return skew_join(
        probes,
        min_key_per_cell,
        [*group_keys, *CELL_KEY],
        where=col("source") != col("target"),
    )
