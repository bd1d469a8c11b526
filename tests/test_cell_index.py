"""Tests for grid cell indexing, skewed cells and indexes persisted in the warehouse."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    rand,
    sequence,
    size,
    spark_partition_id,
    struct,
)

from tests import brute_force, town
from tests.support import (
    assert_same_rows,
    footprints,
    random_shape,
    rectangle,
    collect_sorted_rows,
    session_settings,
    table,
)
from venuescout import catalog, settings
from venuescout.functions import geometry
from venuescout.functions.geometry import POINT_TYPE
from venuescout.jobs import incremental, indexes, publish, refresh
from venuescout.operators import cells, skew
from venuescout.operators.grid_join import CellIndex
from venuescout.queries.tables import Tables
from venuescout.sources.warehouse import Warehouse


def _create_points_df(spark, points) -> DataFrame:
    return table(spark, f"point {POINT_TYPE}", [(point,) for point in points])


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _make_star_ring(radius: float, num_vertices: int) -> list[tuple[float, float]]:
    """Build a star-shaped ring around the origin, with vertices snapped to a 1/64 grid."""
    polar = (
        (radius * (1 - 0.05 * (step % 2)), 2 * math.pi * step / num_vertices)
        for step in range(num_vertices)
    )
    ring = [
        (round(64 * r * math.cos(angle)) / 64, round(64 * r * math.sin(angle)) / 64)
        for r, angle in polar
    ]
    return ring + ring[:1]


def _create_squares_df(spark, count: int, x: str, y: str, side: str) -> DataFrame:
    vertices = (
        f"struct({x} + {dx} * {side} AS x, {y} + {dy} * {side} AS y)"
        for dx, dy in rectangle(0, 0, 1, 1)
    )
    return spark.range(count).selectExpr(
        "id AS shape", f"array(array(array({', '.join(vertices)}))) AS geometry"
    )


def _create_scattered_points_df(spark, count: int) -> DataFrame:
    """Create random points distributed uniformly over the cell at the origin."""
    return spark.range(count, numPartitions=1).select(
        geometry.xy(rand(1) / 1000, rand(2) / 1000).alias("point")
    )


def test_large_shape_is_split_and_interior_cells_store_no_vertices(spark):
    shape = [
        [_make_star_ring(7.5, 1_000), _make_star_ring(2.0, 100)],
        [rectangle(6.5, 6.5, 7.25, 7.25)],
    ]
    index = CellIndex.of(footprints(spark, [("1", None, shape)]), cell_degrees=1.0)
    vertex_counts = dict(
        collect_sorted_rows(
            index.pieces,
            struct("_column", "_row"),
            size(geometry.vertices(col("_piece"))),
        )
    )
    assert max(vertex_counts.values()) < 50 and vertex_counts[4, 0] == 0
    assert (0, 0) not in vertex_counts and (-8, -8) not in vertex_counts

    rng = random.Random(1)
    (shell, hole), _ = shape
    points = [
        *shell[::25],
        *hole[::10],
        *((float(x), float(y)) for x in range(-8, 9, 2) for y in range(-8, 9, 2)),
    ]
    points += [
        (x + rng.choice([-1, 0, 1]) / 64, y + rng.choice([-1, 1]) / 64)
        for x, y in shell[::10]
    ] + [(7.0, 7.0)]
    expected = [(point,) for point in points if brute_force.contains(shape, point)]
    assert_same_rows(
        index.pairs(_create_points_df(spark, points)).select("point"), expected
    )


@pytest.mark.parametrize("cell", [0.4, 1.0, 2000.0])
def test_keys_containing_matches_brute_force_at_any_cell_size(spark, at_any_size, cell):
    rng = random.Random(6)
    shapes = {str(i): random_shape(rng, rng.choice([3, 6, 12])) for i in range(40)}
    shapes |= {f"copy {key}": shapes[key] for key in list(shapes)[:10]} | {
        "beyond": [[rectangle(400, -500, 900, -400)]]
    }
    points = [
        (float(rng.randint(-12, 12)), float(rng.randint(-12, 12))) for _ in range(60)
    ] + [(500.0, -450.0)]
    expected = [
        (key,)
        for key, shape in shapes.items()
        if any(brute_force.contains(shape, point) for point in points)
    ]
    index = CellIndex.of(
        footprints(spark, [(key, None, shape) for key, shape in shapes.items()]), cell
    )
    actual_df = index.keys_containing(
        _create_points_df(spark, [*points * 3, None]), "objectid"
    )
    assert 10 < len(expected) < 40 and "LeftSemi" in _plan(actual_df)
    assert_same_rows(actual_df, expected)


def test_keys_containing_avoids_join_explosion_on_overlapping_shapes(spark):
    """Joining all pairs would yield six billion rows. A quarter of the shapes duplicate one that contains no point."""
    overlapping_df = _create_squares_df(
        spark, 15_000, "1e-5", "1e-5", "(8e-4 + id * 1e-9)"
    )
    shape_with_hole = [
        [rectangle(-1e-9, -1e-9, 0.001, 0.001), rectangle(0, 0, 0.001, 0.001)]
    ]
    unmatched_df = footprints(spark, [("", None, shape_with_hole)]).select(
        explode(sequence(lit(-5_000), lit(-1))), "geometry"
    )
    rarely_matched_df = _create_squares_df(
        spark, 20, "id * 4e-5", "9e-4", "4e-5"
    ).withColumn("shape", col("shape") + 15_000)
    actual_df = CellIndex.of(
        overlapping_df.union(unmatched_df).union(rarely_matched_df)
    ).keys_containing(_create_scattered_points_df(spark, 400_000), "shape")
    assert collect_sorted_rows(actual_df.agg(F.count("*"), F.min("shape"))) == [
        (15_020, 0)
    ]


def test_cell_with_many_pairs_is_split_across_tasks_despite_small_inputs(spark):
    with session_settings(spark, {settings.PAIRS_PER_TASK.name: "10000"}):
        pairs_df = CellIndex.of(
            _create_squares_df(spark, 300, "0d", "0d", "9.9e-4")
        ).pairs(_create_scattered_points_df(spark, 1_000))
        pairs_per_task = [
            count
            for _, count in collect_sorted_rows(
                pairs_df.groupBy(spark_partition_id()).count()
            )
        ]
    contained_count = (
        _create_scattered_points_df(spark, 1_000)
        .where("greatest(point.x, point.y) < 9.9e-4")
        .count()
    )
    assert (
        sum(pairs_per_task) == 300 * contained_count
        and max(pairs_per_task) < sum(pairs_per_task) / 3
    )


def test_many_tiny_shapes_in_one_cell_are_indexed_at_finer_resolution(spark):
    index = CellIndex.of(
        _create_squares_df(
            spark, 10_000, "id % 100 * 1e-5", "(id div 100) * 1e-5", "5e-6"
        )
    )
    points_df = _create_scattered_points_df(spark, 5_000)
    assert not index.survey.crowded
    assert (
        index.pairs(points_df).count()
        == points_df.where("point.x % 1e-5 < 5e-6 AND point.y % 1e-5 < 5e-6").count()
    )


@pytest.mark.parametrize(("left", "right"), [(60, 60), (200, 1), (1, 200)])
def test_tiled_join_returns_each_pair_once(spark, as_if_large, left, right):
    left_rows = [(0, i) for i in range(left)] + [(1, 0), (1, 0), (2, 0), (None, 0)]
    right_rows = [(0, i) for i in range(right)] + [(1, 5), (3, 0), (None, 0)]
    input_dfs = table(spark, "key int, a int", left_rows), table(
        spark, "key int, b int", right_rows
    )
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key is not None and key == right_key and a <= b
    ]
    joined_df = skew.tiled_join(*input_dfs, ["key"], where=expr("a <= b"))
    assert "_salt" in _plan(joined_df)
    assert_same_rows(joined_df, expected)


def test_point_lookup_prunes_tile_partitions_and_cells(spark, tmp_path):
    corners = [
        (x + step / 256, y + 0.125)
        for x in (-74, 2, 139)
        for y in (35, 48)
        for step in range(8)
    ]
    rows = [
        (
            str(corner),
            "1",
            [[rectangle(*corner, corner[0] + 2**-11, corner[1] + 2**-11)]],
        )
        for corner in corners
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    park = ("park", "2", [[rectangle(1.99, 48.1, 2.03, 48.2)]])
    warehouse.replace(catalog.FOOTPRINTS, footprints(spark, [*rows, park]))
    index = indexes.get_or_build(warehouse, catalog.FOOTPRINT_CELLS)
    point_df = _create_points_df(spark, [(2.0002, 48.1252)])
    pruned_index = index.around(point_df)
    assert (
        collect_sorted_rows(pruned_index.pieces, "objectid")
        == [("(2.0, 48.125)",), ("park",)]
        == collect_sorted_rows(pruned_index.pairs(point_df), "objectid")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*tile", _plan(pruned_index.pieces))
    assert index.around(_create_points_df(spark, [])).pieces.isEmpty()

    many_points_df = _create_points_df(
        spark, [(2.0002 + step / 4096, 48.1252) for step in range(1_000)]
    )
    assert collect_sorted_rows(
        index.around(many_points_df).pairs(many_points_df)
    ) == collect_sorted_rows(index.pairs(many_points_df))
    assert (
        index.around(many_points_df)
        .pieces.where("box.xmin NOT BETWEEN 1 AND 3")
        .isEmpty()
    )


@pytest.fixture
def calls(monkeypatch) -> list[str]:
    """Record the full geometry scans and spatial joins that a test triggers."""
    call_names = []
    for target, name in (
        (cells, "with_box"),
        (CellIndex, "pairs"),
        (CellIndex, "keys_containing"),
    ):
        original = getattr(target, name)
        monkeypatch.setattr(
            target,
            name,
            lambda *args, func=original: call_names.append(func.__name__)
            or func(*args),
        )
    return call_names


def test_buildings_and_documents_share_spatial_join_and_update_reuses_index(
    spark, tmp_path, calls
):
    tables = Tables(spark, town.write_tables(tmp_path / "inputs"))
    warehouse = tables.new_warehouse(catalog.VENUES)
    documents_df = publish.export_venues(warehouse, str(tmp_path / "export"))
    assert calls == ["with_box", "pairs"] and documents_df.count() == 5
    feeds = tables["license_updates"], tables["osm_responses"]
    assert not incremental.apply_updates(
        warehouse, tables.boundary, *feeds, str(tmp_path / "changes")
    ).isEmpty()
    assert calls.count("with_box") == 1 and list(
        indexes.open_current(warehouse, catalog.INDEXES)
    ) == list(catalog.INDEXES)


def test_index_is_reused_until_source_table_changes(spark, tmp_path, calls):
    tables = Tables(spark, town.write_tables(tmp_path))
    warehouse = tables.new_warehouse(catalog.BUILDINGS)
    run = refresh.refresh(tables.inputs, warehouse, [catalog.BUILDINGS]).checked()
    assert calls == ["with_box", "keys_containing", "keys_containing"]
    assert {name: outcome.status for name, outcome in run.indexes.items()} == {
        catalog.FOOTPRINT_CELLS: "kept"
    }

    warehouse.replace(
        catalog.FOOTPRINTS, warehouse.read(catalog.FOOTPRINTS).where("objectid != '1'")
    )
    assert indexes.open_current(warehouse, catalog.INDEXES) == {}
    refresh.refresh(tables.inputs, warehouse, [catalog.BUILDINGS]).checked()
    assert collect_sorted_rows(warehouse.read(catalog.BUILDINGS), "objectid") == [
        ("5",),
        ("6",),
    ]
