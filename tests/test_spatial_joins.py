"""Test grid and band joins against exact arithmetic, using a lattice where points often lie on edges."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array, sort_array

from tests import brute_force
from tests.support import (
    Shape,
    assert_same_rows,
    boundary,
    create_business_df,
    footprints,
    random_shape,
    rectangle,
    table,
)
from venuescout.functions.geometry import POINT_TYPE
from venuescout.operators import cells, grid_join
from venuescout.operators.regions import RegionIndex
from venuescout.plans import audits, shapes

LATTICE = [(float(x), float(y)) for x in range(-12, 13) for y in range(-12, 13)]
POINTS = [*LATTICE, *[(1.0, 1.0)] * 300, (1e300, -1e300), None]


def _expected_containment_pairs(shapes_by_key: dict, points: list) -> list[tuple]:
    keys_by_point = {
        point: [
            key
            for key, shape in shapes_by_key.items()
            if shape and brute_force.contains(shape, point)
        ]
        for point in set(points) - {None}
    }
    return [(point, key) for point in points for key in keys_by_point.get(point, [])]


@pytest.mark.parametrize("cell", [0.03, 1.0, 50.0])
def test_points_in_shapes_at_any_cell_size(spark, at_any_size, cell):
    rng = random.Random(2)
    shapes_by_key = {
        str(i): random_shape(rng, rng.choice([3, 8, 20])) for i in range(30)
    }
    shapes_by_key |= {
        "none": None,
        "vast": [[rectangle(-1e9, -1e9, 1e9, 1e9)]],
        "copy": shapes_by_key["1"],
    }
    footprints_df = footprints(
        spark, [(key, None, shape) for key, shape in shapes_by_key.items()]
    )
    points_df = table(spark, f"point {POINT_TYPE}", [(point,) for point in POINTS])
    pairs_df = grid_join.points_in_shapes(points_df, footprints_df, cell)
    assert_same_rows(
        pairs_df.select("point", "objectid"),
        _expected_containment_pairs(shapes_by_key, POINTS),
    )


def test_oversized_shape_adds_second_probe_only_for_nearby_points(spark, monkeypatch):
    probe_dfs, original_join = [], grid_join.skew_join

    def spy_join(probe_df, *args, **kwargs):
        probe_dfs.append(probe_df)
        return original_join(probe_df, *args, **kwargs)

    monkeypatch.setattr(grid_join, "skew_join", spy_join)
    rings = {
        "vast": rectangle(10, 10, 10.1, 10.1),
        "small": rectangle(0, 0, 1e-3, 1e-3),
    }
    footprints_df = footprints(
        spark, [(key, None, [[ring]]) for key, ring in rings.items()]
    )
    points_df = table(
        spark,
        f"point {POINT_TYPE}",
        [((i / 7 + 5e-4, 5e-4),) for i in range(500)] + [((10.05, 10.05),)],
    )
    assert_same_rows(
        grid_join.points_in_shapes(points_df, footprints_df).select("objectid"),
        [("small",), ("vast",)],
    )
    assert probe_dfs[0].count() < 510


def test_outlier_vertex_probes_only_bands_within_boundary(spark, monkeypatch):
    index = RegionIndex(
        boundary(spark, [[rectangle(0, 40, 1e-3, 40.001)]]), ["feature_index"]
    )
    banded_dfs = []
    original_join = index._join
    monkeypatch.setattr(
        index, "_join", lambda df, how: banded_dfs.append(df) or original_join(df, how)
    )
    outlier_df = footprints(
        spark,
        [
            (
                "1",
                None,
                [[[(2e-4, 40.0005), (8e-4, 40.0005), (5e-4, 0), (2e-4, 40.0005)]]],
            )
        ],
    )
    assert_same_rows(index.relate(outlier_df, ["objectid"]), [("1", 1, False)])
    assert banded_dfs[0].count() < 5


def test_points_in_regions(spark, at_any_size):
    rng = random.Random(3)
    regions = [random_shape(rng, 24) for _ in range(6)] + [
        [[rectangle(-9, 0, 0, 5)]],
        [[rectangle(0, 0, 9, 5)]],
    ]
    index = RegionIndex(boundary(spark, *regions), ["feature_index"])
    points_df = table(spark, f"geometry {POINT_TYPE}", [(point,) for point in POINTS])
    pairs = _expected_containment_pairs(dict(enumerate(regions)), POINTS)
    matched = {point for point, _ in pairs}
    assert_same_rows(index.pair(points_df), pairs)
    assert_same_rows(
        index.keep_inside(points_df), [(point,) for point in POINTS if point in matched]
    )
    assert_same_rows(
        index.label(points_df),
        pairs + [(point, None) for point in POINTS if point not in matched],
    )


def test_empty_footprints_or_boundary_return_no_matches(spark):
    points_df = table(spark, f"point {POINT_TYPE}", [((1.0, 1.0),)])
    assert grid_join.points_in_shapes(points_df, footprints(spark, [])).isEmpty()
    assert (
        RegionIndex(boundary(spark), ["feature_index"])
        .pair(points_df.toDF("geometry"))
        .isEmpty()
    )


def test_intersecting_boxes_of_mixed_sizes_have_no_duplicate_pairs(spark, at_any_size):
    rng = random.Random(4)
    boxes = {}
    for i in range(80):
        x = rng.randint(-20, 20) / 4
        y = rng.randint(-20, 20) / 4
        size = rng.choice([0, 0.25, 1, 9])
        boxes[str(i)] = (x, y, x + size, y + size)
    boxes_df = cells.with_box(
        footprints(
            spark, [(key, None, [[rectangle(*box)]]) for key, box in boxes.items()]
        )
    )
    pairs_df = grid_join.find_intersecting_boxes(
        boxes_df, "objectid", cell_degrees=0.02
    )
    expected = [
        ([a, b],)
        for (a, p), (b, q) in combinations(sorted(boxes.items()), 2)
        if p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3]
    ]
    assert_same_rows(
        pairs_df.select(sort_array(array("a.objectid", "b.objectid"))), expected
    )


def _spatial_relation(shape: Shape, region: Shape) -> str:
    shape_edges = brute_force.shape_edges(shape)
    region_edges = brute_force.shape_edges(region)
    vertices_inside = [brute_force.contains(region, start) for start, _ in shape_edges]
    contains_region_vertex = any(
        brute_force.contains(shape, start) for start, _ in region_edges
    )
    if contains_region_vertex or any(
        brute_force.touch(e, f) for e in shape_edges for f in region_edges
    ):
        return "crossing"
    return (
        "inside"
        if all(vertices_inside)
        else "crossing" if any(vertices_inside) else "outside"
    )


def test_classifies_footprints_against_boundary(spark, at_any_size):
    rng = random.Random(5)
    regions = [
        [
            [
                [(-11, -9), (10, -11), (9, 10), (-10, 8), (-11, -9)],
                rectangle(-3, -3, 3, 3),
                rectangle(6, 6, 6.5, 6.5),
            ]
        ],
        [[rectangle(5, -12, 12, 0)], [rectangle(30, 30, 31, 31)]],
    ]
    shapes_by_key = {
        str(i): random_shape(rng, rng.choice([1, 3])) for i in range(150)
    } | {
        "in a hole": [[rectangle(-1, -1, 1, 1)]],
        "around a hole": [[rectangle(5, 5, 7, 7)]],
        "with a courtyard around a hole": [
            [rectangle(5, 5, 8, 8), rectangle(5.5, 5.5, 7, 7)]
        ],
        "around an island": [[rectangle(29, 29, 32, 32)]],
        "on both sides": [[rectangle(-6, 4, -5, 5)], [rectangle(50, 50, 51, 51)]],
        "far north": [[rectangle(0, 70, 1, 71)]],
    }
    expected = []
    for key, shape in shapes_by_key.items():
        relations = [_spatial_relation(shape, region) for region in regions]
        num_intersecting = len(relations) - relations.count("outside")
        expected.append(
            (
                key,
                None,
                num_intersecting,
                min(relations, key=["inside", "crossing", "outside"].index),
            )
        )
    assert [row[3] for row in expected[-6:]] == [
        "outside",
        "crossing",
        "inside",
        "crossing",
        "crossing",
        "outside",
    ]
    footprints_df = footprints(
        spark,
        [(key, None, shape) for key, shape in {**shapes_by_key, "none": None}.items()],
    )
    assert_same_rows(
        shapes.classify_against_boundary(footprints_df, boundary(spark, *regions)),
        expected,
    )


def test_snapping_handles_edges_holes_and_distance_ties(spark, at_any_size):
    meter = 1 / 111_195
    building = [
        [
            rectangle(0, 0, 40 * meter, 40 * meter),
            rectangle(10 * meter, 10 * meter, 30 * meter, 30 * meter),
        ]
    ]
    reversed_building = [[ring[::-1] for ring in building[0]]]
    footprints_df = footprints(
        spark, [("9", "a", building), ("10", None, reversed_building), ("1", "b", None)]
    )
    places = {
        "indoors": (5, 5),
        "on a wall": (0, 5),
        "in the courtyard": (20, 13),
        "by a corner": (-3, -4),
        "at the limit": (20, -24.9),
        "too far": (-18, -18),
    }
    rows = [
        {"source_id": key, "geometry": (x * meter, y * meter)}
        for key, (x, y) in places.items()
    ]
    snapped_df = audits.snap_to_footprints(
        footprints_df, create_business_df(spark, rows * 9)
    )
    distances = {
        "on a wall": 0.0,
        "in the courtyard": 3.0,
        "by a corner": 5.0,
        "at the limit": 24.9,
    }
    expected = [
        *((key, "10", meters) for key, meters in distances.items()),
        ("too far", None, None),
    ]
    assert_same_rows(
        snapped_df.select("source_id", "objectid", "distance_m"), expected, 1e-6
    )
