"""Test geometry validation, overlays, outlines and repair against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, struct

from tests import brute_force
from tests.support import (
    Shape,
    assert_same_rows,
    collect_by_key,
    evaluate,
    footprints,
    polygon_wkt,
    random_shape,
    create_raw_df,
    rectangle,
    collect_sorted_rows,
    table,
)
from venuescout.functions.geometry import SHAPE_TYPE
from venuescout.operators import overlay
from venuescout.plans import repair, shapes
from venuescout.queries import buildings as queries

BOW_TIE = [(0.0, 0.0), (4.0, 4.0), (4.0, 0.0), (0.0, 4.0), (0.0, 0.0)]


def in_the_city(shape: Shape, angle: float = 0.4) -> Shape:
    """Rotate, scale and translate a lattice shape to an NYC footprint, so shared edges coincide only approximately."""

    def transform_point(x: float, y: float) -> tuple[float, float]:
        offset = complex(x, y) * complex(math.cos(angle), math.sin(angle)) * 2e-5
        return round(-73.9 + offset.real, 10), round(40.7 + offset.imag, 10)

    return [
        [[transform_point(*point) for point in ring] for ring in polygon]
        for polygon in shape
    ]


def circle(num_vertices: int, radius: float = 1.0) -> list[tuple[float, float]]:
    angles = [
        math.tau * (i % num_vertices) / num_vertices for i in range(num_vertices + 1)
    ]
    return [(radius * math.cos(angle), radius * math.sin(angle)) for angle in angles]


def test_validation_matches_brute_force_on_random_and_high_vertex_shapes(spark):
    rng = random.Random(6)
    self_intersecting = circle(90)
    self_intersecting[20], self_intersecting[21] = (
        self_intersecting[21],
        self_intersecting[20],
    )
    geometries = [random_shape(rng, 4) for _ in range(200)] + [
        [[circle(90), circle(40, 0.5)]],
        [[self_intersecting]],
    ]
    expected = []
    for i, shape in enumerate(geometries):
        defects = brute_force.validity_flags(shape)
        expected.append(
            (
                str(i),
                *defects,
                sum(a == b for a, b in brute_force.shape_edges(shape)),
                not any(defects),
            )
        )
    rows = [(str(i), None, shape) for i, shape in enumerate([*geometries, None])]
    assert_same_rows(shapes.validate_geometries(footprints(spark, rows)), expected)


@pytest.mark.parametrize(
    ("place", "unit"),
    [(lambda shape: shape, 1.0), (in_the_city, 4e-10)],
    ids=["lattice", "city"],
)
def test_unions_and_intersections_of_arbitrary_rings(spark, place, unit):
    rng = random.Random(7)
    cases = [
        [place(random_shape(rng, 5, span=8)) for _ in range(rng.choice([1, 2]))]
        for _ in range(40)
    ]
    value = col("value")
    overlay_expr = struct(
        overlay.union(value),
        overlay.covered_area(value),
        overlay.covered_area(value, 2),
    )
    for case, (union, union_area, intersection_area) in zip(
        cases, evaluate(spark, f"array<{SHAPE_TYPE}>", cases, overlay_expr)
    ):
        expected_area = pytest.approx(brute_force.covered_area(case), abs=unit * 1e-5)
        assert (union_area, brute_force.ring_sum_area(union)) == (
            expected_area,
            expected_area,
        )
        expected_intersection_area = (
            brute_force.covered_area(case, by_all=True) if len(case) == 2 else 0
        )
        assert intersection_area == pytest.approx(
            expected_intersection_area, abs=unit * 1e-5
        )
        assert not any(brute_force.validity_flags(union))


def test_overlapping_footprints(spark, at_any_size):
    footprints_by_id = {
        "house": ("1", [[rectangle(0, 0, 10, 10)]]),
        "house again": ("1", [[rectangle(0, 0, 10, 10)[::-1]]]),
        "next door": ("2", [[rectangle(10, 2, 20, 8)]]),
        "shed": (None, [[rectangle(19, 2, 23, 3)]]),
        "sliver": ("3", [[rectangle(-10, 0, 0.05, 10)]]),
        "campus": (
            None,
            [[rectangle(100, 100, 3000, 3000), rectangle(200, 200, 300, 300)]],
        ),
        "in the courtyard": ("4", [[rectangle(210, 210, 220, 220)]]),
        "on campus": (
            None,
            [[rectangle(400, 400, 410, 410)], [rectangle(402, 402, 404, 404)]],
        ),
        "broken": ("1", [[BOW_TIE]]),
    }
    rows = [
        (key, bin_id, in_the_city(shape))
        for key, (bin_id, shape) in footprints_by_id.items()
    ]
    expected = [
        ("house", "house again", 1.0, True),
        ("next door", "shed", 0.25, False),
        ("campus", "on campus", 1.0, False),
    ]
    assert_same_rows(
        shapes.find_overlaps(footprints(spark, [*rows, ("none", "1", None)])),
        expected,
        1e-5,
    )


def _load_valid_sample_shapes(sample) -> dict[str, tuple[str | None, Shape]]:
    validity_by_id = dict(sample.rows("shape_validity_audit", "objectid", "is_sound"))
    rows = sample.rows("loaded_footprints", "objectid", "bin", "geometry")
    return {
        key: (bin_id, shape) for key, bin_id, shape in rows if validity_by_id.get(key)
    }


def _bounding_box(*geometries: Shape) -> tuple[float, float, float, float]:
    xs, ys = zip(
        *(start for shape in geometries for start, _ in brute_force.shape_edges(shape))
    )
    return min(xs), min(ys), max(xs), max(ys)


def test_overlaps_match_brute_force_on_sample(spark, sample):
    footprints_by_id = _load_valid_sample_shapes(sample)
    expected = []
    for (a, bbox_a), (b, bbox_b) in combinations(
        sorted(
            (key, _bounding_box(shape)) for key, (_, shape) in footprints_by_id.items()
        ),
        2,
    ):
        if (
            bbox_a[0] < bbox_b[2]
            and bbox_b[0] < bbox_a[2]
            and bbox_a[1] < bbox_b[3]
            and bbox_b[1] < bbox_a[3]
        ):
            (bin_a, shape_a), (bin_b, shape_b) = (
                footprints_by_id[a],
                footprints_by_id[b],
            )
            smaller_area = min(map(brute_force.ring_sum_area, (shape_a, shape_b)))
            overlap_ratio = (
                brute_force.covered_area([shape_a, shape_b], by_all=True) / smaller_area
            )
            expected += [
                (a, b, overlap_ratio, bin_a is not None and bin_a == bin_b)
            ] * (overlap_ratio >= 0.01)
    assert expected
    assert_same_rows(
        queries.overlapping_footprints(spark, sample.folder), expected, 1e-9
    )


def _assert_dissolved(result_df, shapes_by_bin: dict[str, list[Shape]]) -> None:
    rows = collect_by_key(
        result_df,
        "bin",
        "n_footprints",
        "area",
        struct("xmin", "ymin", "xmax", "ymax"),
        "merged_wkt",
    )
    assert rows.keys() == shapes_by_bin.keys()
    for bin_id, (count, area, bbox, wkt) in rows.items():
        geometries = shapes_by_bin[bin_id]
        merged = brute_force.parse_wkt(wkt)
        is_single_polygon = len(geometries) == len(geometries[0]) == 1
        expected_area = (
            brute_force.ring_sum_area(geometries[0])
            if is_single_polygon
            else brute_force.covered_area(geometries)
        )
        assert (count, bbox) == (len(geometries), _bounding_box(*geometries))
        assert [area, brute_force.ring_sum_area(merged)] == pytest.approx(
            [expected_area, expected_area], rel=1e-8, abs=0
        )
        if not is_single_polygon:
            assert brute_force.covered_area([merged, *geometries]) == pytest.approx(
                expected_area, rel=1e-8, abs=0
            )


def test_dissolve_counts_overlapping_area_once(spark, at_any_size):
    wings = [
        rectangle(0, 0, 9, 2),
        rectangle(7, 0, 9, 9),
        rectangle(0, 7, 9, 9),
        rectangle(0, 2, 2, 7),
    ]
    shapes_by_bin = {
        "courtyard": [[[wing]] for wing in wings],
        "copies": [[[rectangle(0, 0, 5, 5)]]] * 30 + [[[rectangle(0, 0, 5, 5)[::-1]]]],
        "apart": [[[rectangle(0, 0, 1, 1)]], [[rectangle(900, 900, 901, 901)]]],
        "nested pieces": [[[rectangle(0, 0, 5, 5)], [rectangle(1, 1, 2, 2)]]],
        "terrace": [[[rectangle(i, 0, i + 1.5, 3)]] for i in range(12)],
    }
    shapes_by_bin = {
        bin_id: list(map(in_the_city, geometries))
        for bin_id, geometries in shapes_by_bin.items()
    }
    rows = [
        (f"{bin_id} {i}", bin_id, shape)
        for bin_id, geometries in shapes_by_bin.items()
        for i, shape in enumerate(geometries)
    ]
    rows += [
        (f"left out {bin_id}", bin_id, shapes_by_bin["apart"][0])
        for bin_id in (None, " ", "3000000")
    ]
    _assert_dissolved(
        shapes.dissolve_by_bin(
            footprints(spark, [*rows, ("broken", "apart", [[BOW_TIE]])])
        ),
        shapes_by_bin,
    )


def test_dissolve_matches_brute_force_on_sample(spark, sample):
    shapes_by_bin = defaultdict(list)
    for bin_id, shape in _load_valid_sample_shapes(sample).values():
        if bin_id and bin_id.strip(" ") and bin_id[1:] != "000000":
            shapes_by_bin[bin_id].append(shape)
    _assert_dissolved(
        queries.dissolve_footprints_by_bin(spark, sample.folder), shapes_by_bin
    )


def test_district_outlines_are_convex_and_contain_all_vertices(spark, at_any_size):
    rng = random.Random(8)
    entries = [
        (rng.choice(["Old", "Old ", "New"]), random_shape(rng, 6, span=200))
        for _ in range(900)
    ]
    edge_cases = [
        ("Line", [[[(0, 0), (3, 4), (6, 8), (0, 0)]]]),
        ("Dot", [[[(1, 1)] * 4]]),
        ("Nowhere", None),
    ]
    edge_cases += [(name, entries[0][1]) for name in (None, " ", "0")]
    result_df = shapes.district_outlines(
        table(
            spark,
            f"historic_district string, geometry {SHAPE_TYPE}",
            entries + edge_cases,
        )
    )
    rows = collect_by_key(
        result_df,
        "historic_district",
        "n_entries",
        "hull_area",
        "hull_perimeter",
        "hull_wkt",
    )
    assert (rows.pop("Line"), rows.pop("Dot")) == (
        (1, 0.0, 20.0, None),
        (1, 0.0, 0.0, None),
    )
    assert rows.keys() == {"Old", "Old ", "New"}
    for district, (count, area, perimeter, wkt) in rows.items():
        geometries = [shape for name, shape in entries if name == district]
        points = {
            start for shape in geometries for start, _ in brute_force.shape_edges(shape)
        }
        [[hull]] = brute_force.parse_wkt(wkt)
        assert hull[0] == hull[-1] and set(hull) <= points
        assert all(
            brute_force.orientation(a, b, point) >= 0
            for a, b in pairwise(hull)
            for point in points
        )
        length = sum(math.dist(*edge) for edge in pairwise(hull))
        assert (count, area, perimeter) == pytest.approx(
            (len(geometries), float(brute_force.signed_area(hull)), length)
        )


def test_simplify_respects_tolerance_and_limits_vertex_count(spark, sample):
    tolerance = 0.000005
    shapes_by_id = {
        key: shape
        for key, shape in sample.rows("loaded_footprints", "objectid", "geometry")
        if shape
    }
    shapes_by_id |= {
        "tiny": [[circle(30, 1e-6)]],
        "dot": [[[(1.0, 1.0)] * 6]],
        "thin": [[rectangle(0, 0, 1e-3, 1e-7)]],
    }
    result_df = shapes.simplify(
        footprints(
            spark,
            [
                (key, None, shape)
                for key, shape in {**shapes_by_id, "none": None}.items()
            ],
        )
    )
    rows = collect_by_key(result_df, "objectid", "n_vertices", "n_kept", "simplified")
    assert rows.keys() == shapes_by_id.keys()
    for key, (n_vertices, n_kept, simplified_shape) in rows.items():
        assert list(map(len, simplified_shape)) == list(map(len, shapes_by_id[key]))
        ring_pairs = list(zip(sum(shapes_by_id[key], []), sum(simplified_shape, [])))
        assert (n_vertices, n_kept) == (
            sum(len(ring) for ring, _ in ring_pairs),
            sum(len(simplified) for _, simplified in ring_pairs),
        )
        assert (
            n_kept
            <= sum(
                max(len(brute_force.douglas_peucker(ring, tolerance)), 4)
                for ring, _ in ring_pairs
            )
            + 2
        )
        for ring, simplified in ring_pairs:
            assert len(simplified) >= 4 and (simplified[0], simplified[-1]) == (
                ring[0],
                ring[-1],
            )
            edge_idx = 0
            for point in ring[1:-1]:
                assert (
                    brute_force.distance_to_edge(
                        point, simplified[edge_idx], simplified[edge_idx + 1]
                    )
                    <= tolerance
                )
                edge_idx += (
                    edge_idx + 2 < len(simplified) and point == simplified[edge_idx + 1]
                )
            assert edge_idx + 2 == len(simplified)


def test_attached_groups_connect_transitively_through_shared_vertices(
    spark, at_any_size
):
    row_houses = [
        (f"t{i:02}", str(i // 2), [[rectangle(i, 0, i + 1, 1)]]) for i in range(40)
    ]
    edge_cases = [
        ("a", None, [[rectangle(-1, -1, -0.0, -0.0)]]),
        ("wall only", "x", [[rectangle(0.25, 1, 0.75, 2)]]),
        ("none", "y", None),
    ]
    expected = [(key, "a", 41, 20) for key, _, _ in [*row_houses, edge_cases[0]]] + [
        ("wall only", "wall only", 1, 1)
    ]
    assert_same_rows(
        shapes.find_attached_groups(footprints(spark, row_houses + edge_cases)),
        expected,
    )


def test_repair_handles_each_defect_type(spark):
    def to_wkt(*rings) -> str:
        return polygon_wkt(*in_the_city([list(rings)])[0])

    square = rectangle(0, 0, 4, 4)
    # The invalid WKT values are synthetic. Areas are measured in lattice cells.
    cases = {
        "sound": (to_wkt(square), "sound", [], 16),
        "open": (to_wkt(square[:-1]), "repaired", ["unclosed_ring"], 16),
        "line": (
            to_wkt(square).replace("POLYGON (", "LINESTRING ")[:-1],
            "repaired",
            ["line"],
            16,
        ),
        "twisted": (
            to_wkt([(0, 0), (6, 4), (6, 0), (0, 2), (0, 0)]),
            "repaired",
            ["crossing"],
            10,
        ),
        "stray": (
            to_wkt(square, rectangle(9, 9, 10, 10)),
            "repaired",
            ["stray_hole"],
            16,
        ),
        "flat": (
            to_wkt([(0, 0), (4, 0), (4, 0), (0, 0)]),
            "repaired",
            ["flat_ring"],
            4.5 * 0.5,
        ),
        "dot": (to_wkt([(0, 0)]), "repaired", ["flat_ring"], 0.25),
        "cut off": (to_wkt(square)[:60], "unrepairable", ["unreadable"], None),
    }
    wkt_by_id = {key: case[0] for key, case in cases.items()} | {
        "empty": "POLYGON EMPTY",
        "blank": "",
        "null": None,
    }
    raw_df = create_raw_df(
        spark,
        "raw_footprints",
        [{"objectid": key, "the_geom": wkt} for key, wkt in wkt_by_id.items()],
    )
    rows = collect_by_key(
        repair.repair_shapes(raw_df), "objectid", "status", "defects", "geometry"
    )
    assert rows.keys() == cases.keys()
    for key, (status, defects, shape) in rows.items():
        area = shape and pytest.approx(
            brute_force.ring_sum_area(shape) / 4e-10, rel=1e-4
        )
        assert (status, defects, area) == cases[key][1:]
        assert shape is None or not any(brute_force.validity_flags(shape))


def test_repair_fixes_invalid_sample_shapes_and_preserves_valid_ones(spark, sample):
    valid_shapes = _load_valid_sample_shapes(sample)
    rows = collect_sorted_rows(
        queries.repair_broken_shapes(spark, sample.folder),
        "objectid",
        "status",
        "geometry",
    )
    repaired = [shape for _, status, shape in rows if status == "repaired"]
    assert repaired and all(
        shape and not any(brute_force.validity_flags(shape)) for shape in repaired
    )
    assert {key: shape for key, _, shape in rows if key in valid_shapes} == {
        key: row[1] for key, row in valid_shapes.items()
    }
