"""Tests for text, number, date and WKT column functions."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tests.support import evaluate, polygon_wkt, rectangle, session_settings
from venuescout.functions import dates, geometry, identifiers, numbers, text, wkt

TRIANGLE = [(0.0, 0.0), (1.0, 0.0), (0.5, 1.0), (0.0, 0.0)]

CASES = {
    numbers.parse_number: {
        "1.5": 1.5,
        " -2 ": -2.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
        "30d": None,
        "NaN": None,
        "Infinity": None,
        "1e999": None,
        "0x10": None,
        "41,25": None,
        "1\n": None,
        "\t1": None,
        "١": None,
        " ": None,
        ".": None,
        None: None,
    },
    numbers.parse_grouped_number: {
        "1,234.5": 1234.5,
        "41,25": 4125.0,
        ",": None,
        "12 ft": None,
        "N/A": None,
    },
    numbers.parse_grouped_integer: {
        "12,000": 12000,
        "12.5": 13,
        "-12.5": -13,
        "0": 0,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "-2,147,483,648": -2147483648,
        "1e300": None,
    },
    text.cleaned: {
        " 0 ": None,
        "00": "00",
        "\tx": "x",
        "\u00a0a b\u2003\n": "a b",
        " ": None,
        None: None,
    },
    text.name_key: {
        "ZED'S CAFÉ, Inc.": "zed s café",
        "Zinc": "zinc",
        "a llc inc": "a llc",
        "LLC": None,
        " 0 ": None,
        "--": None,
    },
    text.street_key: {
        "12  Elm STREET.": "12 elm st",
        "Streeter Place": "streeter pl",
        "#": None,
        None: None,
    },
    text.zip_key: {" 00501-1234": "00501", "501": "501", " ": None},
    text.phone_key: {"+1 (555) 010-2030": "5550102030", "555-0102": None},
    dates.parse_date: {
        "02/29/2024": datetime.date(2024, 2, 29),
        "12/31/9999": datetime.date(9999, 12, 31),
        "02/29/2023": None,
        "2/3/2024": None,
        "01/01/0000": None,
        "01/01/2024 ": None,
    },
    dates.parse_year: {"1931": 1931, "0": None, " 1931": None, "19310": None},
    identifiers.borough_of: {
        "3000010001": "BROOKLYN",
        "6000010001": None,
        " 1": None,
        "": None,
        None: None,
    },
    identifiers.is_placeholder_bin: {
        "3000000": True,
        "30000000": False,
        "3000001": False,
    },
    wkt.parse_point: {
        "POINT (-74 40.5)": (-74.0, 40.5),
        " point( +1\t.5e1 ) ": (1.0, 5.0),
        "POINT (1)": None,
        "POINT (1 2 3)": None,
        "POINT (1 2": None,
        "POINT (1e999 0)": None,
        "POINT EMPTY": None,
    },
    wkt.parse_shape: {
        "POLYGON ((0 0, 1 0, 0.5 1, 0 0))": [[TRIANGLE]],
        " multipolygon( ( (0\t0 ,+1 0,\n.5 1e0, -0 0. ) ) ,((0 0,1 0,.5 1,0 0), (0 0,1 0,.5 1,0 0)) ) ": [
            [TRIANGLE],
            [TRIANGLE, TRIANGLE],
        ],
        "POLYGON ((0 0, 1 0, 0.5 1, 0 1))": None,
        "POLYGON ((0 0, 1 0, 0 0))": None,
        "POLYGON ((0 0, 1e999 0, 0.5 1, 0 0))": None,
        "POLYGON ((0 0 1, 1 0 1, 0.5 1 1, 0 0 1))": None,
        "POLYGON (((0 0, 1 0, 0.5 1, 0 0)))": None,
        "MULTIPOLYGON ((0 0, 1 0, 0.5 1, 0 0))": None,
        "POLYGON ((0 0, 1 0, 0.5 1, 0 0)) x": None,
        "POLYGON ((0 0, 1 0, 0.5": None,
        "LINESTRING (0 0, 1 0, 0.5 1, 0 0)": None,
        "POLYGON EMPTY": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(spark, function, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = evaluate(
            spark, "string", list(CASES[function]), function(col("value"))
        )
    assert dict(zip(CASES[function], results)) == CASES[function]


def test_parses_large_ring_without_truncation(spark):
    ring = [(float(i), float(i % 7)) for i in range(50_000)] + [(0.0, 0.0)]
    assert evaluate(
        spark, "string", [polygon_wkt(ring)], wkt.parse_shape(col("value"))
    ) == [[[ring]]]


def test_formats_numbers_as_shortest_plain_decimal(spark):
    rng = random.Random(1)
    values = [
        -74.0,
        40.5,
        1e-4,
        100.0,
        1e7,
        2e23,
        2e-3,
        5e-324,
        0.1 + 0.2,
        123456789.125,
    ]
    values += [rng.uniform(-180, 180) for _ in range(3000)] + [
        round(rng.uniform(-1, 1), 7) for _ in range(500)
    ]
    formatted = evaluate(
        spark, "double", [*values, -0.0], numbers.shortest_decimal(col("value"))
    )
    assert formatted == [
        *(np.format_float_positional(value, trim="-") for value in values),
        "0",
    ]


finite_floats = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(finite_floats, finite_floats), min_size=40, max_size=80))
def test_points_round_trip_through_wkt(spark, points):
    round_trip_expr = wkt.parse_point(wkt.format_point(col("value")))
    assert evaluate(spark, geometry.POINT_TYPE, [*points, None], round_trip_expr) == [
        *points,
        None,
    ]


def test_centroid_is_area_weighted_with_fallback_for_zero_area(spark):
    cases = [
        ([[rectangle(2, 2, 14, 14), rectangle(4, 4, 8, 8)]], (8.25, 8.25)),
        (
            [[[(2, 2), (8, 2), (2, 8), (2, 2)]], [rectangle(8, 11, 14, 14)[::-1]]],
            (7.5, 8.25),
        ),
        ([[[(14, 8), (8, 8), (8, 14), (2, 14), (2, 2), (14, 2), (14, 8)]]], (7, 7)),
        ([[rectangle(-73.98006, 40.74001, -73.97994, 40.7401)]], (-73.98, 40.740055)),
        ([[[(0, 0), (4, 0), (4, 0), (0, 0)]]], (2, 0)),
        ([[[(3, 5)] * 4]], (3, 5)),
    ]
    shapes = [shape for shape, _ in cases]
    actual = evaluate(
        spark, geometry.SHAPE_TYPE, [*shapes, None], geometry.centroid(col("value"))
    )
    assert actual == [
        *(pytest.approx(centroid, abs=1e-12) for _, centroid in cases),
        None,
    ]


def test_degenerate_ring_centroid_ignores_start_vertex_and_direction(spark):
    rng, shapes, expected = random.Random(21), [], []
    for _ in range(60):
        path = [
            (
                round(rng.uniform(-73.95, -73.9497), 7),
                round(rng.uniform(40.7, 40.7002), 7),
            )
            for _ in range(5)
        ]
        lengths = np.hypot(*np.diff(path, axis=0).T)
        midpoints = (np.array(path[1:]) + path[:-1]) / 2
        vertices = path + path[-2:0:-1]
        rings = [
            (vertices[start:] + vertices[: start + 1])[::step]
            for start in range(len(vertices))
            for step in (1, -1)
        ]
        shapes += [[[ring]] for ring in rings]
        expected += [
            pytest.approx(tuple(lengths @ midpoints / lengths.sum()), abs=1e-11)
        ] * len(rings)
    assert (
        evaluate(spark, geometry.SHAPE_TYPE, shapes, geometry.centroid(col("value")))
        == expected
    )


def test_orients_shells_counterclockwise_and_holes_clockwise(spark):
    shell = rectangle(0, 0, 9, 9)
    hole = rectangle(1, 1, 2, 2)
    degenerate_ring = [(0, 0), (1, 1), (2, 2), (0, 0)]
    shapes = [[[shell[::-1], hole]], [[shell, hole[::-1]], [degenerate_ring]], None]
    actual = evaluate(
        spark, geometry.SHAPE_TYPE, shapes, geometry.orient_rings(col("value"))
    )
    assert actual == [[[shell, hole[::-1]]], shapes[1], None]


def test_utc_date_ignores_session_time_zone(spark):
    timestamp = datetime.datetime(2026, 4, 2, 1, 30, tzinfo=datetime.UTC)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(
            spark, "timestamp", [timestamp], dates.utc_date(col("value"))
        ) == [timestamp.date()]


def test_flags_all_public_holidays_in_a_year(spark):
    days = [
        datetime.date(2026, 1, 1) + datetime.timedelta(offset) for offset in range(365)
    ]
    flags = evaluate(spark, "date", days, dates.is_public_holiday(col("value")))
    holidays = " ".join(
        f"{day:%m-%d}" for day, is_holiday in zip(days, flags) if is_holiday
    )
    assert (
        holidays == "01-01 01-19 02-16 05-25 06-19 07-04 09-07 10-12 11-11 11-26 12-25"
    )
