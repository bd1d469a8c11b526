"""Tests for matching by name and location, using synthetic businesses and the sample dataset."""

from __future__ import annotations

import random

from tests import brute_force
from tests.support import assert_same_rows, create_business_df, create_loaded_df
from venuescout.plans import addresses
from venuescout.queries import matching as queries
from venuescout.sources import layouts


def _make_record(
    source: str,
    source_id: str | None,
    meters_north: float | None,
    name: str,
    **columns: object,
) -> dict:
    point = None if meters_north is None else (-74.0, 41 + meters_north / 111_195)
    return {
        "source": source,
        "source_id": source_id,
        "geometry": point,
        "name": name,
        **columns,
    }


TRANSITIVE_MATCH_RECORDS = [
    _make_record("osm", "1", 0, "Ink Pot"),
    _make_record("dca_license", "1", 49, "Other", dba_name="INK-POT, LLC"),
    _make_record("dca_license", "1", 60, "Ink Pot"),
    _make_record("osm", "2", 100, "Ink Pot"),
    _make_record("retail_food", "1", 151, "Ink Pot"),
    _make_record("sbs_certified", "1", None, "Ink Pot"),
    _make_record("sbs_certified", None, 0, "Ink Pot"),
    _make_record("osm", "3", 0, "Zero") | {"geometry": (0.0, 0.0)},
    _make_record("retail_food", "3", 0, "Zero") | {"geometry": (0.0, 0.0)},
]


def test_fuzzy_license_matches_agree_with_brute_force_on_sample_data(spark, sample):
    name_keys = dict(sample.rows("name_keys"))
    columns = (
        "geometry",
        "license_number",
        "license_status",
        "business_name",
        "dba_trade_name",
    )
    licenses = [
        row for row in sample.rows("loaded_licenses", *columns) if row[0] and row[1]
    ]
    expected = []
    for source, source_id, name, point in set(
        sample.rows("derived_businesses", "source", "source_id", "name", "geometry")
    ):
        matches = [
            (edit_distance, license_number, status is None, status)
            for license_point, license_number, status, *license_names in licenses
            if abs(license_point[1] - point[1]) < 0.001
            and brute_force.haversine_meters(license_point, point) <= 50
            and name in name_keys
            for candidate_key in filter(None, map(name_keys.get, license_names))
            if 5
            * (
                edit_distance := brute_force.edit_distance(
                    name_keys[name], candidate_key
                )
            )
            <= max(len(name_keys[name]), len(candidate_key))
        ]
        edit_distance, license_number, _, status = min(matches, default=[None] * 4)
        expected += [(source_id, name, license_number, status, edit_distance)] * (
            source == "osm"
        )
    assert_same_rows(queries.fuzzy_license_matches(spark, sample.folder), expected)


def test_geocoding_prefers_location_address_and_most_frequent_point(spark, at_any_size):
    points_by_address = {
        "1 Elm Street": [(5, 5), (5, 5), (1, 1), (0, 0), (0, 0), (0, 0)],
        "2 Oak Rd": [(3, 1), (2, 9), None],
    }
    businesses = [
        {"address_street": address, "address_zip": "00501", "geometry": point}
        for address in points_by_address
        for point in points_by_address[address]
    ]
    process_address = {
        "dos_process_address_1": "2 OAK ROAD.",
        "dos_process_zip": " 00501-1234",
    }
    filings = [
        {
            "dos_id": "1",
            "location_address_1": "1  elm st",
            "location_zip": "00501",
            **process_address,
        },
        *[{"dos_id": "2", "location_address_1": "1 Elm Street", **process_address}] * 9,
        {},
    ]
    actual_df = addresses.geocode(
        create_loaded_df(spark, layouts.CORPORATIONS, filings),
        create_business_df(spark, businesses),
    )
    expected = [
        ("1", None, "location", 5.0, 5.0),
        *[("2", None, "process", 2.0, 9.0)] * 9,
        (None,) * 5,
    ]
    assert_same_rows(actual_df, expected)
