"""Test reports against hand-computed results, using the synthetic town dataset and variants of it."""

from __future__ import annotations

import datetime
import json

import pytest

from tests import town
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows
from tests.town import license_row, node, footprint_wkt
from venuescout.queries import (
    buildings,
    businesses,
    licenses,
    matching,
    sources,
    venues,
)

HIGH = "tier_1_high_fit"
STRONG = "tier_2_strong_potential"
WORTH = "tier_3_worth_exploring"


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the town dataset with optional table overrides."""
    return lambda query, **overrides: query(
        spark, town.write_tables(tmp_path, **overrides)
    )


def test_funnel_deduplicates_businesses_across_features_and_includes_empty_source(
    report,
):
    expected = [
        ("osm", 14, 13, 13, 11, 9, 6),
        ("dca_license", 5, 4, 3, 3, 1, 1),
        ("retail_food", 0, 0, 0, 0, 0, 0),
        ("sbs_certified", 3, 2, 1, 1, 1, 1),
    ]
    assert_same_rows(report(businesses.business_funnel, raw_food_stores=[]), expected)


def test_unlisted_subcategories_are_reported_with_near_matches(report):
    amenities = [
        (6, "pub; BAR ;cafe"),
        (1, "pub; BAR ;cafe"),
        (1, "Cafe"),
        (1, "cafe"),
        (1, "cafeteria"),
        (20, "bank"),
    ]
    result_df = report(
        businesses.unlisted_subcategories,
        osm_elements=[node(1, lot, amenity=amenity) for lot, amenity in amenities],
    )
    expected_osm = [
        ("osm", "pub; BAR ;cafe", 2, "bar"),
        ("osm", "Cafe", 1, "cafe"),
        ("osm", "cafeteria", 1, None),
    ]
    expected_other = [
        ("dca_license", "Premises", 1, None),
        ("dca_license", None, 1, None),
        ("retail_food", None, 1, None),
    ]
    assert_same_rows(result_df, expected_osm + expected_other)


def test_only_unsuitable_first_tag_masks_later_tag(report):
    elements = [
        node(
            1,
            1,
            amenity="bank",
            shop="shoes",
            tourism="hotel",
            leisure="garden",
            name="Vault",
        ),
        node(2, 1, amenity="", shop="books"),
        node(3, 1, amenity="cafe", shop="books"),
        node(4, 1, amenity=None, shop="books"),
        node(5, 1, amenity="bank", shop="Books"),
    ]
    assert collect_sorted_rows(
        report(sources.masked_tag_candidates, osm_elements=elements)
    ) == [
        ("node", 1, "Vault", "amenity", "bank", "tourism", "hotel", STRONG),
        ("node", 2, None, "amenity", "", "shop", "books", HIGH),
    ]


def test_declared_bin_audit_reports_each_outcome(report):
    footprints = [("1", "9", 1), ("2", "10", 1), ("3", None, 1), ("4", None, 2)]
    declared_bins = [
        ("a", 1, "9"),
        ("b", 1, "9 "),
        ("c", 1, " "),
        ("d", 2, "9"),
        ("e", 3, "9"),
    ]
    result_df = report(
        businesses.declared_bin_audit,
        raw_footprints=[
            {"objectid": key, "bin": bin_id, "the_geom": footprint_wkt(lot)}
            for key, bin_id, lot in footprints
        ],
        raw_licenses=[
            license_row(key, lot, bin=bin_id) for key, lot, bin_id in declared_bins
        ],
        raw_sbs=[{"account_number": "f", "bin": "9"}] * 2,
    )
    assert collect_sorted_rows(result_df) == [
        ("dca_license", "a", "9", 3, "9", "agrees"),
        ("dca_license", "b", "9 ", 3, "10", "differs"),
        ("dca_license", "c", " ", 3, "10", "not_declared"),
        ("dca_license", "d", "9", 1, None, "differs"),
        ("dca_license", "e", "9", 0, None, "no_footprint"),
        *[("sbs_certified", "f", "9", 0, None, "no_point")] * 2,
    ]


def test_shared_and_placeholder_bins(report):
    bin_ids = ["3000000", "3000000", "30000000", "30000000", " ", None, None]
    extra_rows = [
        {"objectid": f"x{i}", "bin": bin_id, "the_geom": "POLYGON EMPTY"}
        for i, bin_id in enumerate(bin_ids)
    ]
    assert collect_sorted_rows(
        report(
            buildings.shared_bin_report,
            raw_footprints=town.TABLES["raw_footprints"] + extra_rows,
        )
    ) == [
        (" ", 2, 0, False, 1, 1, 2),
        ("100", 3, 2, False, 1, 6, 18),
        ("3000000", 2, 0, True, 0, 0, 0),
        ("30000000", 2, 0, False, 0, 0, 0),
    ]


def test_landmarks_match_by_bin_or_location_but_not_by_blank_bin(report):
    assert collect_sorted_rows(report(buildings.landmark_footprint_match)) == [
        ("1", "100", 8, 8, 8),
        ("2", "100", 8, 0, 0),
        ("3", "100", 8, 0, 0),
        ("5", " ", 0, 1, 0),
        ("6", "600", 1, 0, 0),
        ("7", "700", 0, 1, 0),
    ]


def test_mail_drop_requires_twenty_distinct_registrants(report):
    filings = [
        {
            "dos_id": key,
            "dos_process_address_1": address,
            "dos_process_zip": "00501-1234",
        }
        for address, count in [("1 Elm St", 19), ("1 ELM, st.", 19), ("2 Elm St", 18)]
        for key in [*map(str, range(count)), " ", None]
    ]
    licensees = [
        {
            "business_unique_id": "H",
            "building_number": number,
            "street1": "elm st",
            "zip_code": "00501",
        }
        for number in "1122"
    ]
    [(street, *rest)] = collect_sorted_rows(
        report(
            matching.mail_drop_addresses,
            raw_corporations=filings,
            raw_licenses=licensees,
        )
    )
    assert (street.upper(), *rest) == ("1 ELM ST", "00501", 19, 1)


def test_licenses_by_building_breaks_ties_among_active_categories(report):
    columns = ("bin", "license_status", "business_unique_id", "business_category")
    rows = [
        ("100", "Active", "A", "b"),
        ("100", "Active", "A", "Z"),
        *[("100", "ACTIVE", "a", "b")] * 2,
    ]
    rows += [
        *[("100", "Active", " ", " ")] * 2,
        ("700", "Expired", None, "b"),
        ("100 ", None, None, None),
        (" ",),
    ]
    result_df = report(
        licenses.licenses_by_building,
        raw_licenses=[dict(zip(columns, row)) for row in rows],
    )
    expected = [
        ("100", 6, 4, 2, "Z", 3, True),
        ("100 ", 1, 0, 0, None, 0, False),
        ("700", 1, 0, 0, None, 1, False),
    ]
    assert collect_sorted_rows(result_df) == expected


def test_license_validity_includes_start_and_end_dates(report):
    date_ranges = [
        ("01/01/2026", "03/01/2026"),
        ("01/02/2026", "02/28/2026"),
        ("03/01/2026", "12/31/9999"),
        ("03/01/2026", "02/01/2026"),
        ("02/30/2026", "12/31/2026"),
        ("1/1/2026", "12/31/2026"),
        ("04/02/2026", "12/31/2026"),
    ]
    rows = [
        {
            "initial_issuance_date": start,
            "expiration_date": end,
            "business_category": "x",
        }
        for start, end in date_ranges
    ]
    expected = [
        (None, "x", datetime.date(2026, month, 1), count)
        for month, count in enumerate([1, 2, 2, 1], 1)
    ]
    assert (
        collect_sorted_rows(
            report(licenses.licenses_in_force_by_month, raw_licenses=rows)
        )
        == expected
    )


def test_rollup_distinguishes_null_borough_from_subtotal(report):
    rows = collect_sorted_rows(report(venues.venue_rollup))
    assert [row for row in rows if row[0] in (0, 3, 7)] == [
        (0, "BROOKLYN", HIGH, True, 1, 1, 1, None),
        (0, None, HIGH, False, 1, 1, 0, None),
        (0, None, HIGH, True, 2, 1, 2, None),
        (0, None, WORTH, True, 1, 1, 0, 30.0),
        (3, "BROOKLYN", None, None, 1, 1, 1, None),
        (3, None, None, None, 4, 3, 2, 30.0),
        (7, None, None, None, 5, 3, 3, 30.0),
    ]
    assert [
        sum(row[4] for row in rows if row[0] == grouping_id) for grouping_id in range(8)
    ] == [5] * 8


def test_top_venues_deduplicates_businesses_and_limits_to_twenty_five(report):
    lots = range(1, 29)
    elements = [node(lot, lot, amenity="library") for lot in lots[:-1]] + [
        node(9, 9, amenity="library")
    ] * 3
    elements += [
        node(50, 7, amenity="bar"),
        node(51, 8, amenity="cafe"),
        node(52, 6, tourism="museum"),
    ]
    result_df = report(
        venues.top_venues_per_borough,
        raw_footprints=[
            {"objectid": str(lot), "bin": "100", "the_geom": footprint_wkt(lot)}
            for lot in lots
        ],
        osm_elements=elements,
        raw_licenses=[],
        raw_sbs=[],
        boundary_files=[
            {"file_name": "90_minute.geojson", "body": json.dumps(town.area(0, 30))}
        ],
    )
    rows = collect_sorted_rows(
        result_df, "place", "objectid", "n_tier_1", "n_tier_2", "n_tier_3"
    )
    assert rows[:3] == [(1, "8", 1, 0, 1), (2, "7", 0, 1, 1), (3, "6", 0, 0, 2)]
    tied_ids = ["1", *map(str, range(10, 20)), "2", *map(str, range(20, 28)), "3", "4"]
    assert rows[3:] == [(rank, key, 0, 0, 1) for rank, key in enumerate(tied_ids, 4)]


def test_district_profile_breaks_style_ties_by_sort_order_and_uses_exact_median(report):
    columns = ("hist_dist", "bin", "style_prim", "date_low")
    rows = [
        ("Old", "100", "b", "1890"),
        ("Old", "100", "Z", "1895"),
        ("Old", "700", "0", " 1700"),
    ]
    rows += [
        ("Old", " ", "0", "170"),
        ("Not determined", None, "Not determined", "0"),
        ("0", "100"),
        (" ", "100"),
    ]
    landmarks = [dict(zip(columns, row), the_geom=footprint_wkt(1)) for row in rows]
    result_df = report(buildings.historic_district_profile, raw_landmarks=landmarks)
    assert collect_sorted_rows(result_df) == [
        ("Not determined", 1, 0, 0, None, None),
        ("Old", 4, 2, 1, "Z", 1892.5),
    ]


def test_map_tiles_at_coordinate_bounds(report):
    points = [
        (0.0, 0.0, "cafe"),
        (0.0, 0.0, "bank"),
        (-180.0, 0.0, "bar"),
        (180.0, 0.0, "bar"),
        (0.0, 85.01, "bar"),
    ]
    elements = [
        node(1, 0, amenity=amenity) | {"lon": lon, "lat": lat}
        for lon, lat, amenity in points
    ]
    empty_sources = {"raw_licenses": [], "raw_sbs": [], "raw_food_stores": []}
    result_df = report(
        businesses.business_map_tiles, osm_elements=elements, **empty_sources
    )
    center_tiles = {zoom: 2 ** (zoom - 1) for zoom in range(8, 17)}
    assert collect_sorted_rows(result_df) == [
        row
        for z, mid in center_tiles.items()
        for row in [(z, 0, mid, 1, 1), (z, mid, mid, 2, 1)]
    ]


def test_column_profile_statistics(report):
    values = [
        None,
        "",
        " ",
        "  ",
        "\t",
        "0",
        "0",
        " 0",
        "Not determined",
        "é" * 15,
        "é",
        "a",
        "A",
    ]
    result_df = report(
        sources.source_column_profile,
        raw_corporations=[{"county": value} for value in values],
    )
    profile = collect_by_key(
        result_df.where("table_name = 'raw_corporations'"),
        "column_name",
        *result_df.columns[2:],
    )
    assert (len(profile), profile["county"], profile["dos_id"]) == (
        30,
        (13, 2, 2, 3, 10, 15),
        (13, 13, 0, 0, 0, None),
    )


def test_tag_coverage_counts_empty_values_and_skips_elements_without_coordinates(
    report,
):
    tag_maps = [
        {"addr:street": "b", "fee": ""},
        {"addr:street": "Z", "fee": "", "Fee": "no", "note": None},
        {"fee": "no"},
    ]
    elements = [node(1, 1, **tags) for tags in tag_maps] + [
        {"type": "way", "id": 2, "tags": {"fee": "no"}}
    ] * 2
    expected = [
        ("Fee", 1, 1, "no", False),
        ("addr:street", 2, 2, "Z", True),
        ("fee", 3, 2, "", False),
    ]
    assert (
        collect_sorted_rows(report(sources.osm_tag_coverage, osm_elements=elements))
        == expected
    )


def test_frequent_tag_threshold_is_half_percent_of_all_elements(report):
    elements = (
        [{"tags": {"fee": "", "note": None}}] * 5
        + [{"tags": {"fee": "no"}}] * 3
        + [{}] * 992
    )
    assert collect_sorted_rows(
        report(sources.frequent_tags, osm_elements=elements)
    ) == [("fee", "", 5)]


def test_state_bounding_box_filter_is_inclusive(report):
    elements = [
        *[
            {
                "type": "node",
                "id": 1,
                "lat": 40.477,
                "lon": -71.856,
                "tags": {"leisure": "x", "shop": ""},
            }
        ]
        * 2,
        {
            "type": "way",
            "id": 1,
            "center": {"lat": 45.016, "lon": -79.763},
            "tags": {"craft": "x"},
        },
        {"type": "way", "id": 2, "lat": 41.0, "lon": -74.0, "tags": {"craft": "x"}},
        {"type": "node", "id": 3, "lat": 40.4769, "lon": -74.0, "tags": {"craft": "x"}},
        node(4, 1, Shop="x", amenity=None),
    ]
    expected = [
        ("node", 1, 40.477, -71.856, ["shop", "leisure"]),
        ("way", 1, 45.016, -79.763, ["craft"]),
    ]
    assert (
        collect_sorted_rows(report(sources.osm_tag_bbox_filter, osm_elements=elements))
        == expected
    )


def test_rescuable_venues_reports_each_exclusion_reason(report):
    existing_venue_node = node(30, 1, amenity="Cafe")
    assert collect_sorted_rows(
        report(
            businesses.rescuable_venues,
            osm_elements=[*town.TABLES["osm_elements"], existing_venue_node],
        )
    ) == [
        ("700", "osm", "node/7", "masked_tag"),
        ("700", "osm", "node/8", "spelling"),
        ("700", "osm", "node/9", "point_outside"),
    ]
