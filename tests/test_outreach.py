"""Test contact lists and building addresses against hand-computed results. All names and numbers are synthetic."""

from __future__ import annotations

import csv

from pyspark.sql.functions import col

from tests import town
from tests.support import (
    assert_same_rows,
    create_business_df,
    evaluate,
    footprints,
    rectangle,
)
from venuescout.functions.text import normalize_phone
from venuescout.jobs import publish
from venuescout.plans import addresses, venues

TIER_1 = "tier_1_high_fit"
TIER_2 = "tier_2_strong_potential"


def _make_shape_spanning_lots(first_lot: int, last_lot: int) -> list:
    return [
        [
            rectangle(
                town.point_on_lot(first_lot, 0)[0],
                41,
                town.point_on_lot(last_lot, 0.5)[0],
                41 + 0.5 / 1024,
            )
        ]
    ]


def _make_record(
    key: str, lot: int | None, offset: float = 0.25, **columns: str | None
) -> dict:
    source, _, source_id = key.partition(":")
    return {
        "source": source,
        "source_id": source_id or None,
        "geometry": lot and town.point_on_lot(lot, offset),
        **columns,
    }


def test_normalize_phone_strips_leading_one_only_from_eleven_digit_numbers(spark):
    phones = {
        "+1 (212) 555-0100": "2125550100",
        "1125550100": "1125550100",
        "2 212 555 0100": None,
        "212-555-0100 ext. 12": None,
        "555-0100": None,
        "٢١٢5550100": None,
        None: None,
    }
    assert evaluate(
        spark, "string", list(phones), normalize_phone(col("value"))
    ) == list(phones.values())


def test_contacts_are_deduplicated_using_most_common_values(
    spark, at_any_size, tmp_path
):
    rows = [
        _make_record(
            "osm:1",
            1,
            name="Ink Pot",
            fit_category=TIER_2,
            phone="212 555 0100",
            website="\xa0b.example ",
        ),
        *[
            _make_record(
                "dca_license:1",
                1,
                name="INK POT",
                fit_category=TIER_1,
                phone="2125550199",
                website="0",
            )
        ]
        * 5,
        _make_record(
            "sbs_certified:1",
            1,
            0.6,
            name=" Ink Pot",
            phone="1-212-555-0100",
            website="c.example",
        ),
        _make_record(
            "sbs_certified:1", None, name="Ink Pot", address_street='1 "Elm", rear'
        ),
        _make_record(
            "osm:2",
            1,
            fit_category=TIER_2,
            name=" ",
            phone="555-0100",
            address_street="",
        ),
        _make_record("osm:3", 3, fit_category=TIER_1, name="Zed"),
        _make_record("osm:3", 5, fit_category=TIER_2, name="Émile"),
        _make_record("osm:", 3, fit_category=TIER_1, name="No id"),
        _make_record("osm:4", 7, fit_category=TIER_1, name="No building number"),
    ]
    lots = [("a", "100", 1), ("b", "100", 1), ("c", "300", 3), ("d", " ", 5)]
    footprint_data = [
        (key, bin_id, _make_shape_spanning_lots(lot, lot)) for key, bin_id, lot in lots
    ]
    businesses_df = create_business_df(spark, rows)
    footprint_data = footprints(
        spark, [*footprint_data, ("e", None, _make_shape_spanning_lots(7, 7))]
    )
    tenancies_df = venues.find_tenancies(
        footprint_data, businesses_df.where("fit_category IS NOT NULL")
    )
    expected = [
        (
            "100",
            "dca_license:1",
            TIER_1,
            "Ink Pot",
            "2125550100",
            "b.example",
            '1 "Elm", rear',
        ),
        ("100", "osm:2", TIER_2, None, None, None, None),
        ("300", "osm:3", TIER_1, "Zed", None, None, None),
        (" ", "osm:3", TIER_2, "Zed", None, None, None),
    ]
    (tmp_path / "part-earlier.csv").write_text("bin\n999\n")
    assert_same_rows(
        publish.write_contacts(tenancies_df, businesses_df, str(tmp_path)), expected
    )
    written_rows = [
        row
        for file in tmp_path.glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted(
        tuple(value or None for value in row.values()) for row in written_rows
    ) == sorted(expected)


def test_footprint_uses_most_common_address_of_contained_records(spark, at_any_size):
    def make_address_record(
        key: str,
        lot: int,
        street: str | None,
        zip_code: str | None = "10001",
        offset: float = 0.25,
    ) -> dict:
        return _make_record(
            key, lot, offset, address_street=street, address_zip=zip_code
        )

    rows = [
        *(
            make_address_record("osm:1", 1, "1 Oak Street", offset=offset)
            for offset in (0.1, 0.2, 0.3, 0.3)
        ),
        make_address_record("osm:2", 1, "1 PINE AVENUE", " 10001-1234"),
        make_address_record("dca_license:2", 1, "1, pine ave."),
        make_address_record("dca_license:2", 1, "9 Side Rd"),
        make_address_record("osm:", 1, "1 Oak St"),
        make_address_record("osm:5", 1, "1 Oak St", None),
        make_address_record("osm:6", 1, "-"),
        make_address_record("osm:7", 1, "1 Oak St", offset=0.5),
        make_address_record("osm:8", 2, "2 Elm St", "10002"),
        make_address_record("osm:9", 2, "2 Elm St", "10001"),
        make_address_record("osm:10", 2, "3 Elm St", "10000"),
    ]
    footprint_data = [
        ("a", "100", _make_shape_spanning_lots(1, 1)),
        ("b", "100", _make_shape_spanning_lots(2, 2)),
        ("both", "200", _make_shape_spanning_lots(1, 2)),
    ]
    footprint_data.append(("none", "100", None))
    assert_same_rows(
        addresses.building_addresses(
            footprints(spark, footprint_data), create_business_df(spark, rows)
        ),
        [
            ("a", "100", "1 pine ave", "10001", 2, 3, 3),
            ("b", "100", "2 elm st", "10001", 1, 3, 3),
            ("both", "200", "1 oak st", "10001", 2, 7, 6),
            ("none", "100", None, None, 0, 0, 0),
        ],
    )
