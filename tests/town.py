"""Synthetic test data for a small town, with one row per edge case."""

from __future__ import annotations

import datetime
import json
from pathlib import Path

from tests.support import polygon_wkt, rectangle, write_csv, write_parquet
from venuescout.sources.layouts import LAYOUTS


def day(number: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2026, 4, number, hour, tzinfo=datetime.UTC)


def point_on_lot(lot: int, across: float = 0.25) -> tuple[float, float]:
    """Return a point on a lot, exactly representable as doubles. The lot's building spans `across` from 0 to 0.5."""
    return -74 + (lot + across) / 1024, 41 + 0.25 / 1024


def footprint_wkt(lot: int) -> str:
    return polygon_wkt(
        rectangle(
            point_on_lot(lot, 0)[0], 41, point_on_lot(lot, 0.5)[0], 41 + 0.5 / 1024
        )
    )


def node(
    number: int | None, lot: int, across: float = 0.25, **tags: str | None
) -> dict:
    lon, lat = point_on_lot(lot, across)
    return {"type": "node", "id": number, "lon": lon, "lat": lat, "tags": tags}


def license_row(number: str | None, lot: int, **columns: object) -> dict:
    lon, lat = point_on_lot(lot)
    return {
        "license_number": number,
        "longitude": str(lon),
        "latitude": str(lat),
        **columns,
    }


def update(
    update_id: int,
    export_time: datetime.datetime,
    number: str | None,
    lot: int = 0,
    **columns: object,
) -> dict:
    metadata = {
        "update_id": update_id,
        "exported_at": export_time,
        "received_at": export_time,
    }
    return metadata | license_row(number, lot, **columns)


def reply(
    response_id: int, fetch_time: datetime.datetime, *elements: dict, **columns: object
) -> dict:
    body = json.dumps({"elements": elements})
    return {
        "response_id": response_id,
        "fetched_at": fetch_time,
        "http_status": 200,
        "body": body,
        **columns,
    }


def area(first_lot: int, last_lot: int) -> dict:
    ring = rectangle(
        point_on_lot(first_lot, -0.25)[0], 40, point_on_lot(last_lot, 0.75)[0], 42
    )
    return {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [ring]}}


SPECIAL_CHARS_TEXT = ' "Quoted", back\\slash\nsecond line 🎨 \\'

TABLES = {
    "raw_footprints": [
        {
            "objectid": "1",
            "bin": "100",
            "the_geom": footprint_wkt(1),
            "name": "0",
            "base_bbl": "3001",
            "length": "1,2.5",
        },
        {
            "objectid": "2",
            "bin": "100",
            "the_geom": footprint_wkt(2),
            "name": " Annex ",
            "base_bbl": "6001",
        },
        {
            "objectid": "3",
            "bin": "100",
            "the_geom": "POLYGON EMPTY",
            "construction_year": " 0 ",
        },
        {"objectid": "4", "bin": "", "the_geom": footprint_wkt(4)},
        {"objectid": "5", "bin": " ", "the_geom": footprint_wkt(5)},
        {
            "objectid": "6",
            "bin": "600",
            "the_geom": footprint_wkt(6),
            "construction_year": "1931",
            "height_roof": "30",
        },
        {"objectid": "7", "bin": "700", "the_geom": footprint_wkt(7)},
        {
            "objectid": "8",
            "bin": "800",
            "the_geom": footprint_wkt(8),
            "height_roof": "12 ft",
            "length": " ",
        },
        {"objectid": "9", "bin": "900", "the_geom": "", "height_roof": "N/A"},
        {"objectid": "20", "bin": "2000", "the_geom": footprint_wkt(20)},
    ],
    "raw_landmarks": [
        *(
            {
                "bin": "100",
                "the_geom": footprint_wkt(1),
                "style_prim": style,
                "hist_dist": "Not determined",
                "lm_orig": "0",
            }
            for style in ("B", "A ", "A", "A", "0", "Not determined", " ", None)
        ),
        {
            "bin": "600",
            "the_geom": footprint_wkt(7),
            "lm_orig": " ",
            "date_low": "1890",
        },
        {"bin": " ", "the_geom": footprint_wkt(5)},
    ],
    "raw_licenses": [
        license_row(
            "L1",
            1,
            license_type="bar",
            license_status="Expired",
            business_name=SPECIAL_CHARS_TEXT,
            bin="700",
        ),
        license_row(
            "L2",
            7,
            license_type="Premises",
            license_status="Active",
            business_name="Ink Pot LLC",
            bin="700",
        ),
        license_row(
            "L3",
            7,
            license_type="cafe",
            license_status="Active",
            latitude=" ",
            bin="700",
        ),
        license_row("L4", 7, license_type="cafe", latitude="41,25"),
        license_row(None, 2, license_status="Active", bin="100"),
    ],
    "raw_sbs": [
        {
            "account_number": "S1",
            "bin": "100",
            "certification": "MBE",
            "vendor_formal_name": "0",
        },
        {"account_number": "S2", "bin": "100", "latitude": " "},
        {
            "account_number": "S3",
            "certification": "museum",
            "longitude": str(point_on_lot(1)[0]),
            "latitude": "41.0001",
        },
    ],
    "raw_food_stores": [
        {
            "license_number": "001",
            "entity_name": "INK POT",
            "georeference": "POINT ({} {})".format(*point_on_lot(7)),
        },
        {"license_number": "002", "georeference": " ", "square_footage": "1,200.5"},
        {
            "license_number": "",
            "georeference": "(41, -74)",
            "square_footage": "9,999,999,999",
        },
    ],
    "raw_corporations": [
        {
            "dos_id": "1",
            "current_entity_name": "Ink-Pot, Inc.",
            "dos_process_zip": "00501",
        },
        {},
    ],
    "osm_elements": [
        node(1, 1, amenity="cafe", name=" "),
        node(2, 1, tourism="gallery", **{"name:zh": "茶屋", "fee": None}),
        *[node(3, 1, amenity="bar", name="Zed")] * 2,
        node(4, 4, amenity="cafe"),
        node(5, 5, shop="books"),
        node(6, 6, amenity="library", name="Ink Pot"),
        node(7, 7, amenity="bank", shop="books"),
        node(8, 7, amenity="Cafe; bar"),
        node(9, 7, across=0.5, amenity="cafe"),
        node(10, 8, amenity="cafe"),
        node(11, 20, amenity="cafe"),
        node(12, 7, amenity="cafe") | {"type": "way"},
        {"type": "way", "id": 13, "center": {"lat": 0.0, "lon": 0.0}},
    ],
    "osm_responses": [
        reply(1, day(3), node(6, 7, amenity="library", name="Ink Pot")),
        reply(
            2, day(2), node(6, 1, amenity="cafe"), node(3, 1, amenity="bar", name="Zed")
        ),
        reply(3, day(4), http_status=504),
    ],
    "license_updates": [
        update(1, day(2), "L2", 7, license_status="Expired", bin="700"),
        update(2, day(2), " "),
    ],
    "boundary_files": [
        {
            "file_name": "90_minute.geojson",
            "body": json.dumps(
                {"type": "FeatureCollection", "features": [area(0, 6), area(6, 10)]},
                indent=1,
            ),
        },
        {"file_name": "60_minute.geojson", "body": json.dumps(area(6, 20))},
    ],
}


def write_tables(folder: Path, **overrides: list[dict]) -> str:
    """Write the test data as one Parquet table per source, using Spark's directory layout."""
    for source, rows in (TABLES | overrides).items():
        write_parquet(folder / f"{source}.parquet" / "part-0.parquet", source, rows)
    return str(folder)


def write_files(folder: Path, with_boundaries: bool = True) -> str:
    """Write the test data as raw CSV, JSON and GeoJSON files, with title-case CSV headers."""
    for layout in LAYOUTS:
        headers = {name: name.replace("_", " ").title() for name in layout.headers}
        rows = [
            {headers[name]: value for name, value in row.items()}
            for row in TABLES[layout.source]
        ]
        write_csv(folder / f"{layout.source}.csv", list(headers.values()), rows)
    (folder / "osm_elements.json").write_text(
        json.dumps({"elements": TABLES["osm_elements"]}, indent=1)
    )
    for feed in ("osm_responses", "license_updates"):
        lines = (
            json.dumps(row, default=datetime.datetime.isoformat) for row in TABLES[feed]
        )
        (folder / f"{feed}.jsonl").write_text("\n".join(lines))
    if with_boundaries:
        write_boundaries(folder)
    return str(folder)


def write_boundaries(folder: Path) -> None:
    for file in TABLES["boundary_files"]:
        (folder / file["file_name"]).write_text(file["body"])
