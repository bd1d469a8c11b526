"""Test the pipeline from raw files to warehouse tables and published documents, using the synthetic town."""

from __future__ import annotations

import csv
import json

import pytest
from pyspark.sql.functions import isnull

from tests import town
from tests.support import (
    SqlReferenceResults,
    assert_same_rows,
    collect_by_key,
    read_json_lines,
    collect_sorted_rows,
)
from venuescout import catalog
from venuescout.jobs import publish, quarantine, refresh
from venuescout.queries import businesses as business_queries
from venuescout.queries import sources as source_queries
from venuescout.sources.inputs import RawFileInputs
from venuescout.sources.warehouse import Warehouse

REFERENCE_SQL_BY_TABLE = {
    catalog.FOOTPRINTS: "loaded_footprints",
    catalog.LANDMARKS: "loaded_landmarks",
    catalog.CERTIFIED: "loaded_certified",
    catalog.LICENSES: "loaded_licenses",
    catalog.FOOD_STORES: "loaded_food_stores",
    catalog.CORPORATIONS: "loaded_corporations",
    catalog.PLACES: "loaded_places",
    catalog.FOOTPRINT_CENTROIDS: "building_centroids",
    catalog.LANDMARK_CENTROIDS: "landmark_centroids",
    catalog.CANDIDATES: "derived_businesses",
    catalog.BUILDINGS: "derived_buildings",
}


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory) -> SqlReferenceResults:
    folder = tmp_path_factory.mktemp("tables")
    town.write_tables(folder)
    return SqlReferenceResults(folder)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> RawFileInputs:
    return RawFileInputs(spark, town.write_files(tmp_path_factory.mktemp("inputs")))


@pytest.fixture(scope="module")
def built(spark, inputs, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh.refresh(inputs, warehouse).checked()
    return warehouse


def _statuses(run: refresh.RefreshRun) -> dict[str, str]:
    return {table: outcome.status for table, outcome in run.outcomes.items()}


def test_refresh_is_idempotent(spark, inputs, built, expected):
    refresh.refresh(inputs, built).checked()
    for run in refresh.read_run_history(built):
        expected.check(run.metrics(spark), "warehouse_metrics")
    for table, name in REFERENCE_SQL_BY_TABLE.items():
        expected.check(built.read(table), name, 1e-12)


def test_refresh_details(spark, expected, tmp_path):
    details = collect_sorted_rows(
        source_queries.refresh_details(
            spark, town.write_tables(tmp_path, raw_landmarks=[])
        )
    )
    column_counts = {
        (table, "num_columns"): str(expected[name].num_columns)
        for table, name in REFERENCE_SQL_BY_TABLE.items()
    }
    assert {row[:2]: row[2] for row in details} == column_counts | {
        (catalog.FOOTPRINT_CENTROIDS, "sample_centroid"): "POINT ({} {})".format(
            *town.point_on_lot(1)
        ),
        (catalog.LANDMARK_CENTROIDS, "sample_centroid"): "N/A",
        (catalog.BUILDINGS, "matched_bins"): "3",
        (catalog.FOOTPRINTS, "num_rejected"): "1",
        (catalog.LANDMARKS, "num_rejected"): "0",
        (catalog.CERTIFIED, "num_rejected"): "1",
        (catalog.LICENSES, "num_rejected"): "1",
        (catalog.FOOD_STORES, "num_rejected"): "1",
    }


def test_rejected_row_is_quarantined_with_raw_record_and_all_errors(built):
    [(key, errors, raw_record)] = collect_sorted_rows(
        built.read("building_footprints_quarantine").drop("table_name")
    )
    assert key == "8" and [error[:2] for error in errors] == [
        ("height_roof", "12 ft"),
        ("length", " "),
    ]
    assert {
        name: value for name, value in json.loads(raw_record).items() if value
    } == town.TABLES["raw_footprints"][7]


def test_strict_mode_fails_load_and_keeps_previous_table_version(
    spark, inputs, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    tables = [catalog.FOOD_STORES, catalog.LANDMARKS]
    refresh.refresh(inputs, warehouse, tables).checked()
    run = refresh.refresh(inputs, warehouse, tables, strict=True)
    assert _statuses(run) == {catalog.FOOD_STORES: "failed", catalog.LANDMARKS: "built"}
    assert [warehouse.version(table).number for table in tables] == [1, 2]
    with pytest.raises(refresh.RefreshError, match="retail_food_stores_quarantine"):
        run.checked()
    with pytest.raises(quarantine.InvalidValuesError):
        quarantine.validate(inputs, warehouse, strict=True)
    assert warehouse.read(quarantine.SOURCE_QUARANTINE).count() == 4


def test_resume_builds_only_unfinished_or_stale_tables(spark, tmp_path, expected):
    inputs = RawFileInputs(
        spark, town.write_files(tmp_path / "inputs", with_boundaries=False)
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    refresh.refresh(inputs, warehouse)
    assert not warehouse.has(catalog.CANDIDATES)

    town.write_boundaries(tmp_path / "inputs")
    refresh.refresh(inputs, warehouse, resume=True).checked()
    unfinished = {
        catalog.CANDIDATES: ("failed", "built"),
        catalog.BUILDINGS: ("skipped", "built"),
    }
    statuses = dict.fromkeys(REFERENCE_SQL_BY_TABLE, ("built", "kept")) | unfinished
    expected_report = [
        (table, *statuses[table], expected[name].num_rows)
        for table, name in REFERENCE_SQL_BY_TABLE.items()
    ]
    assert_same_rows(refresh.build_restart_report(warehouse), expected_report)
    assert {warehouse.version(table).number for table in REFERENCE_SQL_BY_TABLE} == {1}

    (tmp_path / "inputs" / "raw_landmarks.csv").touch()
    statuses = _statuses(refresh.refresh(inputs, warehouse, resume=True))
    rebuilt_tables = {table for table, status in statuses.items() if status == "built"}
    assert rebuilt_tables == {
        catalog.LANDMARKS,
        catalog.LANDMARK_CENTROIDS,
        catalog.BUILDINGS,
    }

    run = refresh.rebuild(
        RawFileInputs(spark, inputs.folder, "60_minute.geojson"),
        warehouse,
        catalog.CANDIDATES,
    )
    assert _statuses(run) == {catalog.CANDIDATES: "built", catalog.BUILDINGS: "built"}
    assert collect_sorted_rows(warehouse.read(catalog.BUILDINGS), "objectid") == [
        ("20",),
        ("6",),
    ]


def test_export_venues_writes_expected_documents(built, tmp_path):
    venues_df = publish.export_venues(built, str(tmp_path))
    summary = collect_by_key(
        venues_df, "objectid", "name", "borough", "business_count", isnull("latitude")
    )
    assert summary == {
        "1": (town.SPECIAL_CHARS_TEXT.strip(), "BROOKLYN", 6, False),
        "2": ("Annex", None, 6, False),
        "3": (town.SPECIAL_CHARS_TEXT.strip(), None, 6, True),
        "5": ("BIN  ", None, 1, False),
        "6": ("Ink Pot", None, 2, False),
    }
    documents = [
        document
        for file in tmp_path.glob("part-*")
        for document in json.loads(file.read_bytes())
    ]
    [annex] = [document for document in documents if document["name"] == "Annex"]
    entries = annex.pop("containedBusinesses")
    assert [entry["sourceId"] for entry in entries] == [
        "node/1",
        "node/2",
        "L1",
        "node/3",
        "node/3",
        "S3",
    ]
    assert json.dumps(entries[0]) == json.dumps(
        {
            "name": " ",
            "dbaName": None,
            "subcategory": "cafe",
            "fitCategory": "tier_1_high_fit",
            "website": None,
        }
        | {
            "phone": None,
            "addressStreet": "",
            "addressCity": None,
            "sourceId": "node/1",
        }
    )
    assert json.dumps(annex) == json.dumps(
        {
            "name": "Annex",
            "bin": "100",
            "bbl": "6001",
            "borough": None,
            "city": "New York",
            "state": "NY",
        }
        | {
            "latitude": town.point_on_lot(2)[1],
            "longitude": town.point_on_lot(2)[0],
            "constructionYear": None,
        }
        | {
            "heightRoof": None,
            "groundElevation": None,
            "shapeArea": None,
            "isLandmark": True,
        }
        | {
            "isIndividualLandmark": False,
            "historicDistrict": "Not determined",
            "stylePrimary": "A; A ; B",
        }
        | {
            "architectBuilder": None,
            "materialPrimary": None,
            "originalUse": None,
            "landmarkEntryCount": 8,
        }
        | {
            "hasSbsBusiness": True,
            "sbsBusinessCount": 1,
            "sbsBusinessNames": None,
            "sbsCertificationTypes": "MBE",
        }
        | {
            "primarySubcategory": "cafe",
            "bestFitCategory": "tier_1_high_fit",
            "businessCount": 6,
        }
    )
    assert_same_rows(
        publish.read_venues(built.spark, str(tmp_path)),
        collect_sorted_rows(venues_df.drop("objectid")),
    )


def test_publish_reconciles_files_with_tables(
    spark, inputs, expected, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    expected.check(
        publish.publish(inputs, warehouse, str(tmp_path / "export")),
        "publication_counts",
    )
    original_write = publish.write_venues
    monkeypatch.setattr(
        publish,
        "write_venues",
        lambda documents, *args: original_write(documents.limit(1), *args),
    )
    with pytest.raises(publish.ReconciliationError):
        publish.publish(inputs, warehouse, str(tmp_path / "export"))


def test_truncated_boundary_is_reported_and_previous_export_is_preserved(
    spark, built, tmp_path
):
    publish.export_venues(built, str(tmp_path / "export"))
    inputs = RawFileInputs(spark, town.write_files(tmp_path / "inputs"))
    # Deliberately truncate the file to produce malformed JSON.
    boundary_path = tmp_path / "inputs" / inputs.boundary
    boundary_path.write_text(boundary_path.read_text()[:-20])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(quarantine.InvalidValuesError, match=inputs.boundary):
        publish.publish(inputs, warehouse, str(tmp_path / "export"))
    outcome = refresh.read_run_history(warehouse)[-1].outcomes[catalog.CANDIDATES]
    assert (outcome.row_count, outcome.details["malformed_boundary"]) == (
        0,
        inputs.boundary,
    )
    assert publish.read_venues(spark, str(tmp_path / "export")).count() == 5

    boundary_path.write_text(
        json.dumps({"type": "FeatureCollection", "features": [{"geometry": None}]})
    )
    assert collect_sorted_rows(
        publish.publish(inputs, warehouse, str(tmp_path / "export"))
    ) == [(0,) * 6]
    assert (
        refresh.read_run_history(warehouse)[-1]
        .outcomes[catalog.CANDIDATES]
        .details["skipped_boundary_features"]
        == 1
    )


def test_geojson_export(built, tmp_path):
    publish.export_features(built, str(tmp_path))
    features = {feature["id"]: feature for feature in read_json_lines(tmp_path)}
    assert (
        sorted(features) == ["1", "2", "3", "5", "6"]
        and features["3"]["geometry"] is None
    )
    assert (features["2"]["type"], features["2"]["geometry"]["type"]) == (
        "Feature",
        "MultiPolygon",
    )
    assert list(features["2"]["properties"].values()) == [
        "Annex",
        "100",
        None,
        "tier_1_high_fit",
        6,
    ]


def test_exported_wkt_points_round_trip_exactly(spark, sample, built, tmp_path):
    def parse_wkt_point(wkt: str | None) -> tuple[float, ...] | None:
        return (
            tuple(map(float, wkt.removeprefix("POINT (").removesuffix(")").split(" ")))
            if wkt
            else None
        )

    rows = collect_sorted_rows(
        business_queries.export_business_points_wkt(spark, sample.folder)
    )
    original_rows = sample.rows(
        "conform_businesses", "source", "source_id", "name", "subcategory", "geometry"
    )
    assert sorted(repr((*row[:4], parse_wkt_point(row[4]))) for row in rows) == sorted(
        map(repr, original_rows)
    )

    returned_rows = collect_sorted_rows(
        publish.export_business_points(built, str(tmp_path))
    )
    lines_per_file = (
        file.read_text(encoding="utf-8").splitlines(keepends=True)
        for file in tmp_path.glob("part-*")
    )
    written_rows = [
        tuple(row.values()) for lines in lines_per_file for row in csv.DictReader(lines)
    ]
    assert sorted(written_rows) == sorted(
        tuple(value or "" for value in row) for row in returned_rows
    )
