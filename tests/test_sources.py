"""Test the CSV, OSM response and GeoJSON readers and the export writers. All malformed inputs are synthetic."""

from __future__ import annotations

import gzip
import json
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests import town
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_json_lines,
    create_raw_df,
    rectangle,
    collect_sorted_rows,
    session_settings,
    table,
    write_csv,
)
from venuescout.sources import csv_files, exports, geojson, layouts, osm
from venuescout.sources.files import Files
from venuescout.sources.inputs import RawFileInputs

TEXTS = [
    town.SPECIAL_CHARS_TEXT,
    "00501",
    " ",
    "\ttab",
    "#1",
    '"',
    '""',
    ",",
    "\\",
    "null",
    "a\r\nb",
    "\r",
    "x" * 50_000,
]
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.maxPartitionNum": "4",
}


def _read_csv(spark, folder, *columns: str):
    return csv_files.read_csv(
        spark, list(Files(spark).data_files(str(folder))), columns
    )


def test_csv_columns_resolve_by_name_regardless_of_order(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        ["DBA/Trade Name", "ZIP"],
        [{"DBA/Trade Name": text, "ZIP": "1"} for text in TEXTS],
    )
    write_csv(
        tmp_path / "b.csv",
        ["extra", "zip", "dba_trade_name"],
        [{"zip": "2"}, {}],
        lineterminator="\r\n",
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress('Zip,Dba Trade Name\n3,""\n'.encode("utf-8-sig"))
    )
    df = _read_csv(spark, tmp_path, "dba_trade_name", "zip")
    assert_same_rows(
        df, [*((text, "1") for text in TEXTS), (None, "2"), (None, None), (None, "3")]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "blocks", [{}, SMALL_PARTITIONS_CONF], ids=["whole", "in blocks"]
)
def test_multiline_csv_values_are_preserved_across_input_splits(
    spark, tmp_path, line_end, blocks
):
    rng = random.Random(17)
    values = [*TEXTS[:-1], None, "\n", 'many,\n\n"lines"\n' * 60]
    rows = [(rng.choice(values), str(i), rng.choice(values)) for i in range(300)]
    write_csv(
        tmp_path / "a.csv",
        ["a", "b", "c"],
        [dict(zip("abc", row)) for row in rows],
        lineterminator=line_end,
    )
    with session_settings(spark, blocks):
        assert_same_rows(_read_csv(spark, tmp_path, "a", "b", "c"), rows)


@pytest.mark.parametrize(
    "lines",
    ["only one", "a,b,c", 'a,b\n"never closed,b\na,b', 'a,b,"never closed\na,b'],
)
@pytest.mark.parametrize(
    "blocks", [{}, SMALL_PARTITIONS_CONF], ids=["whole", "in blocks"]
)
def test_csv_read_fails_on_missing_header_or_malformed_record(
    spark, tmp_path, lines, blocks
):
    (tmp_path / "a.csv").write_text(f"name,zip\n{lines}\n")
    with pytest.raises(csv_files.MissingHeaderError, match="city"):
        _read_csv(spark, tmp_path, "name", "city")
    with session_settings(spark, blocks), pytest.raises(
        Exception, match="MALFORMED_RECORD"
    ):
        _read_csv(spark, tmp_path, "name", "zip").collect()


@pytest.mark.parametrize(
    "blocks", [{}, SMALL_PARTITIONS_CONF], ids=["whole", "in blocks"]
)
def test_unescaped_quotes_and_nul_bytes_parse_consistently_across_split_sizes(
    spark, tmp_path, blocks
):
    raw_to_parsed = {
        '12" Pizza': '12" Pizza',
        '"Big" 12"': '"Big" 12"',
        '"q\0""r"': 'q\0"r',
        '"\0"': "\0",
    }
    raw_to_parsed |= {'"a,""\n,"': 'a,"\n,'}
    rows = [
        random.Random(seed).choices(list(raw_to_parsed), k=2) for seed in range(300)
    ]
    (tmp_path / "a.csv").write_text("a,b\n" + "\n".join(map(",".join, rows)))
    with session_settings(
        spark, blocks | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_same_rows(
            _read_csv(spark, tmp_path, "a", "b"),
            [(raw_to_parsed[a], raw_to_parsed[b]) for a, b in rows],
        )


def test_single_line_csv_records_are_read_without_shuffle(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["a"], [{"a": f'"{i}"'} for i in range(500)])
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        df = _read_csv(spark, tmp_path, "a")
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        assert (
            len(set(collect_sorted_rows(df, spark_partition_id()))) > 1
            and df.count() == 500
        )


def test_input_splits_are_stable_with_small_files_and_changed_parallelism(
    spark, tmp_path
):
    rows = [{"a": f"{i}\n,\n"} for i in range(900)]
    for name, file_rows in {"large": rows[:-40], "small": rows[-40:]}.items():
        write_csv(tmp_path / f"{name}.csv", ["a"], file_rows)
    with session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "500",
            "spark.sql.files.minPartitionNum": "7",
        },
    ):
        df = _read_csv(spark, tmp_path, "a")
        spark.conf.set("spark.sql.files.minPartitionNum", "4")
        assert_same_rows(df, [(row["a"],) for row in rows])


def test_loads_all_numbered_parts_of_source(spark, tmp_path):
    for part in (1, 2, 3):
        (tmp_path / f"osm_elements.{part}.json").write_text(
            json.dumps({"elements": [town.node(part, 1)]})
        )
        csv_path = tmp_path / f"Issued_Licenses_2026040{part // 2}.{part}.csv"
        write_csv(csv_path, layouts.LICENSES.headers, [{"bin": part}])
    inputs = RawFileInputs(spark, str(tmp_path))
    assert collect_sorted_rows(inputs.read("osm_elements"), "id") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(inputs.read("raw_licenses"), "bin") == [("2",), ("3",)]


@pytest.mark.parametrize("indent", [None, 1])
@pytest.mark.parametrize(
    "blocks", [{}, SMALL_PARTITIONS_CONF], ids=["whole", "in blocks"]
)
def test_large_osm_response_splits_across_partitions_with_same_rows(
    spark, tmp_path, indent, blocks
):
    names = [
        town.SPECIAL_CHARS_TEXT,
        "{",
        "}},{",
        '"elements": [{',
        "\\",
        '\\"{',
        "{{" * 400,
        None,
    ]
    rows = [(osm_id, random.Random(osm_id).choice(names)) for osm_id in range(150)]
    elements = [
        {"id": osm_id, "members": [{"id": -1}], "tags": {"name": name}}
        for osm_id, name in rows
    ]
    ignored_objects = [{"id": -2, "elements": [{"id": -3}]}] * 40
    responses = [
        {"before": ignored_objects, "elements": elements, "after": ignored_objects},
        {},
        {"elements": [{}, {}]},
    ]
    (tmp_path / "osm_elements.json").write_text(
        "\n".join(json.dumps(response, indent=indent) for response in responses)
    )
    with session_settings(
        spark, blocks | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        elements_df = RawFileInputs(spark, str(tmp_path)).read("osm_elements")
        assert_same_rows(
            elements_df.select("id", "tags.name"), rows + [(None, None)] * 2
        )
        assert (
            len(set(collect_sorted_rows(elements_df, spark_partition_id()))) > 2
        ) == bool(blocks)


@pytest.mark.parametrize(
    "text",
    [
        '{"elements": [{"id": 1},',
        '{"elements": [{"id": 1} {"id": 2}]}',
        "<html>",
        "{}}",
    ],
)
def test_osm_read_fails_on_malformed_response(spark, tmp_path, text):
    (tmp_path / "osm_elements.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        RawFileInputs(spark, str(tmp_path)).read("osm_elements").collect()


@pytest.mark.parametrize("count", [0, 25_000])
def test_single_file_export_writes_one_array_for_any_row_count(spark, tmp_path, count):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        exports.write_json_file(
            spark.range(count, numPartitions=3), str(tmp_path / "all.json")
        )
    [file] = tmp_path.glob("[!.]*")
    assert file.name == "all.json"
    assert sorted(row["id"] for row in json.loads(file.read_bytes())) == list(
        range(count)
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(text, None) for text in [*TEXTS, None]]
    exports.write_csv(table(spark, "a string, b string", rows), str(tmp_path))
    assert_same_rows(_read_csv(spark, tmp_path, "a", "b"), rows)


def test_reads_latest_snapshot(spark, tmp_path):
    for date in ("20260301", "20260401"):
        write_csv(
            tmp_path / f"Issued_Licenses_{date}.csv",
            layouts.LICENSES.headers,
            [{"license_number": date}],
        )
    assert collect_sorted_rows(
        RawFileInputs(spark, str(tmp_path)).read("raw_licenses"), "license_number"
    ) == [("20260401",)]


def test_osm_extract_supports_multiple_responses_and_missing_elements(spark, tmp_path):
    (tmp_path / "osm_elements").mkdir()
    for name, response in {
        "a": {"elements": [town.node(1, 1)] * 2},
        "b": {"remark": "none"},
    }.items():
        (tmp_path / "osm_elements" / f"{name}.json").write_text(
            json.dumps(response, indent=1)
        )
    assert (
        collect_sorted_rows(
            RawFileInputs(spark, str(tmp_path)).read("osm_elements"), "type", "id"
        )
        == [("node", 1)] * 2
    )


def test_response_validation_requires_well_formed_json_and_correct_types(spark):
    valid_bodies = [
        '{"more": [1], "elements": [{"id": 1, "lat": 4, "tags": {"\\u00e9": "", "b": null, "a": "\\"1\\""}}, {}]}',
        ' {"elements": null}\n',
        "{}",
    ]
    invalid_elements = [
        '{"id": "1"}',
        '{"id": 1.5}',
        '{"type": 1}',
        '{"lat": "NaN"}',
        '{"lat": NaN}',
        '{"center": 3}',
        "7",
    ]
    invalid_elements += [
        '{"tags": {"level": 2}}',
        '{"tags": []}',
        '{"center": {"lat": "x"}}',
    ]
    invalid_bodies = [
        f'{{"elements": [{{"id": 1}}, {element}]}}' for element in invalid_elements
    ]
    invalid_bodies += [
        '{"elements": [{"id": 1}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "{'elements': []}",
        '{"elements": {}}',
    ]
    invalid_bodies += ["null", "", "<html></html>"]
    responses = [
        town.reply(i, town.day(1), body=body)
        for i, body in enumerate([*valid_bodies, *invalid_bodies, None])
    ]
    responses += [town.reply(99, town.day(1), town.node(1, 1), http_status=429)] * 2
    validated_df = osm.validate_responses(
        create_raw_df(spark, osm.RESPONSES_SOURCE, responses)
    )
    expected_reasons = dict.fromkeys(invalid_bodies, "malformed body") | {
        None: "no body",
        responses[-1]["body"]: "HTTP status 429",
    }
    assert (
        collect_by_key(osm.get_failed_responses(validated_df), "body", "reason")
        == expected_reasons
    )
    elements_df = osm.flatten_elements(
        osm.extract_response_elements(validated_df)
    ).select("element_index", "osm_id", "lat", "tags")
    assert_same_rows(
        elements_df,
        [(0, 1, 4.0, [("a", '"1"'), ("b", None), ("é", "")]), (1, None, None, [])],
    )


def test_geojson_preserves_feature_index_and_skips_malformed_files(spark):
    ring = rectangle(0, 0, 2, 1)
    polygon = {"coordinates": [[[*point, 99] for point in ring]], "type": "Polygon"}
    geometries = [
        None,
        {"type": "Point", "coordinates": [1, 2]},
        {"type": "Polygon", "coordinates": []},
        polygon,
    ]
    documents = {
        "bare": {"type": "MultiPolygon", "coordinates": [[ring]]},
        "feature": {"type": "Feature", "properties": {"a": 1}, "geometry": polygon},
        "collection": {
            "type": "FeatureCollection",
            "features": [{"type": "Feature", "geometry": g} for g in geometries],
        },
        "no features": {"type": "FeatureCollection", "features": []},
        "too shallow": {"type": "Polygon", "coordinates": ring},
        "no type": {"features": []},
    }
    files = [(name, json.dumps(document)) for name, document in documents.items()] + [
        ("cut off", '{"type": "Feat')
    ]
    validated_df = geojson.check_features(
        table(spark, "file_name string, body string", files)
    )
    valid_features = [
        ("bare", 0, "MultiPolygon"),
        ("feature", 0, "Polygon"),
        ("collection", 3, "Polygon"),
    ]
    assert_same_rows(
        geojson.boundary_features(validated_df),
        [(*key, [[ring]], 0.0, 0.0, 2.0, 1.0) for key in valid_features],
    )
    expected_skip_counts = {
        "no geometry": 1,
        "not an area": 1,
        "empty geometry": 1,
        geojson.MALFORMED: 3,
    }
    assert (
        collect_by_key(geojson.skipped(validated_df), "problem", "count")
        == expected_skip_counts
    )
    with pytest.raises(Exception, match="is not well-formed GeoJSON"):
        geojson.boundary_features(validated_df, strict=True).collect()


@pytest.mark.parametrize("count", [0, 1, 25_000])
def test_json_export_writes_one_array_per_file(spark, tmp_path, count):
    df = spark.range(count, numPartitions=2).withColumn(
        "text", when(col("id") > 0, town.SPECIAL_CHARS_TEXT)
    )
    for _ in range(2):
        exports.write_json_arrays(df, str(tmp_path), file_bytes=200_000)
    assert all(path.stat().st_size < 220_000 for path in tmp_path.iterdir())
    arrays = [
        json.loads(path.read_bytes()) for path in sorted(tmp_path.glob("part-*.json"))
    ]
    assert arrays and sum(arrays, []) == [
        {"id": n, "text": town.SPECIAL_CHARS_TEXT if n else None} for n in range(count)
    ]
    assert exports.read_json_arrays(spark, str(tmp_path), df.schema).count() == count


@pytest.mark.parametrize("text", ['[{"id": 1}, {"id"', " \n"])
def test_json_read_fails_on_malformed_array(spark, tmp_path, text):
    (tmp_path / "part-0.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        exports.read_json_arrays(spark, str(tmp_path), "id bigint").collect()


def test_export_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        exports.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_export_preserves_previous_output(spark, tmp_path):
    exports.write_json_lines(spark.range(1), str(tmp_path / "export"))
    with pytest.raises(Exception, match="stopped"):
        exports.write_json_lines(
            spark.range(9).where("id < 8 OR raise_error('stopped')"),
            str(tmp_path / "export"),
        )
    assert read_json_lines(tmp_path / "export") == [{"id": 0}]
