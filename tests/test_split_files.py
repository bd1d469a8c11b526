"""Test that CSV and JSON reads return the same rows regardless of split boundaries. Malformed inputs are synthetic."""

from __future__ import annotations

import gzip
import json
import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests import town
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    write_csv,
)
from venuescout import settings
from venuescout.session import build_session
from venuescout.sources import csv_files, exports, json_files, layouts
from venuescout.sources.files import Files
from venuescout.sources.inputs import RawFileInputs

ITEM_SCHEMA = "id long, name string, children array<struct<id long>>"


def _partition_size_conf(max_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(max_bytes),
        "spark.sql.files.maxPartitionNum": "4",
    }


def _read_csv(spark, folder, *columns: str) -> DataFrame:
    return csv_files.read_csv(
        spark, list(Files(spark).data_files(str(folder))), columns
    )


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plans of the intermediate DataFrames that the readers materialize."""
    captured, materialize = [], csv_files.materialize
    for module in (csv_files, json_files):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: captured.append(_plan(df)) or materialize(df),
        )
    return captured


@pytest.mark.parametrize("block_bytes", [41, 700, 1 << 20])
def test_csv_preserves_multiline_values_that_resemble_records(
    spark, tmp_path, block_bytes
):
    rng = random.Random(block_bytes)
    values = [
        "x",
        "a",
        'say "hi"',
        "\n1,2\n3,4\n" * 9,
        '\n"",""\n',
        "a,b\na,b",
        "\n+",
        "\n|\n",
        "￿",
        "é\r\n",
        None,
    ]
    rows = [("a", "b"), *((rng.choice(values), rng.choice(values)) for _ in range(120))]
    write_csv(tmp_path / "a.csv", ["a", "b"], [dict(zip("ab", row)) for row in rows])
    with session_settings(spark, _partition_size_conf(block_bytes)):
        assert_same_rows(_read_csv(spark, tmp_path, "a", "b"), rows)


def test_csv_read_scans_file_twice_without_python_workers(spark, tmp_path, plans):
    rows = [(str(i), "two\nlines" * 9 if i % 3 else "one") for i in range(400)]
    write_csv(tmp_path / "a.csv", ["a", "b"], [dict(zip("ab", row)) for row in rows])
    with session_settings(spark, _partition_size_conf(500)):
        df = _read_csv(spark, tmp_path, "a", "b")
    all_plans = "".join([*plans, _plan(df)])
    assert all_plans.count("FileScan text") == 2 and not re.search(
        "Python|Arrow|ExistingRDD", all_plans
    )
    assert df.sparkSession is spark
    assert_same_rows(df, rows)


@pytest.mark.parametrize("block_bytes", [30, 1 << 20])
def test_csv_supports_cr_line_endings_and_multiline_headers(
    spark, tmp_path, block_bytes
):
    rows = [("1", "a\rb"), ("2", "c\nd"), ("3", "plain")] * 5
    header = ["Row\rNumber", "b"]
    write_csv(
        tmp_path / "a.csv",
        header,
        [dict(zip(header, row)) for row in rows],
        lineterminator="\r",
    )
    (tmp_path / "b.csv").write_bytes(b"row number,b,caf\xe9\n4,caf\xe9,\n\n")
    (tmp_path / "c.csv").write_text("b,row_number")
    with session_settings(spark, _partition_size_conf(block_bytes)):
        assert_same_rows(
            _read_csv(spark, tmp_path, "row_number", "b"), [*rows, ("4", "caf�")]
        )


def test_unclosed_quote_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('a,b\n1,"never closed\n' + "2,3\n" * 99)
    with session_settings(spark, _partition_size_conf(50)), pytest.raises(
        Exception, match="MALFORMED_RECORD: .*broken.csv"
    ):
        _read_csv(spark, tmp_path, "a", "b").collect()


def test_session_reused_with_different_config_still_splits_files(spark, tmp_path):
    assert build_session(settings={"spark.executor.memory": "2g"}) is spark
    (tmp_path / "a.csv").write_text("a,b\n" + "1,2\n" * 99)
    with session_settings(spark, _partition_size_conf(50)):
        assert _read_csv(spark, tmp_path, "a", "b").count() == 99


def test_ignores_backup_and_checksum_files(spark, tmp_path):
    names = [
        "raw_corporations.csv",
        "raw_corporations.2.CSV",
        "raw_corporations/part-00000",
        "raw_corporations/b.csv",
    ]
    ignored_names = [
        f"raw_corporations.{suffix}"
        for suffix in ("csv.bak", "csv.md5", "old.csv", "json")
    ]
    ignored_names += [
        "raw_corporations.bak/b.csv",
        "raw_corporations/b.csv.bak",
        "raw_corporations/b.csv~",
    ]
    downloads = ["Issued_Licenses_20260301.csv.gz", "Issued_Licenses_20260401.csv.part"]
    for name in (*names, *ignored_names, *downloads):
        write_csv(tmp_path / name, layouts.CORPORATIONS.headers, [{"dos_id": name}])
    inputs = RawFileInputs(spark, str(tmp_path))
    assert_same_rows(
        inputs.read("raw_corporations").select("dos_id"), [(name,) for name in names]
    )
    assert [file.name for file in inputs.files("raw_licenses")] == downloads[:1]


def _generate_items(count: int) -> list[dict]:
    rng = random.Random(count)
    names = [
        town.SPECIAL_CHARS_TEXT,
        "{",
        "},{",
        "]",
        "[{",
        "\\",
        '\\"{',
        '"',
        "{{" * 300,
        None,
    ]
    child_lists = ([{"id": -i}] * rng.choice([0, 1, 90]) for i in range(count))
    return [
        {"id": i, "name": rng.choice(names), "children": children}
        for i, children in enumerate(child_lists)
    ]


def _as_rows(items: list[dict]) -> list[tuple]:
    return [
        (item["id"], item["name"], [(child["id"],) for child in item["children"]])
        for item in items
    ]


@pytest.mark.parametrize(
    ("block_bytes", "end_bytes", "broadcast_blocks"),
    [(333, 1 << 20, 10_000), (9_000, 3_000, 10_000), (4_000, 100, 0)],
)
def test_large_json_array_is_read_by_multiple_tasks(
    spark, tmp_path, monkeypatch, plans, block_bytes, end_bytes, broadcast_blocks
):
    monkeypatch.setattr(json_files, "END_BYTES", end_bytes)
    items = _generate_items(120)
    (tmp_path / "large.json").write_text(
        json.dumps(items[:100], ensure_ascii=False), encoding="utf-8-sig"
    )
    (tmp_path / "packed.json.gz").write_bytes(
        gzip.compress(json.dumps(items[100:], indent=2).encode())
    )
    (tmp_path / "none.json").write_text(" [ ]\n")
    limits = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        settings.BROADCAST_BLOCKS.name: str(broadcast_blocks),
    }
    with session_settings(spark, _partition_size_conf(block_bytes) | limits):
        df = exports.read_json_arrays(spark, str(tmp_path), ITEM_SCHEMA)
        num_scans = sum(plan.count("FileScan text") for plan in plans)
        assert num_scans == (2 if end_bytes == 100 else 1)
        assert_same_rows(df, _as_rows(items))
        assert (
            len(set(collect_sorted_rows(df.where("id < 100"), spark_partition_id())))
            > 1
        )


@pytest.mark.parametrize(
    "damage",
    ["cut off", "no comma", "one bracket more", "two arrays", "an object", "empty"],
)
def test_malformed_json_array_fails_when_split(spark, tmp_path, damage):
    text = json.dumps([{"id": i} for i in range(100)])
    malformed_json = {
        "cut off": text[:-1],
        "no comma": text.replace('}, {"id": 50}', '} {"id": 50}'),
        "one bracket more": f"{text}]",
        "two arrays": f"{text},{text}",
        "an object": f'{{"items": {text}}}',
        "empty": "",
    }
    (tmp_path / "a.json").write_text(malformed_json[damage])
    with session_settings(spark, _partition_size_conf(400)), pytest.raises(
        Exception, match="MALFORMED_RECORD"
    ):
        exports.read_json_arrays(spark, str(tmp_path), "id long").collect()
