"""End-to-end CLI tests that start from raw input files."""

from __future__ import annotations

import json
import shlex

import pyarrow.parquet as pq
import pytest

from tests import town
from tests.support import read_json_lines, session_settings, write_parquet
from venuescout.cli import main
from venuescout.queries.tables import BOUNDARY_SETTING, WAREHOUSE_SETTING
from venuescout.sources.inputs import DEFAULT_BOUNDARY
from venuescout.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, tmp_path):
    path_args = [
        "--input",
        town.write_files(tmp_path / "inputs"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    with session_settings(
        spark, {WAREHOUSE_SETTING: "", BOUNDARY_SETTING: DEFAULT_BOUNDARY}
    ):
        yield lambda command: main(
            [
                *shlex.split(command),
                *(path_args[2:] if command.startswith("export") else path_args),
            ]
        )


def test_commands_run_end_to_end(spark, run, tmp_path):
    write_parquet(
        tmp_path / "feed" / "first.parquet", "osm_elements", town.TABLES["osm_elements"]
    )
    commands = [
        "refresh",
        f"export venues --single-file --output {tmp_path}/venues",
        f"export contacts --output {tmp_path}/contacts",
        f"update-venues --output {tmp_path}/changes",
        "merge status-history",
        f"stream matched_buildings --feed {tmp_path}/feed",
        f"query venue_travel_bands --output {tmp_path}/bands",
        f"train heights --model {tmp_path}/model",
        f"score heights --model {tmp_path}/model --output {tmp_path}/heights",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert (
        len(json.loads((tmp_path / "venues/derived-buildings.json").read_bytes())) == 5
    )
    contacts = "".join(file.read_text() for file in tmp_path.glob("contacts/*.csv"))
    assert "600,osm:node/6,tier_3_worth_exploring,Ink Pot" in contacts
    assert read_json_lines(tmp_path / "changes/1/removed") == [{"objectid": "6"}]
    assert (
        Warehouse(spark, str(tmp_path / "warehouse")).read("matched_buildings").count()
        == 3
    )
    bands = {
        row["objectid"]: row["minutes"]
        for row in pq.read_table(tmp_path / "bands").to_pylist()
    }
    assert bands == {"1": 90, "2": 90, "3": None, "5": 90, "7": 60}
    assert pq.read_table(tmp_path / "heights")[
        "filled_height"
    ].to_pylist() == pytest.approx([30.0] * 8)


def test_failed_job_returns_nonzero_exit_code(run):
    assert run("validate --strict") == 1
    assert run("rebuild derived_businesses --boundary absent.geojson") == 1
