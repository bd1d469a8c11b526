"""Test that a release interrupted at any step leaves a complete export. All crashes are simulated."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests import town
from tests.support import SqlReferenceResults, assert_same_rows
from venuescout.jobs import publish
from venuescout.queries import venues as venue_queries
from venuescout.queries.tables import Tables
from venuescout.sources import exports, releases
from venuescout.sources.files import Files

OLD = ["old 0", "old 1"]
NEW = ["new 0", "new 1", "new 2"]


class SimulatedCrash(BaseException):
    """Simulated process termination, after which no further operation takes effect."""


def _to_local_path(path: str) -> Path:
    return Path(urlparse(path).path)


@contextmanager
def _simulate_crash_at(
    step: int, simulate_object_store: bool = False
) -> Iterator[list[int]]:
    """Crash after `step` file operations. In object store mode, a directory rename is a per-file copy, then delete."""
    step_counter = count()
    failed_steps = []
    original_rename = Files.rename

    def maybe_crash() -> None:
        if (current_step := next(step_counter)) >= step:
            failed_steps.append(current_step)
            raise SimulatedCrash

    def mock_rename(files: Files, path: str, new_path: str) -> None:
        maybe_crash()
        if not (simulate_object_store and _to_local_path(path).is_dir()):
            return original_rename(files, path, new_path)
        _to_local_path(new_path).mkdir()
        for file in sorted(_to_local_path(path).iterdir()):
            maybe_crash()
            (_to_local_path(new_path) / file.name).write_bytes(file.read_bytes())
        for file in sorted(_to_local_path(path).iterdir()):
            maybe_crash()
            file.unlink()
        _to_local_path(path).rmdir()

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(Files, "rename", mock_rename)
        for name in ("copy", "rename_over"):
            patch.setattr(
                Files,
                name,
                lambda *args, original=getattr(Files, name): maybe_crash()
                or original(*args),
            )
        yield failed_steps


def _write_release(spark, folder: Path, contents: list[str]) -> None:
    with releases.replacing_folder(spark, str(folder)) as staging_dir:
        _to_local_path(staging_dir).mkdir(parents=True)
        for text in contents:
            (_to_local_path(staging_dir) / f"part-{text}").write_text(text)


def _read_released_files(spark, folder: Path) -> list[str]:
    return sorted(
        _to_local_path(file.path).read_text()
        for file in releases.list_released_files(spark, str(folder))
    )


def _read_part_files(folder: Path) -> list[str]:
    return sorted(file.read_text() for file in folder.glob("part-*"))


@pytest.mark.parametrize("like_an_object_store", [False, True])
def test_folder_release_is_complete_after_crash_at_any_step(
    spark, tmp_path, like_an_object_store
):
    for step in count():
        recovered_dir = tmp_path / f"recovered{step}"
        replaced_dir = tmp_path / f"replaced{step}"
        for folder in (recovered_dir, replaced_dir):
            _write_release(spark, folder, OLD)
            with _simulate_crash_at(step, like_an_object_store) as failed_steps:
                _write_release(spark, folder, NEW)
        assert _read_released_files(spark, recovered_dir) == (NEW if step else OLD)
        releases.finalize_release(spark, str(recovered_dir))
        assert (
            _read_part_files(recovered_dir)
            == _read_released_files(spark, recovered_dir)
            == (NEW if step else OLD)
        )
        _write_release(spark, replaced_dir, ["next"])
        assert (
            _read_part_files(replaced_dir)
            == _read_released_files(spark, replaced_dir)
            == ["next"]
        )
        if not failed_steps:
            break
    assert step >= 3


def test_folder_release_rolls_back_when_staging_rename_fails(
    spark, tmp_path, monkeypatch
):
    def fail_staging_rename(
        files: Files, path: str, new_path: str, original_rename=Files.rename
    ) -> None:
        if path.endswith("-draft"):
            raise PermissionError(path)
        original_rename(files, path, new_path)

    _write_release(spark, tmp_path / "export", OLD)
    monkeypatch.setattr(Files, "rename", fail_staging_rename)
    with pytest.raises(PermissionError):
        _write_release(spark, tmp_path / "export", NEW)
    assert _read_part_files(tmp_path / "export") == OLD


def test_json_array_export_is_complete_after_crash_at_any_step(spark, tmp_path):
    for step in range(6):
        with _simulate_crash_at(step if step else 99) as failed_steps:
            exports.write_json_arrays(
                spark.range(4 + step, numPartitions=2), str(tmp_path / "export")
            )
        is_committed = not failed_steps or step > 2
        assert (
            exports.read_json_arrays(spark, str(tmp_path / "export"), "id long").count()
            == 4 + step * is_committed
        )
    assert not failed_steps and {
        file.suffix for file in tmp_path.glob("export/part-*")
    } == {".json"}


def test_site_file_release_is_atomic_and_preserves_sibling_files(
    spark, tmp_path, monkeypatch
):
    warehouse = Tables(spark, town.write_tables(tmp_path / "inputs")).new_warehouse(
        *publish.VENUE_TABLES
    )
    site_dir = tmp_path / "www" / "data"
    site_dir.mkdir(parents=True)
    for name, text in {publish.SITE_FILE: "[]", "index.html": "Welcome"}.items():
        (site_dir / name).write_text(text)
    for step in count():
        with _simulate_crash_at(step) as failed_steps:
            counts = publish.release_site(warehouse, str(site_dir))
        assert len(json.loads((site_dir / publish.SITE_FILE).read_bytes())) == (
            0 if failed_steps else 5
        )
        if not failed_steps:
            break
    assert step >= 3
    assert counts == {
        "num_venues": 5,
        "num_with_businesses": 5,
        "num_landmarks": 4,
        "num_listed_businesses": 21,
    }
    assert sorted(file.name for file in site_dir.iterdir()) == [
        publish.SITE_FILE,
        "index.html",
    ]
    assert (site_dir / "index.html").read_text() == "Welcome"
    assert {
        file.read_text()
        for file in tmp_path.glob(f"www/_data_history/*/{publish.SITE_FILE}")
    } == {"[]"}

    published = (site_dir / publish.SITE_FILE).read_bytes()
    original_write = exports.write_json_file
    assert town.SPECIAL_CHARS_TEXT.strip() in {
        document["name"] for document in json.loads(published) if len(document) == 28
    }
    monkeypatch.setattr(
        exports, "write_json_file", lambda df, path: original_write(df.limit(1), path)
    )
    with pytest.raises(publish.ReconciliationError):
        publish.release_site(warehouse, str(site_dir))
    assert (site_dir / publish.SITE_FILE).read_bytes() == published


def test_file_replacement_works_on_non_local_file_system(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.sites.link./www", tmp_path.as_uri()
    )
    for text in ("[1]", "[2]"):
        with releases.replacing_file(
            spark, "viewfs://sites/www/new/data", "venues.json"
        ) as staging_path:
            Files(spark).create_text(staging_path, text)
        assert [file.read_text() for file in tmp_path.glob("new/data/[!.]*")] == [text]


def test_interrupted_release_keeps_previous_version_and_restart_replaces_it(
    spark, sample
):
    previous = SqlReferenceResults(Path(sample.folder))
    previous.database.execute(f"""
        CREATE OR REPLACE VIEW boundary_files AS SELECT '90_minute.geojson' AS file_name, body
        FROM '{sample.folder}/boundary_files.parquet' WHERE file_name = '60_minute.geojson'
    """)
    result_df = venue_queries.publish_site_file(spark, sample.folder)
    stages = {"first": previous, "stopped": previous, "restarted": sample}
    expected = {
        stage: reference.rows("export_venues", *result_df.columns[1:-1])
        for stage, reference in stages.items()
    }
    assert 0 < len(expected["first"]) < len(expected["restarted"])
    assert_same_rows(
        result_df,
        [(stage, *row, row[-1]) for stage, rows in expected.items() for row in rows],
        1e-11,
    )
