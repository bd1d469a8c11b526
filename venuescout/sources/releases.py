"""Crash-safe export replacement: an interruption at any point leaves a complete export.

Drafts, replaced exports and release manifests are stored in the sibling folder ``_<name>_history`` and are never
deleted. Each export supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from venuescout.sources.files import FileEntry, Files, unique_name


def _history(fs: Files, folder: str) -> str:
    parent, _, name = fs.qualified(folder).rpartition("/")
    return f"{parent}/_{name}_history"


def _find_pending_release(fs: Files, folder: str) -> tuple[str, set[str]] | None:
    """Return the latest committed release and its file names, or None if no files remain in its draft folder."""
    manifest = fs.last_match(f"{_history(fs, folder)}/*.json")
    release = manifest and manifest.removesuffix(".json")
    return (
        (release, set(json.loads(fs.read_text(manifest))))
        if manifest and fs.list(f"{release}-draft")
        else None
    )


def finalize_release(spark: SparkSession, folder: str) -> None:
    """Move the latest committed release into `folder` if it is still pending. Safe to retry after any interruption."""
    fs = Files(spark)
    if not (pending := _find_pending_release(fs, folder)):
        return
    release, file_names = pending
    if any(entry.name in file_names for entry in fs.list(folder)):
        # Resume a partial move: object stores rename folders file by file rather than atomically.
        for entry in fs.list(f"{release}-draft"):
            if not fs.exists(f"{folder}/{entry.name}"):
                fs.rename(entry.path, f"{folder}/{entry.name}")
        return
    backup_folder = f"{release}-replaced-{unique_name()}"
    if fs.exists(folder):
        fs.rename(folder, backup_folder)
    try:
        fs.rename(f"{release}-draft", folder)
    finally:
        if not fs.exists(folder) and fs.exists(backup_folder):
            fs.rename(backup_folder, folder)


@contextmanager
def replacing_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a draft folder for an export, then replace `folder` with it once the write succeeds.

    The release is committed by writing a small manifest of its part files. `list_released_files` returns the previous
    export before the commit and the new one after it, even if the move is interrupted. Raises FileExistsError if
    `folder` contains anything other than export files.
    """
    fs = Files(spark)
    for entry in fs.list(folder):
        if not entry.name.startswith(("part-", "_SUCCESS")) or entry.name.endswith(
            ".parquet"
        ):
            raise FileExistsError(
                f"{folder} is not an export folder: it holds {entry.name}"
            )
    release = f"{_history(fs, folder)}/{unique_name()}"
    yield f"{release}-draft"
    fs.create_text(
        f"{release}.json",
        json.dumps([file.name for file in fs.data_files(f"{release}-draft")]),
    )
    finalize_release(spark, folder)


def list_released_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the files in an export's latest committed release. For other paths, list the data files recursively."""
    fs = Files(spark)
    if not (pending := _find_pending_release(fs, path)):
        return list(fs.data_files(path))
    release, file_names = pending
    files_by_name = {
        file.name: file
        for folder in (f"{release}-draft", path)
        for file in fs.data_files(folder)
    }
    if missing := file_names - files_by_name.keys():
        raise FileNotFoundError(f"{path} lacks {', '.join(sorted(missing))}")
    return [files_by_name[name] for name in sorted(file_names)]


@contextmanager
def replacing_file(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a hidden draft path in `folder`, then atomically rename the written file to `name`.

    Readers always see a complete file, either the old or the new one. The folder is created if needed, and its other
    files are not modified. The old file is backed up to the history folder.
    """
    fs, path = Files(spark), f"{folder}/{name}"
    with fs.temporary_folder(folder, prefix=".draft") as draft_folder:
        yield f"{draft_folder}/{name}"
        if fs.exists(path):
            fs.copy(path, f"{_history(fs, folder)}/{unique_name()}-replaced/{name}")
        fs.rename_over(f"{draft_folder}/{name}", path)
