"""Locate and read raw inputs from a folder of source files or equivalent Parquet tables."""

from __future__ import annotations

import hashlib
import logging
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuescout.sources import csv_files, geojson, osm
from venuescout.sources.files import FileEntry, Files
from venuescout.sources.layouts import LAYOUTS, LICENSE_UPDATES, LICENSES

logger = logging.getLogger(__name__)

MAP_EXTRACT = "osm_elements"
BOUNDARY = "boundary"
ALL_BOUNDARIES = "boundary_files"
DEFAULT_BOUNDARY = "90_minute.geojson"

# File name patterns for snapshots downloaded from the open data portals. Most names have a date suffix.
DOWNLOAD_PATTERNS = {
    "raw_footprints": "BUILDING_*",
    "raw_landmarks": "Individual_Landmark_and_Historic_District_Building_Database*",
    "raw_sbs": "SBS_Certified_Business_List*",
    "raw_licenses": "Issued_Licenses*",
    "raw_food_stores": "Retail_Food_Stores*",
    "raw_corporations": "Active_Corporations*",
}

# File extensions for the two input formats and for the compression codecs that Spark supports.
_CSV_ENDINGS = "csv"
_JSON_ENDINGS = "json|jsonl|ndjson"
_CODEC_EXTENSIONS = "gz|bz2|deflate|lz4|snappy|zst"

_MIN_BYTES_PER_TASK = 1 << 19

_HEADERS = {layout.source: layout.headers for layout in LAYOUTS}
_SNAPSHOT_SCHEMAS = {
    source: ", ".join(f"{name} string" for name in names)
    for source, names in _HEADERS.items()
}

SCHEMAS = {
    **_SNAPSHOT_SCHEMAS,
    MAP_EXTRACT: osm.ELEMENT_SCHEMA,
    osm.RESPONSES_SOURCE: osm.RESPONSE_SCHEMA,
    LICENSE_UPDATES.source: (
        f"update_id bigint, exported_at timestamp, received_at timestamp, {_SNAPSHOT_SCHEMAS[LICENSES.source]}"
    ),
    **dict.fromkeys((BOUNDARY, ALL_BOUNDARIES), "file_name string, body string"),
}


@dataclass(frozen=True)
class Inputs(ABC):
    """Base reader for the raw inputs in a folder. `boundary` names the GeoJSON file that defines the search area."""

    spark: SparkSession
    folder: str
    boundary: str = DEFAULT_BOUNDARY

    @abstractmethod
    def read(self, source: str) -> DataFrame:
        """Read a snapshot as string columns, the map extract as elements, or boundaries as `file_name` and `body`."""

    @abstractmethod
    def files(self, source: str) -> list[FileEntry]:
        """List the input files for a source."""

    @abstractmethod
    def verify(self, source: str) -> None:
        """Raise an error if the source is missing a column that `read` would fill with nulls."""

    def fingerprint(self, source: str) -> str:
        """Return a hash that changes when any of the source's files is added, removed or rewritten."""
        state = (self.files(source), self.boundary if source == BOUNDARY else None)
        return hashlib.sha256(repr(state).encode()).hexdigest()


def _select_source_files(
    source: str, entries: list[FileEntry], fs: Files
) -> list[FileEntry]:
    extension = rf"(?i:\.(?:{_CSV_ENDINGS if source in _SNAPSHOT_SCHEMAS else _JSON_ENDINGS})(?:\.(?:{_CODEC_EXTENSIONS}))?)"
    stems = {
        entry: match[1]
        for entry in entries
        if (
            match := re.fullmatch(
                rf"([^.]+)(?:\.\d+)?{extension}{'?' * entry.is_folder}", entry.name
            )
        )
    }
    downloads = [
        stem
        for stem in stems.values()
        if fnmatchcase(stem, DOWNLOAD_PATTERNS.get(source, source))
    ]
    selected_stem = source if source in stems.values() else max(downloads, default=None)
    candidates = [
        file
        for entry, stem in stems.items()
        if stem == selected_stem
        for file in fs.data_files(entry.path)
    ]
    selected_files = [
        file for file in candidates if re.fullmatch(rf"[^.~]+|.+{extension}", file.name)
    ]
    unmatched = [
        entry
        for entry in entries
        if entry.name.startswith(f"{selected_stem}.") and entry not in stems
    ]
    if skipped := [*unmatched, *sorted(set(candidates) - set(selected_files))]:
        logger.warning(
            "%d files are not read as %s, such as %s",
            len(skipped),
            source,
            skipped[0].path,
        )
    return selected_files


@dataclass(frozen=True)
class RawFileInputs(Inputs):
    """Reader for CSV snapshots, JSON map responses and GeoJSON boundaries.

    A source consists of all files named ``<source>[.<number>].<format>[.<compression>]``, plus any files with a
    matching extension or no extension in a folder named that way (`osm_elements/`). If none exist, it falls back to
    all numbered parts of the latest download (the last in name order). Backups, checksums and similar files are
    ignored. The two update feeds use the JSON Lines format.
    """

    def files(self, source: str) -> list[FileEntry]:
        fs = Files(self.spark)
        entries = fs.list(self.folder)
        if source == BOUNDARY:
            source_files = [entry for entry in entries if entry.name == self.boundary]
        elif source == ALL_BOUNDARIES:
            source_files = [
                entry for entry in entries if entry.name.endswith(".geojson")
            ]
        else:
            source_files = _select_source_files(source, entries, fs)
        if not source_files:
            raise FileNotFoundError(
                f"{self.folder} has no {self.boundary if source == BOUNDARY else source}"
            )
        return source_files

    def read(self, source: str) -> DataFrame:
        files = self.files(source)
        paths = [file.path for file in files]
        if source in (BOUNDARY, ALL_BOUNDARIES):
            return geojson.read_documents(self.spark, paths)
        if source == MAP_EXTRACT:
            return osm.read_extract(self.spark, files)
        if source in _HEADERS:
            return csv_files.read_csv(self.spark, files, _HEADERS[source])
        return self.spark.read.json(paths, SCHEMAS[source], mode="FAILFAST")

    def verify(self, source: str) -> None:
        """No-op: every file's header is already validated when a CSV snapshot is read."""


@dataclass(frozen=True)
class ParquetInputs(Inputs):
    """Reader for one `<source>.parquet` table per source. All boundary files are stored in `boundary_files`."""

    def path(self, source: str) -> str:
        return (
            f"{self.folder}/{ALL_BOUNDARIES if source == BOUNDARY else source}.parquet"
        )

    def files(self, source: str) -> list[FileEntry]:
        return list(Files(self.spark).data_files(self.path(source)))

    def verify(self, source: str) -> None:
        if source in _HEADERS:
            df = self.spark.read.parquet(self.path(source))
            csv_files.require_columns(self.path(source), df.columns, _HEADERS[source])

    def read(self, source: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[source]).parquet(self.path(source))
        return (
            df.where(col("file_name") == self.boundary)
            if source == BOUNDARY
            else self._spread(df, source)
        )

    def _spread(self, df: DataFrame, source: str) -> DataFrame:
        """Repartition a table if it has so few row groups that decoding it would leave most cores idle."""
        fs = Files(self.spark)
        file_count, total_bytes = fs.totals(self.path(source))
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            total_bytes // _MIN_BYTES_PER_TASK,
        )
        if (
            2 * file_count < num_tasks
            and 2 * sum(fs.row_groups(file.path) for file in self.files(source))
            < num_tasks
        ):
            return df.repartition(num_tasks, "_metadata.row_index")
        return df


def open_inputs(
    spark: SparkSession, folder: str, boundary: str = DEFAULT_BOUNDARY
) -> Inputs:
    """Return `ParquetInputs` if the folder contains any Parquet tables, otherwise `RawFileInputs`."""
    has_parquet = Files(spark).last_match(f"{folder}/*.parquet") is not None
    return (ParquetInputs if has_parquet else RawFileInputs)(spark, folder, boundary)
