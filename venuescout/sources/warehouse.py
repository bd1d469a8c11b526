"""Versioned Parquet tables under a single root folder, with atomic commits.

Each write goes to a new folder under ``<warehouse>/<table>/``. Once the write completes, a numbered manifest is
added under ``<table>/_versions/``, and the highest number is the current version. Nothing is overwritten or
deleted, so a failed job leaves the previous version intact and running queries can continue to read it.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from venuescout.operators.skew import skew_join
from venuescout.operators.tables import union_all
from venuescout.settings import BROADCAST_PATCH_BYTES
from venuescout.sources.files import Files, is_unique_name, unique_name

# Flags a delete marker (tombstone): a patch row that only deletes the existing rows for its key.
_IS_MARKER = "_is_marker"

# Patches are compacted into the preceding layer once they reach this fraction of its size. This keeps both the number
# of rewrites per row and the number of patches per table logarithmic.
_COMPACTION_RATIO = 1 / 8

# Updates look up a few buildings in tables that are not sorted by BIN. Bloom filters let the scan skip row groups with
# no matches, even when looking up a thousand BINs. Each filter is sized adaptively to its row group.
_BIN_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#bin": "true",
    "parquet.bloom.filter.fpp#bin": "0.00001",
    "parquet.bloom.filter.max.bytes": str(2 << 20),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#bin": "11",
}


@dataclass(frozen=True)
class TableManifest:
    """Manifest of one table version. Folders are relative to the warehouse root; `notes` is writer-defined metadata.

    `patches` lists the patch folders, oldest first. Each supersedes earlier rows that match on the `keys` columns,
    so small updates avoid rewriting a large table.
    """

    folder: str
    schema: Mapping[str, Any]
    notes: Mapping[str, Any] = field(default_factory=dict)
    patches: Sequence[str] = ()
    keys: Sequence[str] = ()
    number: int = 0


class Warehouse:
    """Versioned table storage under `root`, on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def version(self, table: str) -> TableManifest | None:
        """Return the manifest of the table's current version, or None if the table does not exist."""
        manifest_path = self.files.last_match(self.path(f"{table}/_versions/*.json"))
        if not manifest_path:
            return None
        fields = json.loads(self.files.read_text(manifest_path))
        # Legacy manifests have a single nullable `patch` field.
        if patch := fields.pop("patch", None):
            fields["patches"] = [patch]
        return TableManifest(**fields)

    def has(self, table: str) -> bool:
        return self.version(table) is not None

    def notes(self, table: str) -> Mapping[str, Any]:
        manifest = self.version(table)
        return manifest.notes if manifest else {}

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of the table's current version. Later writes do not affect the result."""
        manifest = self.version(table)
        if manifest is None:
            raise FileNotFoundError(f"{self.root} has no table {table}")
        if not manifest.patches:
            return self._scan(manifest.folder, StructType.fromJson(manifest.schema))
        return _drop_markers(
            self._overlaid(manifest, [manifest.folder, *manifest.patches])
        )

    def stage(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write `df` to a new data folder, invisible to readers until a manifest referencing it is committed."""
        folder = f"{table}/{unique_name()}"
        df.write.options(**_BIN_BLOOM_FILTER_OPTIONS).partitionBy(
            *partition_by
        ).parquet(self.path(folder))
        return folder

    def commit(self, table: str, manifest: TableManifest) -> None:
        """Commit `manifest` as the table's current version."""
        current = self.version(table)
        new_manifest = replace(manifest, number=current.number + 1 if current else 1)
        manifest_path = self.path(f"{table}/_versions/{new_manifest.number:010d}.json")
        self.files.create_text(manifest_path, json.dumps(asdict(new_manifest)))

    def replace(
        self,
        table: str,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table's contents with `df`."""
        self.commit(
            table,
            TableManifest(
                self.stage(table, df, partition_by), df.schema.jsonValue(), notes or {}
            ),
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        cleared: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert `df`, replacing all existing rows with the same non-null `keys` and creating the table if needed.

        Existing rows for the keys in `cleared` are deleted even if `df` has no replacements. `df` may add new
        columns, which are null for the retained rows. `notes` is merged over the existing notes.
        """
        current = self.version(table)
        if current is None:
            self.replace(table, df, notes)
            return
        if current.patches and list(current.keys) != list(keys):
            raise ValueError(
                f"{table} is updated by {', '.join(current.keys)}, not by {', '.join(keys)}"
            )
        patch = df.withColumn(_IS_MARKER, lit(False))
        if cleared is not None:
            delete_markers = cleared.select(
                *keys, lit(True).alias(_IS_MARKER)
            ).distinct()
            patch = patch.unionByName(delete_markers, allowMissingColumns=True)
        manifest = TableManifest(
            current.folder,
            df.schema.jsonValue(),
            {**current.notes, **(notes or {})},
            keys=keys,
        )
        layers = [current.folder, *current.patches, self.stage(table, patch)]
        sizes = [self._bytes(layer) for layer in layers]
        compaction_start = len(layers) - 1
        while (
            compaction_start
            and sum(sizes[compaction_start:])
            >= _COMPACTION_RATIO * sizes[compaction_start - 1]
        ):
            compaction_start -= 1
        if not compaction_start:
            self.replace(
                table, _drop_markers(self._overlaid(manifest, layers)), manifest.notes
            )
            return
        if len(layers[compaction_start:]) > 1:
            layers[compaction_start:] = [
                self.stage(table, self._overlaid(manifest, layers[compaction_start:]))
            ]
        self.commit(table, replace(manifest, patches=layers[1:]))

    def unused_folders(self) -> list[str]:
        """List data folders left by old versions and interrupted jobs. Safe to delete while no job is running."""
        tables = [
            entry.name
            for entry in self.files.list(self.root)
            if not entry.name.startswith("_")
        ]
        manifests = filter(None, map(self.version, tables))
        used = {
            tuple(path.split("/")[:2])
            for manifest in manifests
            for path in (manifest.folder, *manifest.patches)
        }
        return [
            entry.path
            for table in tables
            for entry in self.files.list(self.path(table))
            if is_unique_name(entry.name) and (table, entry.name) not in used
        ]

    def _bytes(self, folder: str) -> int:
        return self.files.totals(self.path(folder))[1]

    def _scan(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(folder))

    def _overlaid(self, manifest: TableManifest, folders: Sequence[str]) -> DataFrame:
        """Merge `folders`, keeping the rows and delete markers from the latest folder that contains each key."""
        schema = StructType.fromJson(manifest.schema).add(_IS_MARKER, "boolean")
        keys = list(manifest.keys)
        layers = [self._scan(folder, schema) for folder in folders]
        for i, df in enumerate(layers[:-1]):
            newer_keys = union_all(layer.select(*keys) for layer in layers[i + 1 :])
            if sum(map(self._bytes, folders[i + 1 :])) <= BROADCAST_PATCH_BYTES.get(
                self.spark
            ):
                layers[i] = df.join(broadcast(newer_keys), keys, "left_anti")
            else:
                layers[i] = skew_join(df, newer_keys, keys, "left_anti")
        return union_all(reversed(layers))


def _drop_markers(df: DataFrame) -> DataFrame:
    return df.where(~col(_IS_MARKER).eqNullSafe(True)).drop(_IS_MARKER)
