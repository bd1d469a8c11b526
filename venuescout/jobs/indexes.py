"""Persisted indexes: footprints split into grid cells, and the candidates contained in each footprint.

Indexes never affect results. Each records the versions of its input tables and is used only while those versions
are current, so a job that fails between writing a table and its index cannot cause stale reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from venuescout import catalog
from venuescout.operators.grid_join import TILE, CellIndex, CellTableStats
from venuescout.sources.warehouse import TableManifest, Warehouse

Index = CellIndex | DataFrame

_SURVEY = "survey"


def current_metadata(warehouse: Warehouse, name: str) -> dict[str, object]:
    """Return the metadata for an index built from the current versions of its input tables."""
    versions = {
        table: warehouse.version(table) for table in catalog.TABLES[name].inputs
    }
    return {
        "built_from": {
            table: version and version.number for table, version in versions.items()
        }
    }


def store(
    warehouse: Warehouse, name: str, df: DataFrame, metadata: Mapping[str, object]
) -> None:
    """Overwrite an index. The cell index is partitioned by tile, with its statistics saved in the manifest."""
    if name != catalog.FOOTPRINT_CELLS:
        warehouse.replace(name, df, metadata)
        return
    folder = warehouse.stage(name, df, [TILE])
    stats = CellTableStats.of(
        warehouse.spark.read.schema(df.schema).parquet(warehouse.path(folder))
    )
    warehouse.commit(
        name, TableManifest(folder, df.schema.jsonValue(), {**metadata, _SURVEY: stats})
    )


def open_current(warehouse: Warehouse, names: Iterable[str]) -> dict[str, Index]:
    """Open the requested indexes that exist and are up to date, without triggering a Spark job."""
    current_indexes = {}
    for name in names:
        metadata = warehouse.notes(name)
        if (
            metadata.get("built_from")
            == current_metadata(warehouse, name)["built_from"]
        ):
            df = warehouse.read(name)
            current_indexes[name] = (
                CellIndex(df, CellTableStats(*metadata[_SURVEY]))
                if _SURVEY in metadata
                else df
            )
    return current_indexes


def get_or_build(warehouse: Warehouse, name: str) -> Index:
    """Return an index, building it first if it is missing or stale."""
    if current_indexes := open_current(warehouse, [name]):
        return current_indexes[name]
    table = catalog.TABLES[name]
    metadata = current_metadata(warehouse, name)
    required_indexes = {
        index_name: get_or_build(warehouse, index_name) for index_name in table.indexes
    }
    store(
        warehouse,
        name,
        table.build(*map(warehouse.read, table.inputs), **required_indexes),
        metadata,
    )
    return open_current(warehouse, [name])[name]
