"""Quarantine rows that fail validation, preserving the full record and the rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from venuescout.operators.tables import union_all
from venuescout.plans import loads
from venuescout.sources.inputs import Inputs
from venuescout.sources.layouts import LAYOUTS
from venuescout.sources.warehouse import TableManifest, Warehouse

SOURCE_QUARANTINE = "source_quarantine"


class InvalidValuesError(ValueError):
    """Raised when a job in strict mode encounters rows with invalid values."""


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for a table or feed."""
    return f"{table}_quarantine"


def _require_empty(warehouse: Warehouse, quarantine_table: str) -> None:
    if rejected_count := warehouse.read(quarantine_table).count():
        raise InvalidValuesError(
            f"{rejected_count} rows have bad values; see the table {quarantine_table}"
        )


def write_with_quarantine(
    warehouse: Warehouse,
    table: str,
    validated_df: DataFrame,
    metadata: Mapping[str, object],
    strict: bool,
) -> None:
    """Overwrite a table and its quarantine table in a single pass over the source.

    In strict mode, any rejected row raises an error after the quarantine table is committed, leaving the
    target table unchanged.
    """
    staging_dir = warehouse.stage(table, validated_df, [loads.IS_REJECTED])
    accepted_dir, rejected_dir = (
        f"{staging_dir}/{loads.IS_REJECTED}={flag}" for flag in ("false", "true")
    )
    for partition_dir in (accepted_dir, rejected_dir):
        warehouse.files.make_folder(warehouse.path(partition_dir))
    warehouse.commit(
        quarantine_table_name(table),
        TableManifest(rejected_dir, loads.rejected(validated_df).schema.jsonValue()),
    )
    if strict:
        _require_empty(warehouse, quarantine_table_name(table))
    warehouse.commit(
        table,
        TableManifest(
            accepted_dir, loads.accepted(validated_df).schema.jsonValue(), metadata
        ),
    )


def read_with_quarantine(warehouse: Warehouse, table: str) -> DataFrame:
    """Union a table with its quarantine table, restoring the rejection flag used by `write_with_quarantine`."""
    accepted_df = warehouse.read(table).withColumn(loads.IS_REJECTED, lit(False))
    rejected_df = warehouse.read(quarantine_table_name(table)).withColumn(
        loads.IS_REJECTED, lit(True)
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def validate(inputs: Inputs, warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Validate the snapshots without loading them, quarantine rejected rows and return their invalid values."""
    typed_layouts = [layout for layout in LAYOUTS if layout.kinds]
    for layout in typed_layouts:
        inputs.verify(layout.source)
    validated_dfs = (
        loads.check(inputs.read(layout.source), layout) for layout in typed_layouts
    )
    warehouse.replace(SOURCE_QUARANTINE, union_all(map(loads.rejected, validated_dfs)))
    if strict:
        _require_empty(warehouse, SOURCE_QUARANTINE)
    return loads.explode_bad_values(warehouse.read(SOURCE_QUARANTINE))
