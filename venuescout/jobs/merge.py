"""Merge update feeds into warehouse tables.

The latest record per key is chosen by event time, which is stored with the record. Merges are therefore
idempotent and independent of arrival order, redelivery and batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from venuescout import catalog
from venuescout.jobs.quarantine import quarantine_table_name
from venuescout.operators.skew import semi_join
from venuescout.operators.tables import latest
from venuescout.plans import licenses, loads, places
from venuescout.scratch import materialize
from venuescout.sources import osm
from venuescout.sources.layouts import LICENSE_UPDATES
from venuescout.sources.warehouse import Warehouse

LICENSE_KEY = ("license_number",)
LICENSE_ORDER = ("exported_at", "update_id")
SIGHTING_ORDER = ("fetched_at", "response_id", "element_index")

# The table version that a row was merged into. Not set for rows loaded from a snapshot.
MERGED_AFTER_COLUMN = "merged_after_version"

STATUS_EXPORTS = "license_status_exports"
STATUS_HISTORY = "license_status_history"


def _has_merge_columns(
    warehouse: Warehouse, table: str, order_by: Sequence[str]
) -> bool:
    """Return whether the table has the `order_by` columns, which are added by the first merge."""
    return warehouse.has(table) and set(order_by) <= set(warehouse.read(table).columns)


def get_newer_updates(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest update per key, unless the table already has that update or a newer one."""
    latest_df = latest(updates, keys, order_by)
    if _has_merge_columns(warehouse, table, order_by):
        merged_df = warehouse.read(table).where(col(order_by[0]).isNotNull())
        applied_df = semi_join(merged_df, updates, keys).select(
            *keys, struct(*order_by).alias("applied")
        )
        is_newer = col("applied").isNull() | (struct(*order_by) > col("applied"))
        latest_df = latest_df.join(applied_df, list(keys), "left").where(is_newer)
    return materialize(latest_df.select(*updates.columns))


def _upsert_latest(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> None:
    newer_df = get_newer_updates(warehouse, table, updates, keys, order_by)
    if not (_has_merge_columns(warehouse, table, order_by) and newer_df.isEmpty()):
        version = warehouse.version(table)
        warehouse.upsert(
            table,
            newer_df.withColumn(
                MERGED_AFTER_COLUMN, lit(version.number if version else 0)
            ),
            keys,
        )


def load_valid_license_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Quarantine updates with a missing license number or invalid coordinate, and return the valid ones."""
    validated_df = materialize(
        loads.check(updates, LICENSE_UPDATES, [*LICENSE_ORDER, "received_at"])
    )
    rejected_df = loads.rejected(validated_df, ["update_id"]).distinct()
    warehouse.upsert(
        quarantine_table_name(LICENSE_UPDATES.source), rejected_df, ["update_id"]
    )
    return loads.accepted(validated_df).drop("received_at")


def load_valid_elements(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Quarantine failed or malformed OSM responses, and return the elements of the valid ones."""
    validated_df = materialize(osm.validate_responses(responses))
    warehouse.upsert(
        quarantine_table_name(osm.RESPONSES_SOURCE),
        osm.get_failed_responses(validated_df),
        ["response_id"],
    )
    return osm.extract_response_elements(validated_df)


def load_valid_sightings(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Flatten valid responses into place records, keeping elements that have an ID and a location."""
    elements = load_valid_elements(warehouse, responses).where(col("id").isNotNull())
    return places.flatten_elements(elements, SIGHTING_ORDER)


def merge_licenses(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert the latest export of each license and return the valid updates."""
    valid_updates = load_valid_license_updates(warehouse, updates)
    _upsert_latest(
        warehouse, catalog.LICENSES, valid_updates, LICENSE_KEY, LICENSE_ORDER
    )
    return valid_updates


def merge_places(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert the latest sighting of each place and return the valid sightings."""
    sightings = load_valid_sightings(warehouse, responses)
    _upsert_latest(
        warehouse, catalog.PLACES, sightings, places.PLACE_KEY, SIGHTING_ORDER
    )
    return sightings


def merge_status_history(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge exports into the license status history.

    Every export is retained because a late-arriving one may split a period. Periods are recomputed only
    for the licenses in the batch.
    """
    exports = load_valid_license_updates(warehouse, updates).select(
        *LICENSE_KEY, *LICENSE_ORDER, "license_status"
    )
    _upsert_latest(
        warehouse, STATUS_EXPORTS, exports, [*LICENSE_KEY, "exported_at"], ["update_id"]
    )
    affected_exports = semi_join(warehouse.read(STATUS_EXPORTS), exports, LICENSE_KEY)
    warehouse.upsert(
        STATUS_HISTORY, licenses.status_periods(affected_exports), LICENSE_KEY
    )
