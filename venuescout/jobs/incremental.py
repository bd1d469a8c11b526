"""Incrementally apply license and map updates to the stored venues and publish only the changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from venuescout import catalog
from venuescout.jobs import indexes, merge, publish
from venuescout.operators.skew import semi_join, anti_join
from venuescout.plans import buildings, businesses, venues
from venuescout.scratch import materialize, materialize_all
from venuescout.session import run_concurrently
from venuescout.sources import exports
from venuescout.sources.warehouse import Warehouse

_RECORD_KEY = ("source", "source_id")
_UPDATED_REGISTRIES = (catalog.LICENSES, catalog.PLACES)
_CARRIED = "carried"
_MAX_PUSHDOWN_BINS = 1_000


def apply_updates(
    warehouse: Warehouse,
    boundary: DataFrame,
    license_updates: DataFrame,
    responses: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Merge both feeds, rebuild the affected buildings, and return the document diff from `venues.changes`.

    The venues table must already exist. Added and updated documents are written to
    ``<output_dir>/<n>/documents`` and removed IDs to ``<output_dir>/<n>/removed``, where n is the version of the
    venues table before the update. Nothing is written there if no document changes.

    The candidates table is updated last and stores the processed versions of both registries as watermarks. Only
    records merged since then are processed, whether merged by this run, separately, or by an interrupted run. Only
    their points are joined to the footprints, using the stored index cells that contain them.
    """
    run_concurrently(
        warehouse.spark,
        partial(merge.merge_licenses, warehouse, license_updates),
        partial(merge.merge_places, warehouse, responses),
    )
    pending = pending_businesses(warehouse)
    stored_candidates = warehouse.read(catalog.CANDIDATES)
    pending_keys, candidates = materialize_all(
        pending.select(*_RECORD_KEY), businesses.candidates(pending, boundary)
    )
    changed = materialize(
        _symmetric_difference(
            semi_join(stored_candidates, pending_keys, _RECORD_KEY), candidates
        )
    )
    upserts = materialize(semi_join(candidates, changed, _RECORD_KEY))

    cells = indexes.get_or_build(warehouse, catalog.FOOTPRINT_CELLS)
    cells = cells.around(buildings.select_points(changed.unionByName(upserts)))
    bins, new_tenancies = materialize_all(
        buildings.occupied_bins(cells, changed), venues.find_tenancies(cells, upserts)
    )
    unchanged_tenancies = anti_join(
        indexes.get_or_build(warehouse, catalog.TENANCIES), changed, _RECORD_KEY
    )
    venue_changes = _rebuild_bins(
        warehouse, bins, unchanged_tenancies.unionByName(new_tenancies), output_dir
    )

    watermarks = {
        _CARRIED: {
            table: warehouse.version(table).number for table in _UPDATED_REGISTRIES
        }
    }
    _replace_records(warehouse, catalog.CANDIDATES, upserts, changed, watermarks)
    tenancy_metadata = indexes.current_metadata(warehouse, catalog.TENANCIES)
    _replace_records(
        warehouse, catalog.TENANCIES, new_tenancies, changed, tenancy_metadata
    )
    return venue_changes


def _replace_records(
    warehouse: Warehouse,
    table: str,
    upserts: DataFrame,
    changed_keys: DataFrame,
    metadata: Mapping[str, object],
) -> None:
    """Replace rows matching `changed_keys` with `upserts`. With no keys, commit only if the metadata changed."""
    version = warehouse.version(table)
    if not changed_keys.isEmpty():
        warehouse.upsert(table, upserts, _RECORD_KEY, changed_keys, metadata)
    elif {**version.notes, **metadata} != version.notes:
        warehouse.commit(table, replace(version, notes={**version.notes, **metadata}))


def pending_businesses(warehouse: Warehouse) -> DataFrame:
    """Return the licenses and places merged since the candidates table was last built or updated."""
    metadata = warehouse.notes(catalog.CANDIDATES)
    watermarks = metadata.get(_CARRIED) or metadata["built_from"]
    licenses, places = (
        warehouse.read(table).where(col(merge.MERGED_AFTER_COLUMN) >= watermarks[table])
        for table in _UPDATED_REGISTRIES
    )
    return businesses.conform_licenses(licenses).unionByName(
        businesses.conform_places(places)
    )


def _symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames."""
    signed = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    return (
        signed.groupBy(*before.columns)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
        .drop("sign")
    )


def _make_bin_filter(bins: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for the given BINs. Small sets use predicate pushdown so the scan can skip row groups."""
    bin_values = [row.bin for row in bins.limit(_MAX_PUSHDOWN_BINS + 1).collect()]
    if len(bin_values) > _MAX_PUSHDOWN_BINS:
        return lambda df: semi_join(df, bins, ["bin"])
    return lambda df: df.where(col("bin").isin(bin_values))


def _rebuild_bins(
    warehouse: Warehouse, bins: DataFrame, tenancies: DataFrame, output_dir: str
) -> DataFrame:
    """Rebuild the buildings and venues for the given BINs. Changes are published before they are upserted."""
    tables = map(
        warehouse.read,
        (catalog.FOOTPRINTS, catalog.LANDMARKS, catalog.CERTIFIED, catalog.VENUES),
    )
    footprints, landmarks, certified, old_venues, tenancies = map(
        _make_bin_filter(bins), (*tables, tenancies)
    )
    rebuilt = materialize(
        venues.build_occupied_buildings(
            *materialize_all(footprints, tenancies), landmarks, certified
        )
    )
    new_venues = venues.documents(rebuilt)
    changes = materialize(venues.changes(old_venues, new_venues))
    if not changes.isEmpty():
        _publish_changes(
            changes, f"{output_dir}/{warehouse.version(catalog.VENUES).number}"
        )
        occupied_buildings = rebuilt.select(*warehouse.read(catalog.BUILDINGS).columns)
        warehouse.upsert(catalog.BUILDINGS, occupied_buildings, ["bin"], cleared=bins)
        warehouse.upsert(catalog.VENUES, new_venues, ["bin"], cleared=bins)
    return changes


def _publish_changes(changes: DataFrame, output_dir: str) -> None:
    is_removed = col("new").isNull()
    documents = publish.to_published_schema(
        changes.where(~is_removed).select("objectid", "new.*")
    )
    exports.write_json_lines(documents, f"{output_dir}/documents")
    exports.write_json_lines(
        changes.where(is_removed).select("objectid"), f"{output_dir}/removed"
    )
