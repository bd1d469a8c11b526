"""Queries that apply the update feeds in batch or streaming mode and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuescout import catalog
from venuescout.jobs import merge
from venuescout.queries.tables import Tables
from venuescout.sources import osm
from venuescout.sources.inputs import MAP_EXTRACT
from venuescout.sources.layouts import LICENSE_UPDATES
from venuescout.streaming import licenses, places
from venuescout.streaming.runner import read_file_stream


def upsert_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer exports into the licenses table and return the result."""
    tables = Tables(spark, folder)
    warehouse = tables.new_warehouse(catalog.LICENSES)
    merge.merge_licenses(warehouse, tables[LICENSE_UPDATES.source])
    return warehouse.read(catalog.LICENSES).drop(
        "exported_at", merge.MERGED_AFTER_COLUMN
    )


def license_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status history of each updated license as validity periods."""
    tables = Tables(spark, folder)
    warehouse = tables.new_warehouse()
    merge.merge_status_history(warehouse, tables[LICENSE_UPDATES.source])
    return warehouse.read(merge.STATUS_HISTORY)


def upsert_osm_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer OSM responses into the places table and return the result."""
    tables = Tables(spark, folder)
    warehouse = tables.new_warehouse(catalog.PLACES)
    merge.merge_places(warehouse, tables[osm.RESPONSES_SOURCE])
    return warehouse.read(catalog.PLACES).drop(
        "response_id", "element_index", merge.MERGED_AFTER_COLUMN
    )


def _read_source_feed(spark: SparkSession, folder: str, source: str) -> DataFrame:
    # A file stream only accepts a single file through a glob. This pattern also matches a directory of that name.
    return read_file_stream(spark, source, f"{folder}/{{{source}}}.parquet")


def stream_osm_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the OSM responses and return the latest state of each place."""
    warehouse = Tables(spark, folder).new_warehouse()
    places.maintain_current_places(
        _read_source_feed(spark, folder, osm.RESPONSES_SOURCE), warehouse
    ).awaitTermination()
    return warehouse.read(places.CURRENT_PLACES).drop("sighting")


def stream_venue_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the OSM elements and return the buildings that contain a candidate."""
    tables = Tables(spark, folder)
    warehouse = tables.new_warehouse()
    elements = _read_source_feed(spark, folder, MAP_EXTRACT)
    places.maintain_matched_buildings(
        elements, tables.footprints, tables.boundary, warehouse
    ).awaitTermination()
    return warehouse.read(places.MATCHED_BUILDINGS)


def stream_license_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the license updates and count updates and late arrivals by day, borough and status."""
    warehouse = Tables(spark, folder).new_warehouse()
    licenses.maintain_daily_counts(
        _read_source_feed(spark, folder, LICENSE_UPDATES.source), warehouse
    ).awaitTermination()
    return warehouse.read(licenses.DAILY_COUNTS).drop("group")


def stream_active_licenses_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Count active licenses per building before and after streaming the license updates."""
    tables = Tables(spark, folder)
    warehouse = tables.new_warehouse()
    updates = _read_source_feed(spark, folder, LICENSE_UPDATES.source)
    licenses.maintain_active_counts(
        updates, tables.licenses, warehouse
    ).awaitTermination()
    return warehouse.read(licenses.ACTIVE_BY_BIN)
