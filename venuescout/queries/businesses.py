"""Queries on the four business registries and their point locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuescout import catalog
from venuescout.jobs import publish
from venuescout.plans import audits, buildings, businesses, reports
from venuescout.queries.tables import Tables
from venuescout.scratch import scratch_folder
from venuescout.sources.geojson import FEATURE_KEY

_LOCATION_COLUMNS = ("source", "source_id", "longitude", "latitude")


def conform_osm_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Conform OSM elements that have coordinates to the shared business schema."""
    return businesses.conform_places(Tables(spark, folder).places)


def conform_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return all four registries in the shared business schema, before filtering."""
    return Tables(spark, folder).businesses


def derived_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the registries into the warehouse, then build the table of tiered candidates inside the travel boundary."""
    return (
        Tables(spark, folder).new_warehouse(catalog.CANDIDATES).read(catalog.CANDIDATES)
    )


def boundary_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Join each business to every feature that contains it, across all boundary files."""
    tables = Tables(spark, folder)
    return businesses.clip(tables.businesses, tables.all_boundaries).select(
        *_LOCATION_COLUMNS, *FEATURE_KEY
    )


def point_in_footprint_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each business to every footprint that contains it."""
    tables = Tables(spark, folder)
    pairs = buildings.join_to_footprints(
        tables.businesses, tables.cells(), _LOCATION_COLUMNS
    )
    return pairs.select(
        *_LOCATION_COLUMNS, "objectid", col("bin").alias("footprint_bin")
    )


def export_business_points_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Write all businesses as CSV with their location as WKT, for mapping tools."""
    return publish.write_business_points(
        Tables(spark, folder).businesses, scratch_folder(spark, "points")
    )


def business_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each registry's remaining rows at every stage, from raw file to building match."""
    tables = Tables(spark, folder)
    raw_tables = (
        tables[catalog.TABLES[registry].inputs[0]] for registry in catalog.REGISTRIES
    )
    return audits.stage_row_counts(
        dict(zip(businesses.SOURCES, raw_tables)),
        tables.businesses,
        tables.boundary,
        tables.cells(),
    )


def unlisted_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Report business subcategories inside the boundary that belong to no tier, flagging near misses."""
    tables = Tables(spark, folder)
    return audits.unlisted_subcategories(tables.businesses, tables.boundary)


def snap_to_nearest_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest building for each candidate whose point is outside all footprints or on an edge."""
    return audits.snap_to_footprints(*Tables(spark, folder).footprints_and_candidates())


def rescuable_venues(spark: SparkSession, folder: str) -> DataFrame:
    """List buildings that would become venues after a category or location correction, for manual review."""
    tables = Tables(spark, folder)
    return audits.find_near_miss_venues(
        *tables.footprints_and_candidates(),
        tables.businesses,
        tables.places,
        tables.boundary,
    )


def declared_bin_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the BIN on each license and certification against the footprint that contains its point."""
    tables = Tables(spark, folder)
    registry_records = businesses.conform_licenses(tables.licenses).union(
        businesses.conform_certified(tables.certified)
    )
    return audits.validate_declared_bins(registry_records, tables.cells())


def business_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Count businesses and candidates per web map tile, for zoom levels 8 to 16."""
    return reports.map_tiles(Tables(spark, folder).businesses)
