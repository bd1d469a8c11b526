"""Queries on footprints, landmarks and building identification numbers (BINs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuescout import catalog
from venuescout.jobs import map_windows
from venuescout.plans import audits, buildings, repair, reports, shapes
from venuescout.plans.places import Extent
from venuescout.queries.tables import Tables
from venuescout.sources import layouts

DEFAULT_WINDOW = Extent(south=41.15, west=-74.0, north=41.3, east=-73.8)


def _build_and_read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return Tables(spark, folder).new_warehouse(table).read(table)


def building_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Load the footprints into the warehouse, then build their centroid table."""
    return _build_and_read_table(spark, folder, catalog.FOOTPRINT_CENTROIDS)


def landmark_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landmark entries into the warehouse, then build their centroid table."""
    return _build_and_read_table(spark, folder, catalog.LANDMARK_CENTROIDS)


def derived_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of buildings that contain a candidate business, along with its upstream tables."""
    return _build_and_read_table(spark, folder, catalog.BUILDINGS)


def landmarks_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate landmark entries into sorted lists per building."""
    return buildings.landmarks_by_bin(Tables(spark, folder).landmarks)


def sbs_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate certified small businesses into sorted lists per building."""
    return buildings.certified_by_bin(Tables(spark, folder).certified)


def shared_bin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report BINs shared by multiple footprints and how much each inflates the export."""
    return audits.shared_bins(
        *Tables(spark, folder).footprints_and_candidates("base_bbl")
    )


def landmark_footprint_match(spark: SparkSession, folder: str) -> DataFrame:
    """Compare landmark status matched by BIN with landmark status matched by location."""
    tables = Tables(spark, folder)
    return audits.landmark_matches(
        tables.outlines(), tables[catalog.LANDMARK_CENTROIDS]
    )


def historic_district_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, age, most frequent style and venue count of each historic district."""
    tables = Tables(spark, folder)
    return reports.district_profile(
        tables.landmarks, buildings.occupied_bins(*tables.cells_and_candidates())
    )


def district_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the convex hull of the buildings in each historic district."""
    return shapes.district_outlines(Tables(spark, folder).landmarks)


def shape_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check parsed footprints for degenerate rings, self-intersections and misplaced holes."""
    return shapes.validate_geometries(Tables(spark, folder).footprints)


def repair_broken_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each non-empty footprint with its defects and its geometry, repaired where possible."""
    return repair.repair_shapes(Tables(spark, folder)[layouts.FOOTPRINTS.source])


def overlapping_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping or duplicate footprints."""
    return shapes.find_overlaps(Tables(spark, folder).footprints)


def footprint_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each footprint's computed area and perimeter with the declared values."""
    return shapes.measures(Tables(spark, folder).footprints)


def footprints_against_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each footprint as inside, crossing or outside the travel boundary."""
    tables = Tables(spark, folder)
    return shapes.classify_against_boundary(tables.footprints, tables.boundary)


def dissolve_footprints_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve footprints into one geometry per BIN."""
    return shapes.dissolve_by_bin(Tables(spark, folder).footprints)


def simplify_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify footprints for web maps, with a tolerance of about half a meter."""
    return shapes.simplify(Tables(spark, folder).footprints)


def attached_building_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group buildings connected by shared vertices."""
    return shapes.find_attached_groups(Tables(spark, folder).footprints)


def footprint_window_search(
    spark: SparkSession, folder: str, window: Extent = DEFAULT_WINDOW
) -> DataFrame:
    """Store all footprints by location, then fetch those in the bounding box `window`."""
    tables = Tables(spark, folder)
    warehouse = tables.new_warehouse()
    map_windows.store_by_location(warehouse, tables.footprints)
    matches = map_windows.fetch_window(warehouse, window)
    return matches.select(
        "objectid", "bin", "name", "geometry", "xmin", "ymin", "xmax", "ymax"
    )


def approx_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate roof height percentiles by borough and decade."""
    return reports.height_quantiles(Tables(spark, folder).footprints)
