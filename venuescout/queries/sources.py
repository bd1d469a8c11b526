"""Queries that read, validate and profile the raw sources."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from venuescout.jobs import merge, quarantine, refresh
from venuescout.operators.tables import union_all
from venuescout.plans import places, profiles
from venuescout.queries.tables import Tables
from venuescout.scratch import scratch_scope
from venuescout.sources import geojson, layouts, osm
from venuescout.sources.inputs import ALL_BOUNDARIES, MAP_EXTRACT

logger = logging.getLogger(__name__)


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report numeric and geometry values in the snapshots that would fail a strict load."""
    tables = Tables(spark, folder)
    return quarantine.validate(tables.inputs, tables.new_warehouse())


def refresh_details(spark: SparkSession, folder: str) -> DataFrame:
    """Run a trial refresh and return its spot checks: rejected rows per load, a centroid per layer and matched BINs."""
    tables = Tables(spark, folder)
    with scratch_scope(spark):
        return (
            refresh.refresh(tables.inputs, tables.new_warehouse())
            .checked()
            .details(spark)
        )


def decode_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Report the parse status, size and extent of every WKT value in the snapshots."""
    tables = Tables(spark, folder)
    wkt_layouts = (layouts.FOOTPRINTS, layouts.LANDMARKS, layouts.FOOD_STORES)
    return union_all(
        profiles.wkt_report(tables[layout.source], layout) for layout in wkt_layouts
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, placeholders, cardinality and value length for every snapshot column."""
    tables = Tables(spark, folder)
    return profiles.column_profile(
        {layout.source: tables[layout.source] for layout in layouts.LAYOUTS}
    )


def boundary_feature_scan(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Read one geometry per feature from all boundary files, logging skipped input. `strict` fails on invalid files."""
    validated = geojson.check_features(Tables(spark, folder)[ALL_BOUNDARIES])
    for reason, count, example in geojson.skipped(validated).collect():
        logger.warning("skipped for '%s': %d, as in %s", reason, count, example)
    return geojson.boundary_features(validated, strict)


def osm_response_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid OSM API responses into one row per element, and quarantine invalid responses."""
    tables = Tables(spark, folder)
    responses = tables[osm.RESPONSES_SOURCE].dropDuplicates(["response_id"])
    return osm.flatten_elements(
        merge.load_valid_elements(tables.new_warehouse(), responses)
    )


def osm_tag_bbox_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the OSM extract to deduplicated businesses and amenities within the state."""
    return places.select_tagged(Tables(spark, folder)[MAP_EXTRACT])


def osm_tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fill rate and most frequent value of each OSM tag."""
    return profiles.tag_coverage(Tables(spark, folder).places)


def frequent_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Find tag values that occur in at least 0.5% of OSM elements."""
    return profiles.frequent_tags(Tables(spark, folder)[MAP_EXTRACT])


def masked_tag_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find places whose qualifying category tag is masked by a higher-precedence tag."""
    return profiles.masked_candidates(Tables(spark, folder).places)
