"""Queries that match records by name and address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuescout.plans import addresses, matching
from venuescout.queries.tables import Tables


def geocode_corporations(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode corporations using the coordinates of businesses at the same address."""
    tables = Tables(spark, folder)
    return addresses.geocode(tables.corporations, tables.businesses)


def mail_drop_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses with so many registrations that they are unlikely to be business premises."""
    tables = Tables(spark, folder)
    return addresses.find_shared_addresses(tables.corporations, tables.licenses)


def duplicate_business_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of records from different registries that share a name and are within 50 meters."""
    return matching.duplicate_pairs(Tables(spark, folder).businesses)


def resolve_business_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve records from the four registries into one entity per business."""
    return matching.entities(Tables(spark, folder).businesses)


def match_corporations_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Match candidates to corporations by name and return their contact details."""
    tables = Tables(spark, folder)
    return matching.corporations_by_name(tables.candidates, tables.corporations)


def similar_corporation_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match candidate names to corporation names."""
    tables = Tables(spark, folder)
    return matching.similar_corporations(tables.candidates, tables.corporations)


def fuzzy_license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each OSM candidate to a nearby license and return the license status."""
    tables = Tables(spark, folder)
    return matching.nearby_licenses(tables.candidates, tables.licenses)
