"""Queries on the opening hours of OSM places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuescout.plans import opening_hours
from venuescout.queries.tables import Tables


def weekly_opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly open minutes, in total and during evening reception hours."""
    return opening_hours.weekly_minutes(Tables(spark, folder).places)


def reception_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Select the business to contact about an evening reception in each venue building."""
    tables = Tables(spark, folder)
    return opening_hours.reception_hosts(*tables.cells_and_candidates(), tables.places)


def opening_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build dated opening intervals for the year after the snapshot, accounting for seasons, holidays and sunsets."""
    return opening_hours.build_opening_calendar(Tables(spark, folder).places)
