"""Queries that report on business licenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuescout.plans import licenses
from venuescout.queries.tables import Tables


def licenses_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize licenses per building and flag the buildings that are venues."""
    tables = Tables(spark, folder)
    return licenses.summarize_by_building(
        tables.licenses, *tables.footprints_and_candidates()
    )


def licenses_in_force_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count licenses in force at the start of each month, by borough and category."""
    return licenses.in_force_by_month(Tables(spark, folder).licenses)


def approx_distinct_license_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct license holder counts by borough and category, with subtotals."""
    return licenses.estimate_distinct_holders(Tables(spark, folder).licenses)
