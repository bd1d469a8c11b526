"""Read OpenStreetMap (OSM) elements from extract files and stored API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    format_string,
    map_entries,
    map_values,
    posexplode,
    schema_of_variant,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from venuescout.functions.arrays import evaluate_once
from venuescout.functions.documents import parse_json_document
from venuescout.sources.files import FileEntry
from venuescout.sources.json_files import read_json_array

_ELEMENT_SCHEMA_TEMPLATE = """
    id bigint, type {text}, lat double, lon double, center struct<lat double, lon double>,
    tags map<string, {text}>
"""
ELEMENT_SCHEMA = _ELEMENT_SCHEMA_TEMPLATE.format(text="string")

RESPONSES_SOURCE = "osm_responses"
RESPONSE_SCHEMA = (
    "response_id bigint, fetched_at timestamp, http_status int, body string"
)

HTTP_OK = 200


def read_extract(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Read one row per element from files with any number of JSON responses of any size. Fails on malformed JSON."""
    return read_json_array(
        spark, files, StructType.fromDDL(ELEMENT_SCHEMA), member="elements"
    )


def _has_invalid_text(element: Column) -> Column:
    def is_non_string(value: Column) -> Column:
        return ~schema_of_variant(value).isin("STRING", "VOID")

    return is_non_string(element["type"]) | exists(
        map_values(element.tags), is_non_string
    )


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add the parsed `elements` to each stored response, and a failure `reason` that is null for valid responses."""
    # A string field would coerce any JSON value to text, so parse these fields as variants and check their types.
    element_schema = _ELEMENT_SCHEMA_TEMPLATE.format(text="variant")
    parsed_body = parse_json_document(
        col("body"), f"struct<elements array<struct<{element_schema}>>>"
    )
    elements = col("reply.elements")
    reason = (
        when(
            col("http_status") != HTTP_OK,
            format_string("HTTP status %d", "http_status"),
        )
        .when(col("body").isNull(), "no body")
        .when(
            col("reply").isNull() | exists(elements, _has_invalid_text),
            "malformed body",
        )
    )
    return responses_df.withColumn("reply", evaluate_once(parsed_body)).select(
        *responses_df.columns,
        elements.cast(f"array<struct<{ELEMENT_SCHEMA}>>").alias("elements"),
        reason.alias("reason"),
    )


def extract_response_elements(validated_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per element, with `response_id`, `element_index` and `fetched_at`."""
    exploded_df = validated_df.where(col("reason").isNull()).select(
        "response_id",
        "fetched_at",
        posexplode("elements").alias("element_index", "element"),
    )
    return exploded_df.select("response_id", "element_index", "fetched_at", "element.*")


def get_failed_responses(validated_df: DataFrame) -> DataFrame:
    """Return failed responses with their original columns and `reason`, deduplicated by `response_id`."""
    return (
        validated_df.where(col("reason").isNotNull())
        .drop("elements")
        .dropDuplicates(["response_id"])
    )


def flatten_elements(elements_df: DataFrame) -> DataFrame:
    """Flatten the output of `extract_response_elements`, converting tags to an array sorted by key."""
    tags = coalesce(sort_array(map_entries("tags")), array())
    return elements_df.select(
        "response_id",
        "element_index",
        "fetched_at",
        col("type").alias("osm_type"),
        col("id").alias("osm_id"),
        "lat",
        "lon",
        col("center.lat").alias("center_lat"),
        col("center.lon").alias("center_lon"),
        tags.alias("tags"),
    )
