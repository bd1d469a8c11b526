"""Read travel boundaries from GeoJSON files, each containing a FeatureCollection, a Feature or a bare geometry."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    exists,
    forall,
    format_string,
    from_json,
    get,
    lit,
    posexplode_outer,
    raise_error,
    size,
    struct,
    transform,
    when,
)

from venuescout.functions import geometry
from venuescout.functions.arrays import let, evaluate_once
from venuescout.functions.documents import parse_json_document
from venuescout.functions.reuse import applied
from venuescout.functions.text import matches
from venuescout.functions.wkt import is_proper_ring
from venuescout.scratch import materialize

FEATURE_KEY = ("file_name", "feature_index")
MALFORMED = "malformed file"
MALFORMED_BOUNDARY = "malformed_boundary"

_AREA_TYPES = ("Polygon", "MultiPolygon")
_OTHER_TYPES = (
    "Point",
    "MultiPoint",
    "LineString",
    "MultiLineString",
    "GeometryCollection",
)

# The nesting depth of `coordinates` depends on `type`, so it is kept as a string until the type is known.
_GEOMETRY_SCHEMA = "struct<type:string,coordinates:string>"
_DOCUMENT_SCHEMA = f"struct<type:string,coordinates:string,geometry:{_GEOMETRY_SCHEMA},features:array<struct<geometry:{_GEOMETRY_SCHEMA}>>>"


def read_documents(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file into a single row with its `file_name` and its full text as `body`."""
    files_df = spark.read.text(list(paths), wholetext=True)
    return files_df.select("_metadata.file_name", col("value").alias("body"))


def _extract_geometries(document: Column) -> Column:
    document_type = document["type"]
    bare_geometry = struct(
        document_type.alias("type"), document.coordinates.alias("coordinates")
    )
    return (
        when(document_type == "FeatureCollection", document.features.geometry)
        .when(document_type == "Feature", array(document.geometry))
        .when(document_type.isin(*_AREA_TYPES, *_OTHER_TYPES), array(bare_geometry))
    )


def _parse_feature(member: Column) -> Column:
    geom_type = member["type"]
    text = member.coordinates
    polygons = from_json(
        when(geom_type == "Polygon", concat(lit("["), text, lit("]"))).when(
            geom_type == "MultiPolygon", text
        ),
        "array<array<array<array<double>>>>",
    )

    def to_points(ring: Column, _is_shell: Column) -> Column:
        return transform(
            ring, lambda position: geometry.xy(get(position, 0), get(position, 1))
        )

    def validate_geometry(geom: Column) -> Column:
        is_valid = forall(
            geom, lambda rings: (size(rings) > 0) & forall(rings, is_proper_ring)
        )
        problem = (
            when(member.isNull(), "no geometry")
            .when(~geom_type.isin(*_AREA_TYPES), "not an area")
            .when(matches(text, r"[\[\]\s,]*"), "empty geometry")
            .when(~is_valid.eqNullSafe(True), MALFORMED)
        )
        return struct(
            geom_type.alias("geometry_type"),
            geom.alias("geometry"),
            problem.alias("problem"),
        )

    return let(geometry.map_rings(polygons, to_points), validate_geometry)


def _parse_features(body: Column) -> Column:
    """Parse a file's features, returning null if any part of the file is malformed."""

    def null_if_malformed(features: Column) -> Column:
        return when(
            ~exists(features, lambda feature: feature.problem.eqNullSafe(MALFORMED)),
            features,
        )

    return let(
        transform(
            let(parse_json_document(body, _DOCUMENT_SCHEMA), _extract_geometries),
            _parse_feature,
        ),
        null_if_malformed,
    )


def check_features(documents_df: DataFrame) -> DataFrame:
    """Return one row per feature, with `problem` set if the feature is not a valid boundary.

    A malformed file produces a single row with a null `feature_index`.
    """
    is_malformed = col("features").isNull()
    return (
        documents_df.select(
            "file_name",
            evaluate_once(applied(_parse_features, "body")).alias("features"),
        )
        .where(is_malformed | (size("features") > 0))
        .select(
            "file_name", posexplode_outer("features").alias("feature_index", "feature")
        )
        .select(*FEATURE_KEY, "feature.*")
        .withColumn(
            "problem",
            when(col("feature_index").isNull(), MALFORMED).otherwise(col("problem")),
        )
    )


def boundary_features(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid features with their bounding boxes. In strict mode, a malformed file fails the job."""
    problem = col("problem")
    is_valid = problem.isNull()
    if strict:
        error = raise_error(format_string("%s is not well-formed GeoJSON", "file_name"))
        is_valid = when(problem == MALFORMED, error).otherwise(is_valid)
    valid_df = validated_df.where(is_valid).withColumn(
        "box", applied(geometry.bounds, "geometry")
    )
    return valid_df.select(*FEATURE_KEY, "geometry_type", "geometry", "box.*")


def skipped(validated_df: DataFrame) -> DataFrame:
    """Count skipped features or files by `problem`, including the first affected file name for each."""
    invalid_df = validated_df.where(col("problem").isNotNull())
    return invalid_df.groupBy("problem").agg(
        count("*").alias("count"), F.min("file_name").alias("file_name")
    )


class Boundary(NamedTuple):
    """A file's `boundary_features` and a validation report, which is empty if nothing was skipped."""

    features: DataFrame
    report: dict[str, object]


def load_boundary(documents_df: DataFrame, strict: bool = False) -> Boundary:
    """Parse a boundary file and materialize its features for reuse."""
    problem = col("problem")
    observation = Observation()
    validated_df = check_features(documents_df).observe(
        observation,
        count_if(problem != MALFORMED).alias("skipped_boundary_features"),
        F.min(when(problem == MALFORMED, col("file_name"))).alias(MALFORMED_BOUNDARY),
    )
    features_df = materialize(boundary_features(validated_df, strict))
    return Boundary(
        features_df, {name: value for name, value in observation.get.items() if value}
    )
