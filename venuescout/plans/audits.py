"""Data quality audits for businesses dropped by the pipeline and unreliable building numbers (BINs)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from venuescout.functions.geometry import point_or_null
from venuescout.functions.identifiers import is_placeholder_bin
from venuescout.functions.text import populated_or_null, is_populated
from venuescout.operators.skew import anti_join, skew_join
from venuescout.operators.snapping import nearest_shapes
from venuescout.operators.tables import sum_where, union_all
from venuescout.plans import buildings, profiles
from venuescout.plans.buildings import Footprints
from venuescout.plans.businesses import (
    MAP_SOURCE,
    inside,
    is_listed,
    near_miss,
    place_id,
)
from venuescout.scratch import materialize


def stage_row_counts(
    raw_sources: Mapping[str, DataFrame],
    businesses: DataFrame,
    boundary: DataFrame,
    footprints: Footprints,
) -> DataFrame:
    """Count the rows remaining after each stage, per source. `raw_sources` maps source names to their raw data.

    Rows are pre-aggregated by point, so both spatial joins avoid retesting duplicate points.
    """
    listed_flag = is_listed(col("subcategory")).alias("is_listed")
    loaded = materialize(businesses.groupBy("source", "geometry", listed_flag).count())
    in_boundary = materialize(inside(loaded, boundary))
    candidates = in_boundary.where("is_listed")
    in_footprint = buildings.join_to_footprints(
        candidates, buildings.footprints_with_bin(footprints), ["source", "count"]
    )
    stages = {
        "n_raw": union_all(
            df.groupBy().count().withColumn("source", lit(name))
            for name, df in raw_sources.items()
        ),
        "n_loaded": loaded,
        "n_geocoded": loaded.where(col("geometry").isNotNull()),
        "n_in_boundary": in_boundary,
        "n_listed": candidates,
        "n_housed": in_footprint.select("source", "point", "count").distinct(),
    }
    counts = union_all(
        df.select("source", "count", lit(name).alias("stage"))
        for name, df in stages.items()
    )
    return counts.groupBy("source").agg(
        *(sum_where(col("stage") == name, "count").alias(name) for name in stages)
    )


def unlisted_subcategories(businesses: DataFrame, boundary: DataFrame) -> DataFrame:
    """Count businesses inside the boundary by source and unlisted subcategory, with any listed near match."""
    subcategory = col("subcategory")
    unlisted = businesses.where(subcategory.isNull() | ~is_listed(subcategory))
    counts = (
        inside(unlisted, boundary)
        .groupBy("source", "subcategory")
        .agg(count("*").alias("n_businesses"))
    )
    return counts.withColumn("near_miss", near_miss(subcategory))


def snap_to_footprints(
    footprints: DataFrame, candidates: DataFrame, meters: float = 25.0
) -> DataFrame:
    """Return each candidate outside all footprints, with the nearest footprint within `meters`, if any."""
    records = candidates.select(
        "source", "source_id", col("geometry").alias("point")
    ).distinct()
    labeled = footprints.select("geometry", struct("objectid", "bin").alias("label"))
    snapped = skew_join(
        records, nearest_shapes(records, labeled, meters), ["point"], "left"
    )
    return snapped.where("is_inside IS NOT TRUE").selectExpr(
        "source",
        "source_id",
        "point.x AS longitude",
        "point.y AS latitude",
        "label.*",
        "distance_m",
    )


def find_near_miss_venues(
    footprints: DataFrame,
    candidates: DataFrame,
    businesses: DataFrame,
    places: DataFrame,
    boundary: DataFrame,
) -> DataFrame:
    """Return non-venue buildings that would qualify if an excluded business counted, with the exclusion `reason`.

    The reason is the subcategory's `spelling`, a `masked_tag`, or a `point_outside` the nearest footprint.
    """
    record_keys = ["source", "source_id"]
    subcategory = col("subcategory")
    misspelled = businesses.where(
        ~is_listed(subcategory) & near_miss(subcategory).isNotNull()
    )
    masked = profiles.masked_candidates(places, carry=["geometry"])
    excluded = misspelled.select(
        *record_keys, "geometry", lit("spelling").alias("reason")
    ).union(masked.select(lit(MAP_SOURCE), place_id(), "geometry", lit("masked_tag")))
    footprint_index = buildings.build_footprint_index(footprints)
    matches = (
        buildings.join_to_footprints(
            inside(excluded, boundary), footprint_index, [*record_keys, "reason"]
        ),
        snap_to_footprints(footprints, candidates).withColumn(
            "reason", lit("point_outside")
        ),
    )
    near_misses = union_all(
        buildings.footprints_with_bin(df).select("bin", *record_keys, "reason")
        for df in matches
    ).distinct()
    return anti_join(
        near_misses, buildings.occupied_bins(footprint_index, candidates), ["bin"]
    )


def validate_declared_bins(businesses: DataFrame, footprints: Footprints) -> DataFrame:
    """Validate each business's declared BIN against the footprints containing its point, reporting a `verdict`.

    Each distinct (point, BIN) pair is checked once, regardless of how many businesses share it.
    """
    declared = col("claim")
    footprint_count = col("n_footprints")
    records = businesses.select(
        "source", "source_id", struct("geometry", "bin").alias("claim")
    )
    distinct_pairs = (
        records.select(declared).distinct().withColumn("geometry", declared.geometry)
    )
    match_summary = (
        buildings.join_to_footprints(distinct_pairs, footprints, ["claim"])
        .groupBy(declared)
        .agg(
            count("*").alias("n_footprints"),
            bool_or(col("bin") == declared.bin).alias("agrees"),
            F.min("bin").alias("first_bin"),
        )
    )
    status = (
        when(declared.geometry.isNull(), "no_point")
        .when(footprint_count.isNull(), "no_footprint")
        .when(populated_or_null(declared.bin).isNull(), "not_declared")
        .when(col("agrees"), "agrees")
        .otherwise("differs")
    )
    return skew_join(records, match_summary, ["claim"], "left").select(
        "source",
        "source_id",
        declared.bin.alias("declared_bin"),
        coalesce(footprint_count, lit(0)).alias("n_footprints"),
        when(status == "agrees", declared.bin)
        .otherwise(col("first_bin"))
        .alias("found_bin"),
        status.alias("verdict"),
    )


def shared_bins(footprints: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return BINs shared by multiple footprints, with the number of list entries each adds to the export."""
    with_bin = buildings.footprints_with_bin(footprints)
    bin_stats = with_bin.groupBy("bin").agg(
        count("*").alias("n_footprints"),
        count_distinct("base_bbl").alias("n_lots"),
        is_placeholder_bin(col("bin")).alias("is_placeholder"),
    )
    matches_by_bin = buildings.join_counts_to_footprints(candidates, with_bin).groupBy(
        "bin"
    )
    occupancy = matches_by_bin.agg(
        count_distinct("objectid").alias("n_occupied"),
        F.sum("count").alias("business_count"),
    )
    report = (
        bin_stats.where(col("n_footprints") > 1)
        .join(occupancy, "bin", "left")
        .fillna(0)
    )
    return report.withColumn(
        "exported_entries", col("n_footprints") * col("business_count")
    )


def landmark_matches(footprints: DataFrame, landmark_centroids: DataFrame) -> DataFrame:
    """Count the landmark entries that match each footprint by BIN, by location and by both."""
    centroid = point_or_null(col("centroid_x"), col("centroid_y"))
    entries = landmark_centroids.select(
        centroid.alias("geometry"), populated_or_null(col("bin")).alias("declared")
    )
    bin_counts = (
        landmark_centroids.where(is_populated(col("bin")))
        .groupBy("bin")
        .agg(count("*").alias("n_by_number"))
    )
    bin_matches = skew_join(footprints.select("objectid", "bin"), bin_counts, ["bin"])
    spatial_matches = buildings.join_counts_to_footprints(
        entries, footprints, ["declared"]
    ).select(
        "objectid",
        "bin",
        col("count").alias("n_by_place"),
        when(col("declared") == col("bin"), col("count")).alias("n_by_both"),
    )
    sums = (
        F.sum(name).alias(name) for name in ("n_by_number", "n_by_place", "n_by_both")
    )
    return (
        bin_matches.unionByName(spatial_matches, allowMissingColumns=True)
        .groupBy("objectid", "bin")
        .agg(*sums)
        .fillna(0)
    )
