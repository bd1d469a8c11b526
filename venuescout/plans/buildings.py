"""Find buildings that contain a candidate business and enrich them by building identification number (BIN).

Attributes are joined by BIN, not by footprint, so footprints with the same BIN have the same attributes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from venuescout.functions import geometry
from venuescout.functions.arrays import evaluate_once
from venuescout.functions.reuse import applied
from venuescout.functions.text import (
    NOT_DETERMINED,
    ZERO,
    populated_or_null,
    is_populated,
)
from venuescout.operators.grid_join import CellIndex
from venuescout.operators.skew import materialize_lookup, skew_join
from venuescout.operators.tables import concat_sorted_distinct
from venuescout.scratch import materialize

# A footprint DataFrame, or a spatial index from `build_footprint_index`.
Footprints = TypeVar("Footprints", DataFrame, CellIndex)

INDEXED_COLUMNS = ("objectid", "bin", "geometry")

# Maps each output list column to the source column whose distinct values it aggregates.
_LANDMARK_LISTS = {
    "landmark_styles": "style_primary",
    "landmark_architects": "architect_builder",
    "landmark_materials": "material_primary",
    "landmark_original_uses": "use_original",
}
_CERTIFIED_LISTS = {
    "sbs_certification_types": "certification",
    "sbs_business_names": "vendor_formal_name",
    "sbs_ethnicities": "ethnicity",
    "sbs_naics_sectors": "naics_sector",
}

# Defaults for buildings with no landmark entries or certified businesses. List columns stay null.
_DEFAULT_FACTS = {
    "is_landmark": False,
    "is_individual_landmark": False,
    "landmark_entry_count": 0,
    "has_sbs_business": False,
    "sbs_business_count": 0,
}


def with_centroid(shapes: DataFrame) -> DataFrame:
    """Add the centroid of `geometry` as `centroid_x` (longitude) and `centroid_y` (latitude)."""
    centroid = col("_center")
    df = shapes.withColumn(
        "_center", evaluate_once(applied(geometry.centroid, "geometry"))
    )
    return df.withColumns({"centroid_x": centroid.x, "centroid_y": centroid.y}).drop(
        "_center"
    )


def build_footprint_index(footprints: Footprints) -> CellIndex:
    """Build a spatial index of the footprints' `objectid` and `bin`, unless they are already indexed."""
    return (
        footprints
        if isinstance(footprints, CellIndex)
        else CellIndex.of(footprints.select(*INDEXED_COLUMNS))
    )


def select_points(businesses: DataFrame, *columns: str) -> DataFrame:
    return businesses.select(*columns, col("geometry").alias("point"))


def join_to_footprints(
    businesses: DataFrame, footprints: Footprints, columns: Sequence[str]
) -> DataFrame:
    """Spatially join each business to every footprint that strictly contains it.

    The result has the business's `columns` and `point`, followed by the footprint's `objectid` and `bin`.
    The BIN declared by a registry is never used for matching.
    """
    return build_footprint_index(footprints).pairs(select_points(businesses, *columns))


def join_counts_to_footprints(
    businesses: DataFrame, footprints: Footprints, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows by point and `group_cols` before `join_to_footprints`, to avoid retesting duplicate points."""
    return join_to_footprints(
        businesses.groupBy("geometry", *group_cols).count(),
        footprints,
        [*group_cols, "count"],
    )


def footprints_with_bin(footprints: Footprints) -> Footprints:
    """Filter to footprints with a BIN, since only those can become venues."""
    return footprints.where(col("bin").isNotNull())


def occupied_bins(footprints: Footprints, candidates: DataFrame) -> DataFrame:
    """Return each `bin` with a footprint containing a candidate, without generating business-footprint pairs."""
    return build_footprint_index(footprints_with_bin(footprints)).keys_containing(
        select_points(candidates), "bin"
    )


def landmarks_by_bin(landmarks: DataFrame) -> DataFrame:
    """Aggregate landmark entries by BIN into sorted lists, a count and two flags."""
    list_aggs = (
        concat_sorted_distinct(
            populated_or_null(col(column), ZERO, NOT_DETERMINED)
        ).alias(name)
        for name, column in _LANDMARK_LISTS.items()
    )
    return (
        landmarks.where(is_populated(col("bin")))
        .groupBy("bin")
        .agg(
            lit(True).alias("is_landmark"),
            concat_sorted_distinct(
                populated_or_null(col("historic_district"), ZERO)
            ).alias("historic_districts"),
            *list_aggs,
            (count_if(col("landmark_original") != ZERO) > 0).alias(
                "is_individual_landmark"
            ),
            count("*").alias("landmark_entry_count"),
        )
    )


def certified_by_bin(certified: DataFrame) -> DataFrame:
    """Aggregate certified small businesses by declared BIN, regardless of their coordinates."""
    list_aggs = (
        concat_sorted_distinct(populated_or_null(col(column))).alias(name)
        for name, column in _CERTIFIED_LISTS.items()
    )
    return (
        certified.where(is_populated(col("bin")))
        .groupBy("bin")
        .agg(
            lit(True).alias("has_sbs_business"),
            count("*").alias("sbs_business_count"),
            *list_aggs,
        )
    )


def facts_by_bin(
    bins: DataFrame, landmarks: DataFrame, certified: DataFrame
) -> DataFrame:
    """Add landmark and certification attributes to `bins`, which must be unique on `bin`. No other BIN is aggregated."""
    landmarks, certified = (
        skew_join(df, bins, ["bin"], "left_semi") for df in (landmarks, certified)
    )
    attributes = bins.join(landmarks_by_bin(landmarks), "bin", "left").join(
        certified_by_bin(certified), "bin", "left"
    )
    return attributes.fillna(_DEFAULT_FACTS)


def enrich_footprints(
    footprints: DataFrame, attributes: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Inner-join footprints to `attributes` on BIN and add their centroids. `weight` is passed to `skew_join`."""
    enriched = with_centroid(skew_join(footprints, attributes, ["bin"], weight=weight))
    return enriched.select(
        *footprints.columns, "centroid_x", "centroid_y", *attributes.drop("bin").columns
    )


def occupied(
    footprints: DataFrame,
    candidates: DataFrame,
    landmarks: DataFrame,
    certified: DataFrame,
    footprint_cells: CellIndex | None = None,
    tenancies: DataFrame | None = None,
) -> DataFrame:
    """Return the enriched footprints of occupied BINs, including footprints that contain no business themselves.

    Pass precomputed `footprint_cells` to skip indexing, or precomputed `tenancies` to skip the spatial join entirely.
    Footprints are not shuffled by BIN as long as the set of occupied BINs is small.
    """
    if tenancies is None:
        bins = materialize(occupied_bins(footprint_cells or footprints, candidates))
    else:
        bins = materialize_lookup(tenancies.select("bin").distinct(), footprints)
    return enrich_footprints(
        footprints,
        materialize_lookup(facts_by_bin(bins, landmarks, certified), footprints),
    )
