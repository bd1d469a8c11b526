"""Venue documents: one per building footprint, with the candidate businesses of its BIN nested inside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from venuescout.functions import geometry
from venuescout.functions.arrays import flat_map
from venuescout.functions.identifiers import borough_of
from venuescout.functions.text import cleaned
from venuescout.operators.skew import materialize_lookup, skew_join
from venuescout.plans import buildings
from venuescout.plans.buildings import Footprints
from venuescout.scratch import materialize

CITY = "New York"
STATE = "NY"
DEFAULT_BUILDING_NAME = "Unknown Building"

ENTRY_FIELDS = "name dba_name subcategory fit_category website phone address_street address_city source_id".split()

# Schema of a published document, before its field names are converted to camelCase.
DOCUMENT_SCHEMA = f"""
    name string, bin string, bbl string, borough string, city string, state string,
    latitude double, longitude double,
    construction_year string, height_roof double, ground_elevation double, shape_area double,
    is_landmark boolean, is_individual_landmark boolean, historic_district string, style_primary string,
    architect_builder string, material_primary string, original_use string, landmark_entry_count bigint,
    has_sbs_business boolean, sbs_business_count bigint, sbs_business_names string,
    sbs_certification_types string,
    primary_subcategory string, best_fit_category string, business_count bigint,
    contained_businesses array<struct<{", ".join(f"{name} string" for name in ENTRY_FIELDS)}>>
"""

# Footprint columns that a document requires in addition to the ID, BIN and geometry.
FOOTPRINT_FACTS = (
    "name",
    "base_bbl",
    "construction_year",
    "height_roof",
    "ground_elevation",
    "shape_area",
)

FEATURE_PROPERTIES = ("name", "bin", "borough", "best_fit_category", "business_count")

# Sort key for entries. The remaining fields break ties, so list order and entry selection are deterministic.
_ENTRY_ORDER = list(
    dict.fromkeys(["fit_category", "subcategory", "source_id", *ENTRY_FIELDS])
)


def nest_businesses(tenancies: DataFrame) -> DataFrame:
    """Aggregate businesses by `bin` into a list, count, best tier, primary subcategory and top-ranked name.

    Duplicate entries are shuffled as one row with a count and expanded only in the final list. All other columns
    come from the counts, so a query that does not select the list never builds it.
    """

    def repeat_entry(counted_entry: Column) -> Column:
        output_entry = struct(
            *(counted_entry.entry[name].alias(name) for name in ENTRY_FIELDS)
        )
        return array_repeat(output_entry, counted_entry["count"].cast("int"))

    entry_counts = tenancies.groupBy(
        "bin", struct(*_ENTRY_ORDER).alias("entry")
    ).count()
    by_subcategory = entry_counts.groupBy(
        "bin", "entry.fit_category", "entry.subcategory"
    ).agg(
        F.sum("count").alias("count"),
        F.min(when(cleaned(col("entry.name")).isNotNull(), col("entry"))).alias("lead"),
        collect_list(struct("entry", "count")).alias("entries"),
    )
    return by_subcategory.groupBy("bin").agg(
        F.sum("count").alias("business_count"),
        F.min("fit_category").alias("best_fit_category"),
        F.min(struct("fit_category", -col("count"), "subcategory")).subcategory.alias(
            "primary_subcategory"
        ),
        cleaned(F.min("lead")["name"]).alias("lead_name"),
        flat_map(sort_array(flatten(collect_list("entries"))), repeat_entry).alias(
            "contained_businesses"
        ),
    )


def find_tenancies(footprints: Footprints, candidates: DataFrame) -> DataFrame:
    """Spatially join candidates to footprints with a BIN, returning `source`, `ENTRY_FIELDS`, `objectid` and `bin`."""
    return buildings.join_to_footprints(
        candidates, buildings.footprints_with_bin(footprints), ["source", *ENTRY_FIELDS]
    ).drop("point")


def businesses_by_bin(footprints: Footprints, candidates: DataFrame) -> DataFrame:
    """Nest candidates by footprint BIN, listing each candidate once per footprint that contains it."""
    return nest_businesses(find_tenancies(footprints, candidates))


def display_name() -> Column:
    """Return the building name, falling back to its top-ranked business name, then its BIN, then a default."""
    bin_label = when(col("bin") != "", concat(lit("BIN "), "bin"))
    return coalesce(
        cleaned(col("name")), "lead_name", bin_label, lit(DEFAULT_BUILDING_NAME)
    )


def documents(enriched_footprints: DataFrame) -> DataFrame:
    """Build one document per enriched footprint. The input must include the columns from `nest_businesses`."""
    fields = {
        "name": display_name(),
        "bbl": col("base_bbl"),
        "borough": borough_of(col("base_bbl")),
        "city": lit(CITY),
        "state": lit(STATE),
        "latitude": col("centroid_y"),
        "longitude": col("centroid_x"),
        "construction_year": cleaned(col("construction_year")),
        "historic_district": cleaned(col("historic_districts")),
        "style_primary": cleaned(col("landmark_styles")),
        "architect_builder": cleaned(col("landmark_architects")),
        "material_primary": cleaned(col("landmark_materials")),
        "original_use": cleaned(col("landmark_original_uses")),
        "sbs_business_names": cleaned(col("sbs_business_names")),
        "sbs_certification_types": cleaned(col("sbs_certification_types")),
        "business_count": coalesce("business_count", lit(0)),
        "contained_businesses": coalesce("contained_businesses", array()),
    }
    return enriched_footprints.withColumns(fields).select(
        "objectid", *StructType.fromDDL(DOCUMENT_SCHEMA).names
    )


def from_buildings(
    occupied: DataFrame, candidates: DataFrame, tenancies: DataFrame | None = None
) -> DataFrame:
    """Build documents from a materialized table of occupied buildings, keyed by footprint `objectid`.

    Pass the materialized `tenancies` used to find those buildings to skip the spatial join.
    """
    tenants = nest_businesses(
        find_tenancies(occupied, candidates) if tenancies is None else tenancies
    )
    return documents(
        skew_join(occupied, tenants, ["bin"], "left", weight=col("business_count"))
    )


def build_occupied_buildings(
    footprints: DataFrame,
    tenancies: DataFrame,
    landmarks: DataFrame,
    certified: DataFrame,
) -> DataFrame:
    """Return occupied buildings with the columns from `nest_businesses`, given materialized `tenancies`."""
    bins = materialize_lookup(tenancies.select("bin").distinct(), footprints)
    attributes = buildings.facts_by_bin(bins, landmarks, certified).join(
        nest_businesses(tenancies).hint("merge"), "bin"
    )
    return buildings.enrich_footprints(
        skew_join(footprints, bins, ["bin"], "left_semi"),
        attributes,
        col("business_count"),
    )


def build_documents_from_footprints(
    footprints: DataFrame,
    candidates: DataFrame,
    landmarks: DataFrame,
    certified: DataFrame,
) -> DataFrame:
    """Build venue documents directly from the loaded tables."""
    return documents(
        build_occupied_buildings(
            footprints,
            materialize(find_tenancies(footprints, candidates)),
            landmarks,
            certified,
        )
    )


def overview(venues: DataFrame) -> DataFrame:
    """Select each document's map marker fields, and the length of its business list as `n_listed`."""
    marker_cols = (
        "name",
        "bin",
        "borough",
        "latitude",
        "longitude",
        "is_landmark",
        "best_fit_category",
        "business_count",
    )
    return venues.select(
        *marker_cols, size("contained_businesses").cast("long").alias("n_listed")
    )


def business_listing(venues: DataFrame) -> DataFrame:
    """Explode each document's business list into one flat row per entry."""
    venue_cols = (
        "bin",
        "borough",
        "latitude",
        "longitude",
        "is_landmark",
        "business_count",
    )
    entries = venues.select(
        col("name").alias("venue_name"),
        *venue_cols,
        posexplode("contained_businesses").alias("business_index", "entry"),
    )
    return entries.select("venue_name", *venue_cols, "business_index", "entry.*")


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff documents by `objectid`, returning the `change` type and the `old` and `new` versions (null if absent)."""

    def pack_document(venues: DataFrame, alias: str) -> DataFrame:
        return venues.select(
            "objectid", struct(*venues.drop("objectid").columns).alias(alias)
        )

    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    joined = pack_document(old, "old").join(
        pack_document(new, "new"), "objectid", "full"
    )
    return joined.where(~before.eqNullSafe(after)).withColumn("change", change_type)


def change_summary(diff: DataFrame) -> DataFrame:
    """Summarize the output of `changes` with the old and new name, business count and best tier."""
    fields = ("name", "business_count", "best_fit_category")
    comparison_cols = (
        col(version)[field].alias(f"{version}_{field}")
        for field in fields
        for version in ("old", "new")
    )
    return diff.select(
        "objectid",
        coalesce("new.bin", "old.bin").alias("bin"),
        "change",
        *comparison_cols,
    )


def compare_boundaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare business counts under two boundaries for each footprint that is a venue under either."""

    def select_counts(venues: DataFrame, alias: str) -> DataFrame:
        return venues.select("objectid", "bin", col("business_count").alias(alias))

    joined = select_counts(before, "businesses_before").join(
        select_counts(after, "businesses_after"), ["objectid", "bin"], "full"
    )
    change_type = when(col("businesses_before") == 0, "added").when(
        col("businesses_after") == 0, "removed"
    )
    return joined.fillna(0).withColumn("change", change_type.otherwise("kept"))


def with_outlines(venues: DataFrame, footprints: DataFrame) -> DataFrame:
    """Return each venue's web map properties, with its footprint as GeoJSON MultiPolygon `coordinates`."""

    def to_positions(ring: Column, _is_shell: Column) -> Column:
        return transform(ring, lambda point: array(point.x, point.y))

    coordinates = geometry.map_rings(
        geometry.orient_rings(col("geometry")), to_positions
    )
    joined = venues.join(footprints.select("objectid", "geometry"), "objectid")
    return joined.select(
        "objectid", *FEATURE_PROPERTIES, coordinates.alias("coordinates")
    )


def as_features(venue_outlines: DataFrame) -> DataFrame:
    """Convert the output of `with_outlines` to GeoJSON Features."""
    shape = struct(lit("MultiPolygon").alias("type"), "coordinates")
    return venue_outlines.select(
        lit("Feature").alias("type"),
        col("objectid").alias("id"),
        when(col("coordinates").isNotNull(), shape).alias("geometry"),
        struct(*FEATURE_PROPERTIES).alias("properties"),
    )
