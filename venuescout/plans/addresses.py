"""Street address matching: geocode corporations, assign addresses to buildings and detect mail drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from venuescout.functions.arrays import evaluate_once
from venuescout.functions.sphere import is_origin
from venuescout.functions.text import is_populated, street_key, zip_key
from venuescout.operators.skew import materialize_lookup, skew_join
from venuescout.operators.tables import most_frequent
from venuescout.plans import buildings
from venuescout.plans.businesses import street_address
from venuescout.scratch import materialize


def with_address(df: DataFrame, street: Column, zip_code: Column) -> DataFrame:
    """Add `address`, a normalized (street, zip) struct that matches across spelling variants."""
    address = struct(street_key(street).alias("street"), zip_key(zip_code).alias("zip"))
    return df.withColumn("address", evaluate_once(address))


def _with_complete_address(
    df: DataFrame, street: Column, zip_code: Column
) -> DataFrame:
    return with_address(df, street, zip_code).where(
        "address.street IS NOT NULL AND address.zip IS NOT NULL"
    )


def address_points(businesses: DataFrame) -> DataFrame:
    """Return the most frequent `point` for each `address` among geocoded businesses."""
    point = col("geometry")
    geocoded = _with_complete_address(
        businesses.where(~is_origin(point)), col("address_street"), col("address_zip")
    )
    point_counts = geocoded.groupBy("address", point).count()
    return point_counts.groupBy("address").agg(
        F.min(struct(-col("count"), point)).geometry.alias("point")
    )


def geocode(corporations: DataFrame, businesses: DataFrame) -> DataFrame:
    """Geocode each corporation by its business address, falling back to its service-of-process address."""
    address_lookup = materialize(address_points(businesses))
    df = corporations
    for prefix in ("location", "dos_process"):
        df = with_address(df, col(f"{prefix}_address_1"), col(f"{prefix}_zip"))
        df = skew_join(
            df, address_lookup.withColumnRenamed("point", prefix), ["address"], "left"
        )
    location_point = col("location")
    process_point = col("dos_process")
    point = coalesce(location_point, process_point)
    matched_on = when(location_point.isNotNull(), "location").when(
        process_point.isNotNull(), "process"
    )
    return df.select(
        "dos_id",
        "entity_name",
        matched_on.alias("matched_on"),
        point.x.alias("longitude"),
        point.y.alias("latitude"),
    )


def _count_address_votes(businesses: DataFrame) -> DataFrame:
    """Count records per point (`geometry`) and `address`.

    Only records with multiple (point, address) pairs keep their key, in `voter`, so they can be deduplicated per
    footprint. The rest, possibly thousands per pair, are aggregated into one row before the spatial join.
    """
    valid_records = businesses.where("source_id IS NOT NULL AND geometry IS NOT NULL")
    normalized = _with_complete_address(
        valid_records, col("address_street"), col("address_zip")
    )
    locations = materialize(
        normalized.selectExpr(
            "struct(source, source_id) AS record", "geometry", "address"
        ).distinct()
    )
    duplicate_keys = (
        locations.groupBy("record")
        .count()
        .where("count > 1")
        .select("record", col("record").alias("voter"))
    )
    tagged = skew_join(
        locations, materialize_lookup(duplicate_keys, locations), ["record"], "left"
    )
    return tagged.groupBy("geometry", "address", "voter").count()


def building_addresses(footprints: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each footprint's `objectid` and `bin` with the most frequent `street` and `zip` of the records inside it.

    A record counts once per distinct address in a footprint. Ties go to the smallest street, then ZIP code.
    `n_votes` counts the records with the selected address, `n_records` all distinct records and `n_addresses` all
    distinct addresses. All three are 0 if no records match.
    """
    matches = buildings.join_to_footprints(
        materialize(_count_address_votes(businesses)),
        footprints,
        ["address", "voter", "count"],
    )
    matches = materialize(matches.drop("point", "bin"))
    record_count = (
        when(col("voter").isNull(), F.sum("count")).otherwise(1).alias("records")
    )
    address_records = matches.groupBy("objectid", "address", "voter").agg(record_count)
    address_counts = address_records.groupBy("objectid", "address").agg(
        F.sum("records").alias("votes")
    )
    top_addresses = address_counts.groupBy("objectid").agg(
        most_frequent("address", "votes").alias("address"),
        F.max("votes").alias("n_votes"),
        count("*").alias("n_addresses"),
    )
    footprint_records = matches.groupBy("objectid", "voter").agg(record_count)
    record_totals = footprint_records.groupBy("objectid").agg(
        F.sum("records").alias("n_records")
    )
    result = footprints.select("objectid", "bin").join(
        top_addresses.join(record_totals, "objectid"), "objectid", "left"
    )
    return result.select(
        "objectid", "bin", "address.*", "n_votes", "n_records", "n_addresses"
    ).fillna(0)


def find_shared_addresses(
    corporations: DataFrame, licenses: DataFrame, min_registrants: int = 20
) -> DataFrame:
    """Return addresses shared by at least `min_registrants` distinct corporations and license holders."""

    def select_registrants(
        df: DataFrame, id_col: str, street: Column, zip_col: str, is_corporation: bool
    ) -> DataFrame:
        normalized = _with_complete_address(
            df.where(is_populated(col(id_col))), street, col(zip_col)
        )
        return normalized.select(
            "address.*",
            col(id_col).alias("id"),
            lit(is_corporation).alias("is_corporation"),
        )

    corporate_registrants = select_registrants(
        corporations, "dos_id", col("dos_process_address_1"), "dos_process_zip", True
    )
    street = street_address("building_number", "street1")
    license_holders = select_registrants(
        licenses, "business_unique_id", street, "zip_code", False
    )
    return (
        corporate_registrants.unionByName(license_holders)
        .distinct()
        .groupBy("street", "zip")
        .agg(
            count_if("is_corporation").alias("n_corporations"),
            count_if(~col("is_corporation")).alias("n_license_holders"),
        )
        .where(col("n_corporations") + col("n_license_holders") >= min_registrants)
    )
