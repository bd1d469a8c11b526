"""Contact lists per venue: deduplicated candidate businesses, with contact details merged across registries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from venuescout.functions.text import cleaned, normalize_phone
from venuescout.operators.skew import semi_join, skew_join
from venuescout.operators.tables import most_frequent, named
from venuescout.plans import matching
from venuescout.plans.matching import record_id
from venuescout.scratch import materialize


def _cleaned_contact_columns() -> dict[str, Column]:
    cleaned_columns = {
        name: cleaned(col(name))
        for name in ("name", "phone", "website", "address_street")
    }
    return cleaned_columns | {"phone": normalize_phone(col("phone"))}


def merge_contact_details(
    businesses: DataFrame, entity_mapping: DataFrame
) -> DataFrame:
    """Return the `name`, `phone`, `website` and `address_street` of each entity.

    `entity_mapping` maps each `record_id` to an `entity_id`. Each field takes the most frequent cleaned value among
    the entity's records, with ties broken by the smallest value. Duplicate rows of a record count once per value.
    Counts are pre-aggregated by value, so no single task has to collect all records of an entity.
    """
    contact_columns = _cleaned_contact_columns()
    entity_records = skew_join(
        businesses.withColumn("record_id", record_id()), entity_mapping, ["record_id"]
    )
    contacts = entity_records.select("entity_id", "record_id", *named(contact_columns))
    record_values = (
        contacts.unpivot(["entity_id", "record_id"], None, "detail", "value")
        .dropna()
        .distinct()
    )
    value_counts = record_values.groupBy("entity_id", "detail", "value").count()
    by_field = value_counts.withColumns(
        {name: when(col("detail") == name, col("value")) for name in contact_columns}
    )
    return by_field.groupBy("entity_id").agg(
        *(most_frequent(name, "count").alias(name) for name in contact_columns)
    )


def build_contact_list(tenancies: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return one row per `bin` and tenant `entity_id`, with its best `fit_category` and merged contact details.

    Details are merged from all records of the entity, regardless of category or location, and are null if no record
    has a value (see `merge_contact_details`). Businesses without an ID belong to no entity and are excluded.
    """
    entity_mapping = materialize(
        matching.entities(businesses).select("record_id", "entity_id")
    )
    tenants = skew_join(
        tenancies.select("bin", "fit_category", record_id().alias("record_id")),
        entity_mapping,
        ["record_id"],
    )
    venue_entities = materialize(
        tenants.groupBy("bin", "entity_id").agg(
            F.min("fit_category").alias("fit_category")
        )
    )
    contact_details = merge_contact_details(
        businesses, semi_join(entity_mapping, venue_entities, ["entity_id"])
    )
    return skew_join(venue_entities, contact_details, ["entity_id"], "left")
