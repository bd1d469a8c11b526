"""Streaming jobs for map data: the latest state of each place and the buildings that contain a candidate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_distinct,
    flatten,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from venuescout.jobs import merge
from venuescout.plans import buildings, businesses, places
from venuescout.plans.places import PLACE_KEY
from venuescout.scratch import materialize
from venuescout.sources.warehouse import Warehouse
from venuescout.streaming.runner import MicroBatch, maintain_table

CURRENT_PLACES = "current_places"
MATCHED_BUILDINGS = "matched_buildings"

_STATE_COLUMNS = ("name", "subcategory", "latitude", "longitude")


def _aggregate_by_place(sightings: DataFrame, count_expr: Column) -> DataFrame:
    """Aggregate raw or pre-aggregated sightings by place, using `count_expr` to compute `n_responses`."""
    summary = sightings.groupBy(*PLACE_KEY).agg(
        count_expr.alias("n_responses"),
        F.min("first_seen").alias("first_seen"),
        F.max(struct("sighting", *_STATE_COLUMNS)).alias("latest"),
    )
    last_seen = col("latest.sighting.fetched_at").alias("last_seen")
    return summary.select(
        *PLACE_KEY, "n_responses", "first_seen", last_seen, "latest.*"
    )


def maintain_current_places(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `current_places` with each place's latest sighting from the map service responses.

    The streaming state holds only the response IDs seen so far. Each batch is aggregated separately and merged
    with the existing rows for its places, so a late response is still counted but never overwrites a newer one.
    """

    def process_batch(batch: MicroBatch) -> None:
        sightings = merge.load_valid_sightings(warehouse, batch.rows).withColumns(
            {
                "subcategory": businesses.place_subcategory(),
                "first_seen": col("fetched_at"),
                "sighting": struct(*merge.SIGHTING_ORDER),
            }
        )
        batch_summary = _aggregate_by_place(sightings, count_distinct("response_id"))
        batch.store(
            _aggregate_by_place(
                batch.with_stored(batch_summary, PLACE_KEY), F.sum("n_responses")
            ),
            PLACE_KEY,
        )

    return maintain_table(
        responses.dropDuplicates(["response_id"]),
        warehouse,
        CURRENT_PLACES,
        process_batch,
        interval,
    )


def _aggregate_by_building(matches: DataFrame) -> DataFrame:
    """Aggregate matches by BIN. Each input row may be a single business or a previous aggregate."""
    subcategories = array_distinct(flatten(collect_set("subcategories")))
    return matches.groupBy("bin").agg(
        F.sum("n_businesses").alias("n_businesses"),
        F.min("best_fit_category").alias("best_fit_category"),
        sort_array(subcategories).alias("subcategories"),
    )


def maintain_matched_buildings(
    elements: DataFrame,
    footprints: DataFrame,
    boundary: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `matched_buildings` with the distinct candidates per BIN from a stream of map elements.

    The stream deduplicates candidates. Footprints are indexed at startup and joined to candidates inside each
    micro-batch, where the batch size is known, so a small batch can be broadcast to avoid shuffling the index.
    """
    subcategory = col("subcategory")
    index = buildings.build_footprint_index(buildings.footprints_with_bin(footprints))

    def process_batch(batch: MicroBatch) -> None:
        joined_df = buildings.join_to_footprints(
            batch.rows, index, ["source_id", "subcategory"]
        )
        matches = materialize(
            joined_df.select("bin", "source_id", subcategory).distinct()
        ).select(
            "bin",
            lit(1).alias("n_businesses"),
            businesses.fit_category(subcategory).alias("best_fit_category"),
            array(subcategory).alias("subcategories"),
        )
        batch.store(
            _aggregate_by_building(batch.with_stored(matches, ["bin"])), ["bin"]
        )

    listed_df = businesses.conform_places(places.flatten_elements(elements)).where(
        businesses.is_listed(subcategory)
    )
    candidates = businesses.inside(listed_df, boundary).select(
        "source_id", subcategory, "geometry"
    )
    return maintain_table(
        candidates.dropDuplicates(["source_id"]),
        warehouse,
        MATCHED_BUILDINGS,
        process_batch,
        interval,
    )
