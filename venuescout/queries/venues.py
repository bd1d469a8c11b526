"""Venue publishing, reporting and planning queries."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from venuescout import catalog
from venuescout.jobs import incremental, publish, refresh
from venuescout.operators.skew import semi_join
from venuescout.operators.tables import union_all
from venuescout.plans import addresses, buildings, planning, reports, venues
from venuescout.queries.tables import Tables
from venuescout.scratch import materialize, scratch_folder
from venuescout.sources import osm
from venuescout.sources.layouts import LICENSE_UPDATES


def businesses_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Return each building's candidates in deterministic order, with its best tier and top-ranked name."""
    return venues.nest_businesses(Tables(spark, folder).tenancies())


def export_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and publish one JSON document per building that contains a candidate."""
    warehouse = Tables(spark, folder).new_warehouse(*publish.VENUE_TABLES)
    return publish.export_venues(warehouse, scratch_folder(spark, "venues"))


def publish_site_file(
    spark: SparkSession, folder: str, earlier_boundary: str = "60_minute.geojson"
) -> DataFrame:
    """Simulate a series of releases of the website file and return its contents after each `stage`.

    The 'first' release uses `earlier_boundary`. The next uses the current boundary and is 'stopped' just before it
    goes live, which must leave the published file unchanged. That release is then 'restarted'.
    """
    tables = Tables(spark, folder)
    site_dir = scratch_folder(spark, "site")
    warehouse = tables.new_warehouse(*publish.VENUE_TABLES, boundary=earlier_boundary)

    def snapshot_site(stage: str) -> DataFrame:
        documents = venues.overview(
            publish.read_venues(spark, f"{site_dir}/{publish.SITE_FILE}")
        )
        return materialize(documents.select(lit(stage).alias("stage"), "*"))

    publish.release_site(warehouse, site_dir)
    first_snapshot = snapshot_site("first")
    refresh.rebuild(tables.inputs, warehouse, catalog.CANDIDATES).checked()
    with suppress(publish.ReleaseRejectedError):
        publish.release_site(warehouse, site_dir, approve=lambda staged: False)
    stopped_snapshot = snapshot_site("stopped")
    publish.release_site(warehouse, site_dir)
    return union_all([first_snapshot, stopped_snapshot, snapshot_site("restarted")])


def venue_contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an outreach list of each venue's candidates, with contact details merged from all registries."""
    tables = Tables(spark, folder)
    return publish.write_contacts(
        tables.tenancies(), tables.businesses, scratch_folder(spark, "contacts")
    )


def venue_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each venue footprint the most common street address among all businesses inside it."""
    tables = Tables(spark, folder)
    footprints, candidates = tables.footprints_and_candidates()
    venue_footprints = semi_join(
        footprints,
        materialize(buildings.occupied_bins(footprints, candidates)),
        ["bin"],
    )
    return addresses.building_addresses(venue_footprints, tables.businesses)


def venue_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the venues and read the files back as one row per venue and business."""
    export_dir = scratch_folder(spark, "venues")
    publish.write_venues(materialize(Tables(spark, folder).venues), export_dir)
    return venues.business_listing(publish.read_venues(spark, export_dir))


def export_venues_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the venues with their footprint geometries as GeoJSON features."""
    tables = Tables(spark, folder)
    return publish.write_features(
        tables.venues, tables.outlines(), scratch_folder(spark, "features")
    )


def rebuild_for_new_boundary(
    spark: SparkSession, folder: str, boundary: str = "60_minute.geojson"
) -> DataFrame:
    """Rebuild the downstream tables for a new travel boundary and report the effect on each building."""
    tables = Tables(spark, folder)
    warehouse = tables.new_warehouse(*publish.VENUE_TABLES)
    previous_venues = publish.get_stored_venues(warehouse)
    refresh.rebuild(
        replace(tables.inputs, boundary=boundary), warehouse, catalog.CANDIDATES
    ).checked()
    return venues.compare_boundaries(
        previous_venues, publish.get_stored_venues(warehouse)
    )


def incremental_venue_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate license and OSM updates to the stored venues and list the documents that changed."""
    tables = Tables(spark, folder)
    changes = incremental.apply_updates(
        tables.new_warehouse(catalog.VENUES),
        tables.boundary,
        tables[LICENSE_UPDATES.source],
        tables[osm.RESPONSES_SOURCE],
        scratch_folder(spark, "venue-changes"),
    )
    return venues.change_summary(changes)


def venue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate venues by borough, best tier and landmark status, with all subtotals."""
    return reports.venue_rollup(Tables(spark, folder).venues)


def top_venues_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 highest-ranked venues in each borough."""
    tables = Tables(spark, folder)
    return reports.top_venues(tables.venues, *tables.footprints_and_candidates())


def venue_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 20 venues per borough and tier for manual review."""
    return reports.review_sample(Tables(spark, folder).venues)


def venue_travel_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest travel-time band that contains each venue."""
    tables = Tables(spark, folder)
    return reports.travel_bands(tables.venues, tables.all_boundaries)


def nearest_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Find each venue's five nearest neighbors in other buildings, for multi-site shows."""
    return planning.nearest_venues(Tables(spark, folder).venues)


def businesses_near_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Count the businesses within 150 meters of each venue."""
    tables = Tables(spark, folder)
    return planning.count_nearby_businesses(tables.venues, tables.businesses)


def venue_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find dense, walkable clusters of venues that could host a joint event."""
    return planning.clusters(Tables(spark, folder).venues)


def art_walk_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find the venues reachable by short walks from a gallery or museum."""
    tables = Tables(spark, folder)
    return planning.art_walks(
        tables.venues, planning.anchor_bins(*tables.footprints_and_candidates())
    )


def pick_exhibition_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Select ten venues to maximize their combined coverage of candidates within a short walk."""
    tables = Tables(spark, folder)
    sites = tables.venues
    _, candidates = tables.footprints_and_candidates()
    return planning.select_exhibition_sites(sites, candidates)


def venue_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster venues into eight compact territories, each with a hub for outreach and delivery."""
    return planning.territories(Tables(spark, folder).venues)
