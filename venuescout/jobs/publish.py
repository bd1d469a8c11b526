"""Publish venues (JSON, GeoJSON), businesses and contacts (CSV), and read published venues back."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from venuescout import catalog
from venuescout.jobs import indexes
from venuescout.jobs.quarantine import InvalidValuesError
from venuescout.jobs.refresh import refresh
from venuescout.operators.tables import create_small_dataframe
from venuescout.plans import businesses, contacts, metrics, venues
from venuescout.scratch import materialize
from venuescout.sources import exports, geojson, releases
from venuescout.sources.inputs import BOUNDARY, Inputs
from venuescout.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Tables to refresh before publishing venues, so that buildings and their tenant lists share one spatial join.
VENUE_TABLES = (catalog.TENANCIES, catalog.BUILDINGS)

# The file that the website loads venues from.
SITE_FILE = "derived-buildings.json"


class ReconciliationError(RuntimeError):
    """Raised when the published files do not match the warehouse."""


class ReleaseRejectedError(RuntimeError):
    """Raised when a staged release is not approved. The previous file stays live."""


def to_published_schema(documents: DataFrame) -> DataFrame:
    """Rename document fields to the camelCase names that downstream consumers expect."""
    return exports.with_field_names(
        documents, exports.camel_case_type(documents.schema)
    )


def write_venues(documents: DataFrame, output_dir: str) -> None:
    """Overwrite `output_dir` with JSON arrays of venue documents."""
    exports.write_json_arrays(
        to_published_schema(documents.drop("objectid")), output_dir
    )


def read_venues(spark: SparkSession, path: str) -> DataFrame:
    """Read an export directory or site file and restore the internal column names. Fails on malformed files."""
    schema = StructType.fromDDL(venues.DOCUMENT_SCHEMA)
    published_df = exports.read_json_arrays(
        spark, path, exports.camel_case_type(schema)
    )
    return exports.with_field_names(published_df, schema)


def _find_stored_tenancies(warehouse: Warehouse) -> DataFrame:
    if current_indexes := indexes.open_current(warehouse, [catalog.TENANCIES]):
        return current_indexes[catalog.TENANCIES]
    return venues.find_tenancies(
        warehouse.read(catalog.BUILDINGS), warehouse.read(catalog.CANDIDATES)
    )


def get_stored_venues(warehouse: Warehouse) -> DataFrame:
    """Build venue documents from the stored buildings."""
    buildings = warehouse.read(catalog.BUILDINGS)
    candidates = warehouse.read(catalog.CANDIDATES)
    return venues.from_buildings(
        buildings, candidates, _find_stored_tenancies(warehouse)
    )


def _require_boundary(warehouse: Warehouse) -> None:
    """Raise if the boundary was malformed, to avoid publishing an incorrectly empty export."""
    if (
        name := warehouse.notes(catalog.CANDIDATES)
        .get(BOUNDARY, {})
        .get(geojson.MALFORMED_BOUNDARY)
    ):
        raise InvalidValuesError(
            f"{name} is not well-formed GeoJSON, so the earlier export stays"
        )


def _get_venues_with_metrics(warehouse: Warehouse) -> tuple[DataFrame, dict[str, int]]:
    _require_boundary(warehouse)
    documents, get_metrics = metrics.documents().watching(get_stored_venues(warehouse))
    return materialize(documents), get_metrics()[0]


def export_venues(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Publish and return one document per stored occupied building. Does not modify the warehouse."""
    documents, counts = _get_venues_with_metrics(warehouse)
    write_venues(documents, output_dir)
    logger.info("published to %s: %s", output_dir, counts)
    return documents


def release_site(
    warehouse: Warehouse, site: str, approve: Callable[[str], bool] | None = None
) -> dict[str, int]:
    """Replace `SITE_FILE` in the site directory with one JSON array of all venue documents, and return their counts.

    The staged file's row count is verified before it goes live. `approve` receives its path for custom validation.
    """
    documents, counts = _get_venues_with_metrics(warehouse)
    with releases.replacing_file(warehouse.spark, site, SITE_FILE) as staging_path:
        exports.write_json_file(
            to_published_schema(documents.drop("objectid")), staging_path
        )
        if (
            written_count := read_venues(warehouse.spark, staging_path).count()
        ) != counts["num_venues"]:
            raise ReconciliationError(
                f"The draft of {SITE_FILE} holds {written_count} of {counts['num_venues']} venues"
            )
        if approve and not approve(staging_path):
            raise ReleaseRejectedError(f"The draft of {SITE_FILE} was not approved")
    logger.info("released to %s: %s", site, counts)
    return counts


def write_contacts(
    tenancies: DataFrame, conformed_df: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite `output_dir` with CSV files of the businesses to contact in each venue, and return those rows."""
    contacts_df = materialize(contacts.build_contact_list(tenancies, conformed_df))
    exports.write_csv(contacts_df, output_dir)
    return contacts_df


def export_contacts(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Run `write_contacts` on the stored buildings and registries."""
    _require_boundary(warehouse)
    conformed_df = businesses.conform_all(*map(warehouse.read, catalog.REGISTRIES))
    return write_contacts(_find_stored_tenancies(warehouse), conformed_df, output_dir)


def write_features(
    documents: DataFrame, footprints: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite `output_dir` with newline-delimited GeoJSON, one Feature per venue, and return the underlying rows."""
    venues_with_outlines = materialize(venues.with_outlines(documents, footprints))
    exports.write_json_lines(venues.as_features(venues_with_outlines), output_dir)
    return venues_with_outlines


def export_features(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Run `write_features` on the stored occupied buildings."""
    _require_boundary(warehouse)
    return write_features(
        get_stored_venues(warehouse), warehouse.read(catalog.BUILDINGS), output_dir
    )


def write_business_points(conformed_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with CSV files of all businesses and their WKT points, and return those rows."""
    points_df = businesses.as_wkt_points(conformed_df)
    exports.write_csv(points_df, output_dir)
    return points_df


def export_business_points(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Run `write_business_points` on the stored registries."""
    return write_business_points(
        businesses.conform_all(*map(warehouse.read, catalog.REGISTRIES)), output_dir
    )


def publish(
    inputs: Inputs, warehouse: Warehouse, output_dir: str, strict: bool = False
) -> DataFrame:
    """Run the pipeline from raw inputs to published JSON, read it back, and return a one-row reconciliation report."""
    run = refresh(
        inputs, warehouse, catalog.with_upstream(VENUE_TABLES), strict
    ).checked()
    export_venues(warehouse, output_dir)
    published_df = read_venues(warehouse.spark, output_dir)
    counts, _ = metrics.documents().over(published_df)
    expected_count = run.outcomes[catalog.BUILDINGS].counts["num_buildings"]
    if counts["num_venues"] != expected_count:
        raise ReconciliationError(
            f"{output_dir} holds {counts['num_venues']} venues for {expected_count} buildings"
        )
    report = {
        "num_buildings": expected_count,
        **run.indexes[catalog.TENANCIES].counts,
        **counts,
    }
    return create_small_dataframe(
        warehouse.spark,
        [list(report.values())],
        ", ".join(f"{name} bigint" for name in report),
    )
