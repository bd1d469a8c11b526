"""Test that every query with reference SQL matches the SQL result on the sample data and the synthetic town."""

from __future__ import annotations

from functools import partial

import pytest

from tests import town
from tests.support import SqlReferenceResults
from venuescout.queries import all_queries, statements
from venuescout.session import run_concurrently

# Computed doubles may differ in their last digits because the query and its reference SQL sum in different orders.
DEGREES, METERS = 1e-11, 1e-6
TOLERANCES = {
    "building_centroids": DEGREES,
    "landmark_centroids": DEGREES,
    "derived_buildings": DEGREES,
    "export_venues": DEGREES,
    "venue_json_scan": DEGREES,
    "snap_to_nearest_footprint": METERS,
    "footprint_measures": METERS,
    "duplicate_business_pairs": METERS,
    "venue_rollup": METERS,
}

QUERIES_WITH_REFERENCE_SQL = sorted(all_queries().keys() & statements.selects().keys())


@pytest.fixture(scope="module")
def odd_rows(spark, tmp_path_factory) -> SqlReferenceResults:
    folder = tmp_path_factory.mktemp("town")
    town.write_tables(folder)
    return SqlReferenceResults(folder)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample, odd_rows, name):
    def check(expected: SqlReferenceResults) -> None:
        expected.check(
            all_queries()[name](spark, expected.folder), name, TOLERANCES.get(name, 0.0)
        )

    assert sample[name].num_rows > 0
    run_concurrently(spark, partial(check, sample), partial(check, odd_rows))
