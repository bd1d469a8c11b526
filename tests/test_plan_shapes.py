"""Test the physical plan properties that the core pipeline relies on to scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from tests.support import session_settings
from venuescout import catalog, settings
from venuescout.operators.skew import input_bytes
from venuescout.plans import buildings, businesses, reports, venues
from venuescout.queries.tables import Tables
from venuescout.sources.warehouse import Warehouse


def _plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", _plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def stored(spark, sample) -> Warehouse:
    return Tables(spark, sample.folder).new_warehouse(
        catalog.CANDIDATES, catalog.FOOTPRINTS, catalog.LANDMARKS
    )


def _build_venues(warehouse: Warehouse) -> DataFrame:
    return venues.build_documents_from_footprints(
        *map(warehouse.read, catalog.TABLES[catalog.BUILDINGS].inputs)
    )


def test_large_venue_tables_use_equi_joins_without_broadcasts_or_python_udfs(
    spark, stored
):
    with session_settings(spark, {settings.BROADCAST_INPUT_BYTES.name: "0"}):
        venues_df = _build_venues(stored)
    assert not [
        name
        for name in _get_plan_operators(venues_df)
        if re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", name)
    ]
    assert "BroadcastExchange" not in _get_plan_operators(
        venues_df.select("objectid", "business_count")
    )


def test_column_pruning_skips_list_aggregation_and_landmarks(stored):
    plan = _plan(
        _build_venues(stored).select(
            "objectid", "name", "best_fit_category", "latitude"
        )
    )
    assert "collect_list" not in plan and "historic_district" not in plan


def test_footprints_are_not_shuffled_when_few_bins_are_occupied(spark, stored):
    footprints_df, candidates_df, *enrichment_dfs = map(
        stored.read, catalog.TABLES[catalog.BUILDINGS].inputs
    )
    museums_df = candidates_df.where("subcategory = 'museum'")
    with session_settings(
        spark,
        {settings.BROADCAST_INPUT_BYTES.name: str(input_bytes(footprints_df) // 4)},
    ):
        occupied_df = buildings.occupied(footprints_df, museums_df, *enrichment_dfs)
    assert (
        "Exchange" not in _get_plan_operators(occupied_df) and not occupied_df.isEmpty()
    )


def test_clipping_pushes_down_filters_and_shuffles_only_the_boundary(
    spark, sample, stored
):
    conformed_df = businesses.conform_all(*map(stored.read, catalog.REGISTRIES))
    candidates_df = businesses.candidates(
        conformed_df, Tables(spark, sample.folder).boundary
    )
    assert _get_plan_operators(candidates_df).count("Exchange") == 1
    assert "In(license_type, [" in _plan(
        candidates_df
    ) and "expiration_date" not in _plan(candidates_df)


def test_review_sample_applies_partial_window_limit_before_shuffle(stored):
    assert re.search(
        r"row_number\(\), 20, Partial",
        _plan(reports.review_sample(_build_venues(stored))),
    )


def test_geometry_is_parsed_once_with_multiple_predicates(spark, sample):
    footprints_df = Tables(spark, sample.folder).footprints.where(
        "size(geometry) > 1 AND geometry[0][0][0].x < 0"
    )
    assert _plan(footprints_df).count("regexp_extract_all") == 1
