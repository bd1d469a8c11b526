"""Tests that sketches stay within their error bounds and models perform at least as well as simple baselines."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql.functions import (
    array_join,
    bit_count,
    count_distinct,
    grouping_id,
    lit,
    nullif,
)

from tests import brute_force, town
from tests.support import (
    SqlReferenceResults,
    assert_same_rows,
    collect_by_key,
    create_loaded_df,
    collect_sorted_rows,
    session_settings,
)
from venuescout import settings
from venuescout.functions.identifiers import BOROUGHS
from venuescout.learning import classify, heights
from venuescout.plans import licenses
from venuescout.queries import buildings
from venuescout.queries import licenses as license_queries
from venuescout.queries.tables import Tables
from venuescout.scratch import materialize
from venuescout.sources import layouts


@pytest.fixture(scope="module")
def large(data_dir) -> SqlReferenceResults:
    return SqlReferenceResults(data_dir / "sf0.1")


def test_holder_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, NULL, 'Queens') AS borough",
        "IF(id < 30, 'unheld', NULL) AS business_category",
        "IF(id < 30, ' ', string(id DIV 2)) AS business_unique_id",
    )
    group_cols = ["borough", "business_category"]
    holder_id = nullif("business_unique_id", lit(" "))
    exact_df = df.rollup(*group_cols).agg(
        bit_count(grouping_id()).alias("level"), count_distinct(holder_id).alias("n")
    )
    estimates = collect_sorted_rows(
        licenses.estimate_distinct_holders(df).drop("n_licenses")
    )
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.03))
        for row in collect_sorted_rows(exact_df, "level", *group_cols, "n")
    ]
    for variant_df in (df.union(df).repartition(5), df.coalesce(1)):
        assert (
            collect_sorted_rows(
                licenses.estimate_distinct_holders(variant_df).drop("n_licenses")
            )
            == estimates
        )


def test_holder_estimates_are_exact_on_sample_data(spark, sample):
    groups = defaultdict(list)
    columns = ("borough", "business_category", "business_unique_id")
    for borough, category, holder_id in sample.rows("loaded_licenses", *columns):
        for key in ((0, borough, category), (1, borough, None), (2, None, None)):
            groups[key].append(holder_id)
    expected = [
        (*key, len(ids), len({x for x in ids if x and x.strip(" ")}))
        for key, ids in groups.items()
    ]
    assert_same_rows(
        license_queries.approx_distinct_license_holders(spark, sample.folder), expected
    )


def test_height_quantiles_are_within_rank_error_bound(spark, large):
    groups = defaultdict(list)
    for bbl, year, height in large.rows(
        "loaded_footprints", "base_bbl", "construction_year", "height_roof"
    ):
        decade = (
            int(year) // 10 * 10 if year and len(year) == 4 and year.isdigit() else None
        )
        if height and height > 0:
            groups[BOROUGHS.get((bbl or "")[:1]), decade].append(height)
    rows = collect_sorted_rows(buildings.approx_height_quantiles(spark, large.folder))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        values = groups[row[:2]]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert (
                fmean(v < estimate for v in values) - 0.005
                <= quantile
                <= fmean(v <= estimate for v in values) + 0.005
            )


def _assert_no_worse_than_baseline(
    fit_baseline, rows: list[tuple], margin: float
) -> None:
    """Assert that test accuracy is at most `margin` below the baseline's.

    `rows` are (features, subset, label, predicted). `fit_baseline` trains a predictor on (features, label) pairs.
    """
    predict = fit_baseline(
        [(features, label) for features, subset, label, _ in rows if subset == "train"]
    )
    test_rows = [row for row in rows if row[1] == "test"]
    assert len(test_rows) >= 300
    assert {row[3] for row in rows} <= {row[2] for row in rows if row[1] == "train"}
    assert (
        fmean(row[3] == row[2] for row in test_rows)
        >= fmean(predict(row[0]) == row[2] for row in test_rows) - margin
    )


def test_sector_classifier_meets_baseline_and_saved_model_reproduces_predictions(
    spark, large, tmp_path
):
    examples_df = classify.build_sector_examples(Tables(spark, large.folder).certified)
    examples_df = examples_df.select(
        array_join("tokens", " ").alias("text"), "subset", "label", "tokens"
    )
    training_result = classify.learn(examples_df, str(tmp_path / "model"))
    rows = collect_sorted_rows(training_result.rows)
    _assert_no_worse_than_baseline(
        brute_force.naive_bayes, [row[:4] for row in rows], 0.01
    )
    assert training_result.test_measure == pytest.approx(
        fmean(row[2] == row[3] for row in rows if row[1] == "test")
    )
    assert_same_rows(classify.score(examples_df, str(tmp_path / "model")), rows)


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    test_row = {
        "account_number": "15",
        "business_description": "Paint",
        "naics_sector": "Arts",
    }
    train_row = {
        "account_number": None,
        "business_description": "Pipes",
        "naics_sector": "Trades",
    }
    for name, rows, expected in (
        ("none", [test_row], (None, None)),
        ("one", [test_row, train_row], ("Trades", 1.0)),
    ):
        examples_df = classify.build_sector_examples(
            create_loaded_df(spark, layouts.CERTIFIED_BUSINESSES, [*rows, {}])
        )
        training_result = classify.learn(examples_df, str(tmp_path / name))
        assert collect_sorted_rows(training_result.rows, "predicted", "confidence") == [
            expected
        ] * len(rows)

    non_training_rows = [
        {"objectid": "5", "the_geom": town.footprint_wkt(1), "height_roof": "9"},
        {"objectid": "1", "the_geom": "POLYGON EMPTY"},
    ]
    examples_df = heights.build_height_examples(
        create_loaded_df(spark, layouts.FOOTPRINTS, non_training_rows)
    )
    training_result = heights.learn(examples_df, str(tmp_path / "heights"))
    assert collect_sorted_rows(training_result.rows) == [
        ("1", "score", None, None, None),
        ("5", "test", 9.0, None, 9.0),
    ]


def test_model_stores_token_counts_and_matches_hand_computed_scores(
    spark, at_any_size, tmp_path
):
    examples = [
        ("1", "paint paint clay", "Arts"),
        ("2", "pipes", "Trades"),
        ("3", "paint pipes", "Trades"),
    ]
    examples += [("4", "Clay paint new", None)]
    rows = [
        dict(zip(["account_number", "business_description", "naics_sector"], row))
        for row in examples
    ]
    training_result = classify.learn(
        classify.build_sector_examples(
            create_loaded_df(spark, layouts.CERTIFIED_BUSINESSES, rows)
        ),
        str(tmp_path),
    )
    counts = collect_sorted_rows(classify.load(spark, str(tmp_path)).counts.dropna())
    assert counts == [
        ("clay", "Arts", 1),
        ("paint", "Arts", 2),
        ("paint", "Trades", 1),
        ("pipes", "Trades", 2),
    ]
    arts_score = 1 / 3 * 2 / 6 * 3 / 6
    trades_score = 2 / 3 * 1 / 6 * 2 / 6
    predictions = collect_by_key(
        training_result.rows, "account_number", "predicted", "confidence"
    )
    assert predictions["4"] == (
        "Arts",
        pytest.approx(arts_score / (arts_score + trades_score)),
    )


def test_multi_pass_predictions_match_single_pass(spark, tmp_path):
    tokens_expr = "IF(id < 60, array(string(id % 4), string(id % 5 + 4)), array('unseen')) AS tokens"
    examples_df = spark.range(61).selectExpr(
        "id", "string(id % 12) AS label", tokens_expr
    )
    model = classify.fit(examples_df.where("id < 60"), str(tmp_path))
    single_pass_rows = collect_sorted_rows(classify.predict(model, examples_df))
    with session_settings(spark, {settings.BROADCAST_LABELS.name: "4"}):
        multi_pass_rows = collect_sorted_rows(classify.predict(model, examples_df))
    assert multi_pass_rows == [
        (*row[:-1], pytest.approx(row[-1])) for row in single_pass_rows
    ]
    assert multi_pass_rows[-1][2:] == ("0", pytest.approx(1 / 12))
