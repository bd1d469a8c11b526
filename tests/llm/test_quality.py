"""Tests for text statistics, gradient-boosted trees and the quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_rows, table
from venuescout.llm import queries
from venuescout.llm.boosting import BoostingParams, Forest, fit_forest
from venuescout.llm.quality import drop_low_quality, fit_quality_model, quality_score
from venuescout.llm.text_statistics import statistics_matrix, text_statistics
from venuescout.llm.texts import Texts

LABELS_SCHEMA = "doc_id long, quality int"


def _make_mixed_quality_text(doc_id: int) -> str:
    text = generate_text(doc_id, 40 + doc_id % 200)
    return [
        text.upper().replace(" ", "!! "),
        text,
        text,
        "spam " * (40 + doc_id % 90),
        text,
        text,
    ][doc_id % 6]


def _arrays_equal(a: Forest, b: Forest) -> bool:
    return all(np.array_equal(left, right) for left, right in zip(a, b))


def test_statistics_match_hand_computed_values():
    texts = Texts.of([b"b c", b"A b c\nA b c\na b #1", b""])
    actual = {name: values[1] for name, values in text_statistics(texts).items()}
    expected = {
        "bytes": 18,
        "words": 9,
        "upper_case_share": 2 / 18,
        "clutter_share": 1 / 18,
        "mean_word_bytes": 10 / 9,
        "repeated_word_share": 5 / 9,
        "top_word_share": 2 / 9,
        "repeated_triple_share": 3 / 7,
        "mean_line_bytes": 6,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = [(text or "").encode() for _, text, _ in EDGE_CASE_ROWS]
    batch_stats = statistics_matrix(Texts.of(texts))
    assert np.isfinite(batch_stats).all() and not batch_stats[0].any()
    assert np.array_equal(
        batch_stats, np.vstack([statistics_matrix(Texts.of([text])) for text in texts])
    )


def test_forest_learns_feature_interaction_and_predict_matches_tree_traversal():
    features = np.random.default_rng(1).normal(size=(6_000, 5))
    labels = (features[:, 0] > 0.3) ^ (features[:, 3] > -0.5)
    forest = fit_forest(
        features[:5_000],
        labels[:5_000].astype(float),
        BoostingParams(trees=30, depth=3),
    )
    assert np.mean((forest.predict(features[5_000:]) >= 0.5) == labels[5_000:]) > 0.98
    for row in features[:20]:
        margin = forest.bias
        for feature, threshold, leaf_value in zip(*forest[1:]):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf_value[node - len(feature)]
        assert forest.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_quality_filter_generalizes_to_unlabelled_documents(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(doc_id, _make_mixed_quality_text(doc_id)) for doc_id in range(600)]
        )
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [
            (doc_id, int(doc_id % 3 != 0))
            for doc_id in [*range(400), *range(1_000, 9_000)]
        ],
    )
    model = fit_quality_model(docs_df, labels_df, sample_rows=150)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(doc_id,) for doc_id in range(600) if doc_id % 3]
    assert _arrays_equal(
        model,
        fit_quality_model(
            docs_df.repartition(3), labels_df.repartition(5), sample_rows=150
        ),
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = create_edge_case_documents(spark)
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (2, None), (None, 1), (7, 1), (8, 0), (9, 1), (9, 0), (9, 1), (77, 0)],
    )
    scores = collect_sorted_rows(
        docs_df,
        "text",
        quality_score(fit_quality_model(docs_df, with_conflicting_columns(labels_df))),
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_handles_empty_labels_or_documents(spark):
    docs_df = create_edge_case_documents(spark)
    empty_df = documents(spark, [])
    assert drop_low_quality(
        docs_df, fit_quality_model(docs_df, table(spark, LABELS_SCHEMA, []))
    ).count() == len(EDGE_CASE_ROWS)
    assert drop_low_quality(
        empty_df, fit_quality_model(empty_df, table(spark, LABELS_SCHEMA, [(1, 1)]))
    ).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    docs_df, labels_df = (
        queries.read_table(spark, sample.folder, name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    assert _arrays_equal(
        queries.fit_default_quality_model(docs_df, labels_df),
        queries.fit_default_quality_model(docs_df, flipped_df),
    )


def test_held_out_per_class_recall_on_sample_data(spark, sample):
    predictions = collect_by_key(
        queries.quality_scores(spark, sample.folder),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert len(predictions) == len(
        read_sample_rows(sample.folder, "documents", "doc_id")
    )
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1
        ) and predicted == (score >= 0.5)
    labels = [
        row
        for row in read_sample_rows(sample.folder, "labels", "doc_id", "quality")
        if predictions[row[0]][0]
    ]
    for target_class, min_recall in [(0, 0.75), (1, 0.97)]:
        assert (
            np.mean(
                [
                    predictions[doc_id][2] == target_class
                    for doc_id, label in labels
                    if label == target_class
                ]
            )
            >= min_recall
        )


def test_histogram_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(7)
    params = BoostingParams(trees=4, depth=3)
    features = rng.integers(12, size=(600, 4)).astype(float)
    labels = np.clip(
        (features[:, 0] > 4) * (features[:, 1] / 12)
        + (features[:, 2] == 3)
        + rng.normal(0, 0.1, 600),
        0,
        1,
    )
    margins = np.full(600, np.log((labels.sum() + 1) / (601 - labels.sum())))

    def compute_leaf_values(
        node_mask: np.ndarray, depth: int, gradients: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        def compute_gain(mask: np.ndarray) -> float:
            return (
                gradients[mask].sum() ** 2 / (hessians[mask].sum() + params.ridge) / 2
            )

        splits = [
            (node_mask & (values <= threshold), node_mask & (values > threshold))
            for values in features.T
            for threshold in range(12)
        ]
        best_split = max(splits, key=lambda split: sum(map(compute_gain, split)))
        if (
            depth
            and sum(map(compute_gain, best_split)) - compute_gain(node_mask)
            > params.least_gain
        ):
            return sum(
                compute_leaf_values(child_mask, depth - 1, gradients, hessians)
                for child_mask in best_split
            )
        return (
            node_mask
            * -gradients[node_mask].sum()
            / (hessians[node_mask].sum() + params.ridge)
        )

    for _ in range(params.trees):
        probs = 1 / (1 + np.exp(-margins))
        margins += params.learning_rate * compute_leaf_values(
            np.ones(600, bool), 3, probs - labels, probs * (1 - probs)
        )
    assert len(set(margins)) > 8
    assert fit_forest(features, labels, params).predict(features) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
