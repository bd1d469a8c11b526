"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    folded,
    create_edge_case_documents,
    split_words,
)
from tests.support import collect_sorted_rows
from venuescout.llm import queries
from venuescout.llm.quality import quality_score
from venuescout.llm.simhash import find_near_duplicates
from venuescout.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)
LABELLED_INPUTS = ("documents", "labels")


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample, name):
    docs_df = create_edge_case_documents(spark)
    result_df = materialize(STAGES[name](spark, docs_df, sample.folder))
    if name == "byte_pair_encoding":
        assert result_df.count() == len(EDGE_CASE_ROWS)
    else:
        assert result_df.dtypes == docs_df.dtypes and not result_df.isEmpty()
    assert materialize(
        STAGES[name](spark, documents(spark, []), sample.folder)
    ).isEmpty()


def test_first_four_stages_retain_expected_edge_case_rows(spark, sample):
    def run_stage(name: str) -> Counter:
        return Counter(
            collect_sorted_rows(
                STAGES[name](spark, create_edge_case_documents(spark), sample.folder),
                "doc_id",
                "text",
            )
        )

    def get_expected_rows(*indices: int) -> Counter:
        return Counter(EDGE_CASE_ROWS[index][:2] for index in indices)

    model = queries.fit_default_quality_model(
        *(queries.read_table(spark, sample.folder, name) for name in LABELLED_INPUTS)
    )
    scores = collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS), "doc_id", "text", quality_score(model)
    )
    assert run_stage("quality_classifier") == Counter(
        (doc_id, text) for doc_id, text, score in scores if score >= 0.5
    )
    assert run_stage("exact_dedup") == get_expected_rows(
        1, 2, 4, 5, 6, 7, 8, 10, 12, 16
    )
    assert run_stage("simhash_near_dedup") == get_expected_rows(
        0, 3, 5, 6, 7, 8, 10, 12, 15
    )
    mixed = run_stage("source_mixing")
    assert all(
        any(
            doc_id == input_id and passage in (text or "")
            for input_id, text, _ in EDGE_CASE_ROWS
        )
        for doc_id, passage in mixed
    )
    assert sum(len(split_words(text)) for _, text in mixed.elements()) == sum(
        len(split_words(row[1])) for row in EDGE_CASE_ROWS
    )


def test_pipeline_applies_every_stage_end_to_end(spark, sample):
    stage_dfs = [queries.read_table(spark, sample.folder, "documents")]
    for stage in list(STAGES.values())[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample.folder)))
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text", "n_chars") for df in stage_dfs
    )
    assert set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped)

    high_quality_df = queries.quality_scores(spark, sample.folder).where(
        "predicted = 1"
    )
    assert [row[:1] for row in filtered] == collect_sorted_rows(
        high_quality_df, "doc_id"
    )
    assert [row[0] for row in exact_deduped] == sorted(
        {folded(text): doc_id for doc_id, text, _ in filtered}.values()
    )
    assert [row[:1] for row in near_deduped] == collect_sorted_rows(
        find_near_duplicates(stage_dfs[2]).select("component_id").distinct()
    )

    word_counts = Counter()
    for doc_id, text, n_chars in mixed:
        assert n_chars == len(text)
        word_counts[doc_id] += len(split_words(text))
    assert word_counts == Counter(
        dict(
            collect_sorted_rows(
                queries.build_default_mix(stage_dfs[3]).usage(), "doc_id", "taken"
            )
        )
    )

    tokens_df = corpus_pipeline.run(spark, sample.folder).select(
        "doc_id", "decoded_sha256"
    )
    assert collect_sorted_rows(tokens_df) == sorted(
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text, _ in mixed
    )
    expected_order = [
        row.doc_id
        for row in queries.build_default_mix(stage_dfs[3]).documents().collect()
    ]
    out_of_order_pairs = set(pairwise(row.doc_id for row in tokens_df.collect())) - set(
        pairwise(expected_order)
    )
    assert len(out_of_order_pairs) < len(stage_dfs[4].inputFiles())
