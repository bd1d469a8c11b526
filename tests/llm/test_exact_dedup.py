"""Tests for exact deduplication against a reference implementation that groups by full text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    folded,
    create_edge_case_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows, session_settings
from venuescout import settings
from venuescout.llm import queries
from venuescout.llm.exact_dedup import drop_duplicates, find_duplicates


def _expected_dedup_rows(rows: list[tuple], select_id, normalize) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normalize(text or "")].append(doc_id)
    results = []
    for text, doc_ids in groups.items():
        kept_id = select_id(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).digest()
        results += [
            (doc_id, kept_id, len(doc_ids), i == doc_ids.index(kept_id), digest)
            for i, doc_id in enumerate(doc_ids)
        ]
    return results


@pytest.mark.parametrize(
    ("keep", "choose", "fold_case"), [("smallest", min, False), ("largest", max, True)]
)
def test_handles_edge_case_rows(spark, keep, choose, fold_case):
    actual_df = find_duplicates(
        create_edge_case_documents(spark), keep=keep, fold_case=fold_case
    )
    assert_same_rows(
        actual_df,
        _expected_dedup_rows(EDGE_CASE_ROWS, choose, folded if fold_case else str),
    )


@pytest.mark.parametrize("fan_in", [2, 8])
def test_multi_pass_merge_handles_skewed_input(spark, as_if_large, fan_in):
    rng = random.Random(1)
    rows = [
        (i - 900, "hot" if i % 3 == 0 else f"text {rng.randrange(900)}")
        for i in range(3_000)
    ]
    with session_settings(
        spark, {settings.CHUNK_ROWS.name: "100", settings.ROWS_PER_TASK.name: "100"}
    ):
        assert_same_rows(
            find_duplicates(documents(spark, rows), fan_in=fan_in),
            _expected_dedup_rows(rows, min, str),
        )


def test_case_folding_is_ascii_only(spark):
    docs = documents(spark, enumerate(["Éa", "ÉA", "éa", "Éa ", "\u212a", "k"]))
    assert collect_sorted_rows(drop_duplicates(docs, fold_case=True), "doc_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_keeps_one_complete_row_per_text(spark, at_any_size):
    docs = create_edge_case_documents(spark)
    deduped_df = drop_duplicates(docs, keep="largest", fold_case=True)
    rows = collect_sorted_rows(deduped_df)
    assert deduped_df.columns == docs.columns and set(rows) <= set(
        collect_sorted_rows(docs)
    )
    assert Counter(folded(row[1]) for row in rows) == Counter(
        {folded(row[1]) for row in EDGE_CASE_ROWS}
    )
    assert Counter(row[0] for row in rows) == Counter(
        row[0] for row in _expected_dedup_rows(EDGE_CASE_ROWS, max, folded) if row[3]
    )


def test_handles_empty_input(spark):
    assert find_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("options", [{"keep": "first"}, {"fan_in": 3}, {"fan_in": 1}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        find_duplicates(documents(spark, []), **options)


def test_query_matches_sql_reference(spark, sample):
    expected = sample.database.sql(queries.EXACT_DUPLICATES_SQL)
    actual_df = queries.exact_duplicates(spark, sample.folder)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
