"""Tests for periodic run detection against a brute-force search over all periods. All texts are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
from collections.abc import Sequence

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_by_key
from venuescout.llm import periodic_runs, queries, suffix_array
from venuescout.llm.periodic_runs import find_periodic_runs, find_maximal_runs
from venuescout.llm.suffix_array import SuffixArray
from venuescout.llm.texts import BATCH_BYTES_SETTING


def reference_runs(words: Sequence, min_length: int = 12) -> list[tuple[int, int, int]]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        for index in np.flatnonzero(lengths >= max(min_length, 2 * period)):
            periods.setdefault((int(starts[index]), int(lengths[index])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_result(text: str | None) -> tuple[int, list, str]:
    words = split_words(text)
    runs = reference_runs(words)
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(
            word for index, word in enumerate(words) if index not in dropped_indices
        ),
    )


def reference_report(text: str | None) -> tuple:
    _, runs, collapsed = reference_result(text)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(value.encode()).hexdigest()
        for value in (serialized_runs, collapsed)
    )
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if longest else [None] * 4),
        *digests,
    )


def detect_runs(symbols: Sequence[int]) -> list[tuple[int, int, int]]:
    runs = find_maximal_runs(np.array([-1, *symbols, -2]))
    return sorted(
        ((start - 1, length, period) for start, length, period in runs.T.tolist()),
        key=lambda run: run[::2],
    )


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(max_examples=300, deadline=None)
def test_suffix_array_matches_sorted_suffixes(symbols):
    text = [-1, *symbols, -2]
    index = SuffixArray.of(np.array(text))
    order = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert (index.order.tolist(), index.common.tolist()) == (order, [0, *lcp_lengths])
    assert index.rank[index.order].tolist() == list(range(len(text)))


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6)),
        max_size=8,
    )
)
@settings(max_examples=500, deadline=None)
def test_runs_match_brute_force(segments):
    symbols = [symbol for pattern, repeats in segments for symbol in pattern * repeats]
    assert detect_runs(symbols) == reference_runs(symbols, 2)


@pytest.mark.parametrize("step_items", [3, 64, 1 << 20])
def test_fibonacci_word_runs_are_independent_of_step_size(monkeypatch, step_items):
    for module in (suffix_array, periodic_runs):
        monkeypatch.setattr(module, "STEP_ITEMS", step_items)
    symbols = fibonacci_word(1_000)
    assert detect_runs(symbols) == reference_runs(symbols, 2)


def test_runs_nest_and_overlap_but_do_not_cross_documents(spark):
    pattern = "la " * 12 + "oh "
    rows = enumerate(
        [
            f"so {pattern * 2}",
            "la " * 11,
            "la",
            "La la " * 6,
            "a\tb\r\nc\x0bd  e\x0cf " * 2 + "a",
        ],
        1,
    )
    assert collect_by_key(
        find_periodic_runs(documents(spark, rows).coalesce(1)),
        "doc_id",
        "runs",
        "collapsed",
    ) == {
        1: ([(1, 12, 1), (1, 26, 13), (14, 12, 1)], "so la oh"),
        2: ([], " ".join(["la"] * 11)),
        3: ([], "la"),
        4: ([(0, 12, 2)], "La la"),
        5: ([(0, 13, 6)], "a b c d e f"),
    }


def test_very_long_runs_and_periods_are_not_truncated(spark):
    pattern = " ".join(map(str, range(400_000)))
    rows = [(1, "again " * 1_000_000), (2, f"start {pattern} {pattern} end")]
    assert collect_by_key(
        find_periodic_runs(documents(spark, rows)), "doc_id", "runs", "collapsed"
    ) == {
        1: ([(0, 1_000_000, 1)], "again"),
        2: ([(1, 800_000, 400_000)], f"start {pattern} end"),
    }


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    repetitive_rows = [
        (doc_id, " ".join(rng.choices(["é\xa0", "é", "\x1c"], [8, 8, 1], k=600)), "a")
        for doc_id in range(20, 30)
    ]
    rows = (
        [row for row in EDGE_CASE_ROWS if row[0] != 7]
        + repetitive_rows
        + [(7, f"{generate_text(1, 900)} " * 3, "a")]
    )
    result_df = find_periodic_runs(
        with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
            "spans", "runs"
        )
    )
    assert_same_rows(
        result_df, [(doc_id, *reference_result(text)) for doc_id, text, _ in rows]
    )
    assert find_periodic_runs(documents(spark, [])).isEmpty()


def test_report_selects_earliest_longest_run(spark, data_dir):
    rows = [
        (-1, "a " * 12 + "b c " * 6),
        (-2, None),
        *read_sample_rows(data_dir / "sf0.001", "documents", "doc_id", "text"),
    ]
    report_df = queries.build_default_run_report(documents(spark, rows))
    assert report_df.columns[1:6] == [
        "n_runs",
        "start",
        "length",
        "period",
        "exponent_milli",
    ]
    assert collect_by_key(report_df, "doc_id", *report_df.columns[1:6])[-1] == (
        2,
        0,
        12,
        1,
        12_000,
    )
    assert_same_rows(
        report_df, [(doc_id, *reference_report(text)) for doc_id, text in rows]
    )


def test_find_periodic_runs_preserves_session_config(spark):
    session = spark.newSession()
    session.conf.unset(BATCH_BYTES_SETTING)
    original_conf = session.conf.getAll
    find_periodic_runs(documents(session, [(1, "one")])).collect()
    assert session.conf.getAll == original_conf
