"""Tests that processing long texts in slices gives identical results with low memory usage. All texts are synthetic."""

from __future__ import annotations

import tracemalloc
from functools import partial
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from venuescout.llm import periodic_runs, suffix_array, texts
from venuescout.llm.periodic_runs import describe_runs
from venuescout.llm.simhash import fingerprint_texts
from venuescout.llm.text_statistics import statistics_matrix
from venuescout.llm.texts import Texts, iter_slices

TEXT_FRAGMENTS = [
    "a ",
    "a",
    "B\n",
    "b ",
    "é",
    "\n",
    " \t",
    "\x0b",
    "\xa0",
    "a b " * 4,
    "longer-than-sixteen-bytes",
]
ENCODED_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join).map(str.encode),
    min_size=1,
)
SLICE_BYTES = st.integers(1, 40)


def _patch_chunk_bytes(chunk_bytes: int):
    return patch.object(texts, "CHUNK_BYTES", chunk_bytes)


@settings(deadline=None, database=None)
@given(ENCODED_TEXTS, SLICE_BYTES)
def test_slices_reconstruct_text_and_preserve_word_boundaries(
    encoded_texts, slice_bytes
):
    with _patch_chunk_bytes(slice_bytes):
        slices = [
            text_slice[0] for text_slice in iter_slices(Texts.of(encoded_texts[:1]))
        ]
    assert b"".join(slices) == encoded_texts[0]
    assert [
        word for text_slice in slices for word in text_slice.split()
    ] == encoded_texts[0].split()


@settings(deadline=None, database=None, max_examples=300)
@given(ENCODED_TEXTS, SLICE_BYTES, st.integers(1, 5))
def test_results_are_independent_of_slice_size(encoded_texts, slice_bytes, num_words):
    def compute_results() -> list[list]:
        batch = Texts.of(encoded_texts)
        columns = (
            fingerprint_texts(batch, num_words),
            statistics_matrix(batch),
            *describe_runs(num_words, batch),
        )
        return [column.tolist() for column in columns]

    unsliced_results = compute_results()
    with _patch_chunk_bytes(slice_bytes):
        assert compute_results() == unsliced_results


@pytest.mark.parametrize(
    ("work", "bytes_per_word"),
    [
        (partial(fingerprint_texts, shingle_words=4), 2),
        (statistics_matrix, 20),
        (partial(describe_runs, 12), 45),
    ],
)
def test_peak_memory_is_bounded_for_long_text(monkeypatch, work, bytes_per_word):
    words = (
        np.random.default_rng(1)
        .choice(generate_text(1, 5_000).split(" "), 250_000)
        .tolist()
        * 4
    )
    text = Texts.of([" ".join(words).encode()])
    for module in (suffix_array, periodic_runs):
        monkeypatch.setattr(module, "STEP_ITEMS", 1 << 14)
    tracemalloc.start()
    try:
        with _patch_chunk_bytes(1 << 15):
            work(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < bytes_per_word * len(words)
