"""Detect consecutively repeated word sequences, such as those produced by looping generators and broken scrapers.

Every run ends in one *branching* square: two copies of its period, followed by a word that does not start a third.
These squares are found with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004), left-rotated to the
start of the run, and merged. A text of n words takes about n log n steps, regardless of how repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from venuescout.llm.suffix_array import STEP_ITEMS, SuffixArray, match_lengths
from venuescout.llm.texts import (
    Texts,
    split_by_length,
    doc_id,
    map_texts,
    sizes_to_offsets,
    parent_indices,
    iter_slices,
)
from venuescout.operators.batches import expand_ranges

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


def _find_branching_squares(index: SuffixArray) -> Iterator[np.ndarray]:
    """Yield the end and period of every branching square, in batches of two-row arrays.

    Suffixes i and i + d form one if their longest common prefix is exactly d symbols, so they lie in different
    children of an LCP interval of depth d. Scanning the smaller side suffices and visits each suffix at most log n times.
    """
    for depth, first, middle, stop in index.branchings():
        is_left_smaller = middle - first <= stop - middle
        small_start, small_stop, large_start, large_stop = np.where(
            is_left_smaller,
            [first, middle, middle, stop],
            [middle, stop, first, middle],
        )
        offsets = sizes_to_offsets(small_stop - small_start)
        for start in range(0, offsets[-1], STEP_ITEMS):
            # A batch may start and end within one side, since a side can cover half the text.
            batch_start, batch_stop = (
                np.clip(bound - offsets[:-1], 0, small_stop - small_start)
                for bound in (start, start + STEP_ITEMS)
            )
            branching, ranks = expand_ranges(
                small_start + batch_start, small_start + batch_stop
            )
            suffix = index.order[ranks]
            period = depth[branching]
            rank_start = large_start[branching]
            rank_stop = large_stop[branching]
            for partner in (suffix + period, suffix - period):
                rank = index.rank.take(partner, mode="clip")
                hits = np.flatnonzero((rank_start <= rank) & (rank < rank_stop))
                yield np.stack(
                    [
                        np.maximum(suffix[hits], partner[hits]) + period[hits],
                        period[hits],
                    ]
                )


def find_maximal_runs(symbols: np.ndarray) -> np.ndarray:
    """Return the start, length and smallest period of all runs of at least two periods, as an unsorted three-row array."""
    squares = np.hstack(
        [np.empty((2, 0), np.int64), *_find_branching_squares(SuffixArray.of(symbols))]
    )
    ends, periods = squares[:, np.lexsort(squares[::-1])]
    runs = [np.empty((3, 0), np.int64)]
    while len(ends):
        # Left-rotate the shortest square at each end position. Longer squares within its run only repeat its period.
        is_shortest = np.append(True, ends[1:] != ends[:-1])
        end = ends[is_shortest]
        period = periods[is_shortest]
        length = 2 * period + match_lengths(
            symbols, end - 2 * period - 1, end - period - 1, direction=-1
        )
        runs.append(np.stack([end - length, length, period]))
        is_pending = 2 * periods > length[np.cumsum(is_shortest) - 1]
        ends = ends[is_pending]
        periods = periods[is_pending]
    return np.hstack(runs)


def _split_words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat array of unnormalized words with each text's offset into it."""
    tokens = pc.ascii_split_whitespace(texts.to_arrow().view(pa.large_string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _encode_words(words: pa.Array, first: np.ndarray) -> np.ndarray:
    """Encode words as integer ids that are disjoint across texts, with a negative sentinel before and after each text."""
    encoded = words.dictionary_encode()
    word_ids = (
        parent_indices(first) * len(encoded.dictionary) + encoded.indices.to_numpy()
    )
    return np.insert(word_ids, first, -1 - np.arange(len(first)))


def _find_long_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    runs = find_maximal_runs(symbols)
    runs = runs[:, runs[1] >= min_length]
    return np.ascontiguousarray(runs[:, np.lexsort((runs[2], runs[0]))])


def _keep_mask(
    word_count: int, start: np.ndarray, length: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Return a boolean mask that excludes the words after the first period of each run."""
    open_runs = np.zeros(word_count + 1, np.int32)
    np.add.at(open_runs, start + period, 1)
    np.add.at(open_runs, start + length, -1)
    return np.cumsum(open_runs, out=open_runs)[:-1] == 0


def _join_words(words: pa.Array, first: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(first, words), pa.scalar(" ", pa.large_string())
    )


def _analyze_batch(
    min_length: int, texts: Texts
) -> tuple[pa.Array, pa.Array, pa.Array]:
    words, word_offsets = _split_words(texts)
    start, length, period = _find_long_runs(
        _encode_words(words, word_offsets), min_length
    )
    run_offsets = np.searchsorted(start, word_offsets + np.arange(len(word_offsets)))
    text_indices = parent_indices(run_offsets)
    start -= text_indices + 1
    runs = pa.StructArray.from_arrays(
        [start - word_offsets[text_indices], length, period], _RUN_FIELDS
    )
    keep_mask = _keep_mask(len(words), start, length, period)
    collapsed = _join_words(
        words.filter(keep_mask), sizes_to_offsets(keep_mask)[word_offsets]
    )
    return (
        pa.array(np.diff(word_offsets)),
        pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
        collapsed,
    )


def _encode_words_in_slices(text: Texts) -> np.ndarray:
    """Encode a single text like `_encode_words`, but slice by slice and with int32 ids."""
    encoded = pa.chunked_array(
        [
            _split_words(text_slice)[0].dictionary_encode()
            for text_slice in iter_slices(text)
        ]
    ).unify_dictionaries()
    return np.concatenate(
        [[-1], *(chunk.indices.to_numpy() for chunk in encoded.chunks), [-2]],
        dtype=np.int32,
    )


def _analyze_in_slices(
    min_length: int, text: Texts
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Analyze a single text, splitting it twice to avoid holding its words in memory during indexing."""
    symbols = _encode_words_in_slices(text)
    word_count, (start, length, period) = len(symbols) - 2, _find_long_runs(
        symbols, min_length
    )
    start -= 1
    keep_mask = _keep_mask(word_count, start, length, period)
    passages = [pa.array([], pa.large_string())]
    for words, _ in map(_split_words, iter_slices(text)):
        kept_words = words.filter(keep_mask[: len(words)])
        keep_mask = keep_mask[len(words) :]
        if len(kept_words):
            passages.append(_join_words(kept_words, [0, len(kept_words)]))
    runs = pa.StructArray.from_arrays([start, length, period], _RUN_FIELDS)
    collapsed = _join_words(pa.concat_arrays(passages), [0, len(passages) - 1])
    return (
        pa.array([word_count]),
        pa.ListArray.from_arrays([0, len(runs)], runs),
        collapsed,
    )


def describe_runs(min_length: int, texts: Texts) -> list[pa.Array]:
    """Return each text's word count, its runs of at least `min_length` words, and the text with those runs collapsed."""
    results = [
        (_analyze_in_slices if is_long else _analyze_batch)(min_length, batch)
        for batch, is_long in split_by_length(texts)
    ]
    return list(map(pa.concat_arrays, zip(*results)))


def find_periodic_runs(
    docs: DataFrame,
    min_length: int = 12,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs` sorted by start and period, and the `collapsed` text for each input row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run has a `start`, a `length` of at
    least `min_length` words and two periods, and a smallest `period`. Runs are maximal (no adjacent word extends them)
    and may overlap or nest. `collapsed` drops the words after each run's first period and joins the rest with single spaces.

    Null or blank texts have no words, no runs and an empty `collapsed`. Null and duplicate ids are passed through,
    extra columns are ignored, and empty input produces no rows. No shuffle is required. A period can span half the
    text, so each text is indexed in full, which uses about 65 bytes of task memory per word for long texts.
    """
    return map_texts(
        docs,
        text_column,
        [doc_id(id_column)],
        partial(describe_runs, min_length),
        _RESULT_SCHEMA,
    )
