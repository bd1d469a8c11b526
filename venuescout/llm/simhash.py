"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from venuescout.llm.hamming_trie import build_hamming_edges
from venuescout.llm.rows import ROW_KEY, filter_kept_documents, row_key
from venuescout.llm.texts import (
    Texts,
    Words,
    split_by_length,
    doc_id,
    map_texts,
    iter_slices,
    split_words,
)
from venuescout.operators.batches import expand_ranges
from venuescout.operators.graph import connected_components
from venuescout.operators.skew import skew_join
from venuescout.scratch import materialize

HASH_SEED = 42


def _bit_margins(
    words: Words, shingle_counts: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return each bit's vote margin (set minus unset) over the first `shingle_counts` shingle hashes of each text."""
    text_indices, first_word = expand_ranges(
        words.first[:-1], words.first[:-1] + shingle_counts
    )
    starts = words.spaced.offsets[first_word]
    stops = (
        words.spaced.offsets[
            np.minimum(first_word + shingle_words, words.first[text_indices + 1])
        ]
        - 1
    )
    shingles = map(
        words.spaced.data.tobytes().__getitem__,
        map(slice, memoryview(starts), memoryview(stops)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    # A per-text histogram of each hash byte tallies the votes for eight bits at once.
    votes_by_byte = (
        np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    )
    bin_offsets = text_indices * 256
    n_bins = len(shingle_counts) * 256
    counts = (
        np.bincount(bin_offsets + values, minlength=n_bins)
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(
        [histogram.reshape(-1, 256) @ votes_by_byte for histogram in counts]
    )


def _bit_margins_batch(texts: Texts, shingle_words: int) -> np.ndarray:
    words = split_words(texts)
    word_counts = np.diff(words.first)
    return _bit_margins(
        words,
        np.maximum(word_counts - shingle_words + 1, word_counts > 0),
        shingle_words,
    )


def _bit_margins_in_slices(text: Texts, shingle_words: int) -> np.ndarray:
    """Compute one text's bit margins slice by slice, carrying over trailing words that start no complete shingle."""
    margins = np.zeros((1, 64))
    total_shingles = 0
    carryover = b""
    for text_slice in iter_slices(text):
        words = split_words(Texts.of([carryover + text_slice[0]]))
        count = max(len(words.spaced) - shingle_words + 1, 0)
        margins += _bit_margins(words, np.array([count]), shingle_words)
        total_shingles = total_shingles + count
        carryover = words.spaced.between(count, len(words.spaced)).data.tobytes()
    return (
        margins
        if total_shingles
        else _bit_margins_batch(Texts.of([carryover]), shingle_words)
    )


def fingerprint_texts(texts: Texts, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Long texts are processed in slices, so working memory depends on the longest words rather than the text length.
    """
    margins = [
        (_bit_margins_in_slices if is_long else _bit_margins_batch)(
            batch, shingle_words
        )
        for batch, is_long in split_by_length(texts)
    ]
    return np.packbits(np.vstack(margins) > 0).view("<i8")


def _mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    def fingerprint_batch(texts: Texts) -> list[np.ndarray]:
        return [fingerprint_texts(texts, shingle_words)]

    passthrough_columns = [doc_id(id_column), *row_key(id_column, text_column)]
    fingerprints = materialize(
        map_texts(
            docs,
            text_column,
            passthrough_columns,
            fingerprint_batch,
            "fingerprint long",
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )

    components = connected_components(
        build_hamming_edges(nodes.select("fingerprint"), max_distance)
    )
    connected_nodes = materialize(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    component_leaders = connected_nodes.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    leader_lookup = skew_join(
        connected_nodes.drop("leader"), component_leaders, ["component"]
    ).drop("component")
    leader_lookup = materialize(
        leader_lookup.unionByName(
            nodes.join(connected_nodes, "fingerprint", "left_anti")
        )
    )

    leader = col("leader")
    return skew_join(fingerprints, leader_lookup, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        leader.doc_id.alias("component_id"),
        (leader == sort_key).alias("kept"),
        *ROW_KEY,
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a long) and `component_id`, the minimum id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. Every shingle in the text votes, including duplicates,
    and tied bits are 0. A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts
    have fingerprint 0 and are matched like any other. Edges connect fingerprints at Hamming distance <= `max_distance`.

    Duplicate rows each get a result. Rows with null ids still connect other rows, but `component_id` is null only if
    every id in the component is null. Extra columns are ignored, and empty input returns no rows.
    """
    return _mark_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    ).drop("kept", *ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with all columns unchanged.

    The row with the minimum id is kept. Ties are broken arbitrarily but deterministically.
    """
    decisions = _mark_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return filter_kept_documents(docs, row_key(id_column, text_column), decisions)
