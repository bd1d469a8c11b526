"""Document-level statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

from bisect import bisect_left
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import xxhash

from venuescout.llm.texts import (
    WHITE_SPACE,
    Texts,
    Words,
    split_by_length,
    parent_indices,
    iter_slices,
    split_words,
)

_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "white_space": WHITE_SPACE,
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "symbol": b"#$%&*+=@^_`~",
    "markup": b"/<>[\\]{|}",
    "non_ascii": bytes(range(128, 256)),
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 16


class _Counts(NamedTuple):
    """Raw counts used to derive all statistics, with one row per text.

    `lengths` holds the total word bytes, short word count and long word count. The last three fields each hold the
    total item count, the number of repeats of earlier items, and the number of repeats of the most frequent item.
    """

    byte_values: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    triples: np.ndarray
    lines: np.ndarray


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _factorize(items: Texts) -> np.ndarray:
    """Dictionary-encode the items, assigning one integer code per distinct value."""
    return items.to_arrow().dictionary_encode().indices.to_numpy().astype(np.uint64)


def _hash_items(items: Texts) -> memoryview:
    """Return a 64-bit hash per item that is consistent across slices of a text."""
    encoded = items.to_arrow().dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, Texts.of(encoded.dictionary)),
        np.uint64,
        len(encoded.dictionary),
    )
    return hashes[encoded.indices.to_numpy()].data


def _byte_histograms(texts: Texts) -> np.ndarray:
    bins = np.repeat(np.arange(len(texts)) * 256, np.diff(texts.offsets))
    bins += texts.data
    return np.bincount(bins, minlength=len(texts) * 256).reshape(-1, 256)


def _lengths(words: Words) -> np.ndarray:
    counts = np.diff(words.first)
    text_indices = parent_indices(words.first)
    lengths = np.diff(words.spaced.offsets) - 1
    length_masks = lengths <= _SHORT_WORD_BYTES, lengths >= _LONG_WORD_BYTES
    short_counts, long_counts = (
        np.bincount(text_indices[mask], minlength=len(counts)) for mask in length_masks
    )
    return np.column_stack(
        [np.diff(words.spaced.offsets[words.first]) - counts, short_counts, long_counts]
    )


def _hash_trigrams(word_ids: np.ndarray) -> np.ndarray:
    hashes = word_ids[:-2] * _HASH_MULTIPLIER
    hashes += word_ids[1:-1]
    hashes *= _HASH_MULTIPLIER
    hashes += word_ids[2:]
    return hashes


def _split_lines(texts: Texts) -> Texts:
    return Texts(
        texts.data,
        np.union1d(texts.offsets, np.flatnonzero(texts.data == ord("\n")) + 1),
    )


def _count_repeats(
    text: np.ndarray, item_ids: np.ndarray, text_count: int
) -> np.ndarray:
    """Count each text's total items, repeats of earlier items, and repeats of the most frequent item."""
    text_bits = np.uint64(text_count.bit_length())
    keys = (
        text.astype(np.uint64) << (64 - text_bits)
        | (item_ids * _HASH_MULTIPLIER) >> text_bits
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_indices = (keys >> (64 - text_bits)).astype(np.intp)
    totals = np.bincount(text, minlength=text_count)
    max_repeats = np.zeros(text_count, counts.dtype)
    np.maximum.at(max_repeats, text_indices, counts - 1)
    return np.column_stack(
        [totals, totals - np.bincount(text_indices, minlength=text_count), max_repeats]
    )


def _count_repeats_in_place(items: np.ndarray) -> np.ndarray:
    """Compute `_count_repeats` for one text, sorting `items` in place.

    After sorting, the maximum repeat count equals the largest distance between equal items.
    """
    items.sort()
    max_repeats = bisect_left(
        range(1, len(items)), True, key=lambda lag: (items[lag:] != items[:-lag]).all()
    )
    return np.array(
        [[len(items), np.count_nonzero(items[1:] == items[:-1]), max_repeats]]
    )


def _count_batch(texts: Texts) -> _Counts:
    words = split_words(texts)
    lines = _split_lines(texts)
    text_indices = parent_indices(words.first)
    word_ids = _factorize(words.spaced)
    is_same_text = text_indices[2:] == text_indices[:-2]
    return _Counts(
        _byte_histograms(texts),
        _lengths(words),
        _count_repeats(text_indices, word_ids, len(texts)),
        _count_repeats(
            text_indices[2:][is_same_text],
            _hash_trigrams(word_ids)[is_same_text],
            len(texts),
        ),
        _count_repeats(
            parent_indices(np.searchsorted(lines.offsets, texts.offsets)),
            _factorize(lines),
            len(texts),
        ),
    )


def _count_in_slices(text: Texts) -> _Counts:
    """Compute one text's counts slice by slice, retaining only the word or line hashes from each slice."""
    byte_counts = np.zeros((1, 256), np.int64)
    lengths = np.zeros((1, 3), np.int64)
    hashes = bytearray()
    np.add.at(byte_counts[0], text.data, 1)
    for text_slice in iter_slices(text, b"\n"):
        hashes += _hash_items(_split_lines(text_slice))
    line_counts = _count_repeats_in_place(np.frombuffer(hashes, np.uint64))
    hashes = bytearray()
    for words in map(split_words, iter_slices(text)):
        lengths += _lengths(words)
        hashes += _hash_items(words.spaced)
    word_hashes = np.frombuffer(hashes, np.uint64)
    trigram_counts = _count_repeats_in_place(_hash_trigrams(word_hashes))
    return _Counts(
        byte_counts,
        lengths,
        _count_repeats_in_place(word_hashes),
        trigram_counts,
        line_counts,
    )


def _byte_statistics(counts: _Counts) -> dict[str, np.ndarray]:
    sizes = counts.byte_values.sum(axis=1)
    shares = _ratio(counts.byte_values, sizes[:, None])
    class_shares = {
        f"{name}_share": shares[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    entropy = -(
        shares * np.log2(shares, out=np.zeros_like(shares), where=shares > 0)
    ).sum(axis=1)
    special_char_share = (
        class_shares["emphasis_share"]
        + class_shares["symbol_share"]
        + class_shares["markup_share"]
    )
    return {
        "bytes": sizes,
        "byte_entropy": entropy,
        "clutter_share": special_char_share,
        **class_shares,
    }


def _word_statistics(counts: _Counts) -> dict[str, np.ndarray]:
    word_bytes, short_words, long_words = counts.lengths.T
    (words, repeated_words, top_word), (trigrams, repeated_trigrams, top_trigram) = (
        counts.words.T,
        counts.triples.T,
    )
    return {
        "words": words,
        "mean_word_bytes": _ratio(word_bytes, words),
        "short_word_share": _ratio(short_words, words),
        "long_word_share": _ratio(long_words, words),
        "repeated_word_share": _ratio(repeated_words, words),
        "top_word_share": _ratio(top_word, words),
        "repeated_triple_share": _ratio(repeated_trigrams, trigrams),
        "top_triple_share": _ratio(top_trigram, trigrams),
    }


def _line_statistics(counts: _Counts) -> dict[str, np.ndarray]:
    sizes, (lines, repeated_lines, _) = counts.byte_values.sum(axis=1), counts.lines.T
    return {
        "mean_line_bytes": _ratio(sizes, lines),
        "repeated_line_share": _ratio(repeated_lines, lines),
    }


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Return the statistics keyed by name, with one finite value per text. All are 0 for an empty text.

    Long texts are processed in slices with identical results, using about 17 bytes of working memory per word.
    """
    batch_counts = [
        (_count_in_slices if is_long else _count_batch)(batch)
        for batch, is_long in split_by_length(texts)
    ]
    counts = _Counts(*map(np.vstack, zip(*batch_counts)))
    return (
        _byte_statistics(counts) | _word_statistics(counts) | _line_statistics(counts)
    )


def statistics_matrix(texts: Texts) -> np.ndarray:
    """Return `text_statistics` as a feature matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)
