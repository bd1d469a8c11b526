"""Reference implementation of source mixing that samples one source from an in-memory list of its words."""

from __future__ import annotations

import struct
from collections import Counter
from itertools import chain, count, islice

import xxhash

from tests.llm.corpus import split_words

_INT = struct.Struct("<i").pack
_LONG = struct.Struct("<q").pack
_SHUFFLE_ROUNDS = 24


def _hash(*values: bytes | None) -> int:
    """Compute Spark's xxhash64, where the hash of each non-null value seeds the next hash."""
    state = 42
    for value in values:
        state = state if value is None else xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def _permute_index(index: int, size: int, key: int) -> int:
    for round_num in range(1, _SHUFFLE_ROUNDS + 1):
        swap_index = (_hash(_LONG(key), _INT(round_num)) - index) % size
        if _hash(_LONG(key), _INT(round_num), _LONG(max(index, swap_index))) < 0:
            index = swap_index
    return index


def _shuffle_key(row: tuple, duplicate_index: int, seed: int) -> int:
    doc_id, *content = row
    null_flags = (_INT(value is None) for value in row)
    digest = _hash(
        *null_flags, *(None if value is None else value.encode() for value in content)
    )
    return _hash(_INT(seed), _LONG(doc_id or 0), _LONG(digest), _LONG(duplicate_index))


def count_sampled_words(
    rows: list[tuple], source: str | None, quota: int, block_words: int, seed: int
) -> Counter:
    """Count each (doc ID, word index) in the first `quota` words of the source, reshuffling its blocks every epoch."""
    row_counts = Counter(row for row in rows if row[2] == source)
    shuffled = sorted(
        (_shuffle_key(row, i, seed), row)
        for row, num_copies in row_counts.items()
        for i in range(num_copies)
    )
    words = [
        (doc_id, word_index)
        for _, (doc_id, text, _) in shuffled
        for word_index in range(len(split_words(text)))
    ]
    num_full_blocks = len(words) // block_words
    source_key = b"" if source is None else f"={source}".encode()

    def get_epoch_words(epoch: int) -> list[tuple]:
        key = _hash(_INT(seed), source_key, _LONG(epoch))
        blocks = [
            *(
                _permute_index(position, num_full_blocks, key)
                for position in range(num_full_blocks)
            ),
            num_full_blocks,
        ]
        return [
            word
            for block in blocks
            for word in words[block * block_words : (block + 1) * block_words]
        ]

    return Counter(islice(chain.from_iterable(map(get_epoch_words, count())), quota))
