"""Word-level caching to avoid tokenizing the same word repeatedly.

Most tokenizers never look across word boundaries. Texts are split into fragments at those boundaries, and only
fragments missing from the worker's cache are tokenized. The ids match those from tokenizing the whole text.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from venuescout.llm.texts import SPACE, Texts

ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes of all characters treated as whitespace under any definition, including control characters.
_WHITESPACE_LEAD_BYTES = bytes(range(SPACE + 1)) + b"\xc2\xe1\xe2\xe3"
_WORD_TERMINATORS = b"\n!#$%&*,.:;?"

# Maps each fragment to its token ids, packed as the bytes of an `ID_TYPE` array.
FragmentEncoder = Callable[[list[bytes]], list[bytes]]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenIds(NamedTuple):
    """Token ids for a batch of texts. The ids of text i are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, packed: Texts, id_type: np.dtype = ID_TYPE) -> TokenIds:
        return cls(packed.data.view(id_type), packed.offsets // id_type.itemsize)

    def pack(self, id_type: np.dtype = ID_TYPE) -> Texts:
        return Texts(
            np.ascontiguousarray(self.values, id_type).view(np.uint8),
            self.offsets * id_type.itemsize,
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.astype(np.int32)
        )


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split_into_fragments(texts: Texts) -> Texts:
    """Split before each space that precedes a word, and between an ASCII letter and punctuation or a line feed."""
    data = texts.data.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (texts.data[:-1] == SPACE) & ~_byte_mask(
        data, _WHITESPACE_LEAD_BYTES
    )[1:]
    is_boundary[1:-1] |= (
        _byte_mask(data, ascii_letters.encode())[:-1]
        & _byte_mask(data, _WORD_TERMINATORS)[1:]
    )
    is_boundary[texts.offsets] = True
    return Texts(texts.data, np.flatnonzero(is_boundary))


class FragmentCache:
    """Tokenizes texts by fragment, caching up to `most_bytes` of fragments and their token ids in flat arrays."""

    def __init__(self, encode: FragmentEncoder, most_bytes: int = 64 << 20) -> None:
        self._encode = encode
        self._most_bytes = most_bytes
        # Entries are indexed in insertion order and looked up by hash. Entry 0 is a sentinel that bounds every search.
        self._fragments = self._ids = pa.array([b""])
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entries = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self._fragments, self._ids, self._hashes, self._entries)
        )

    def _entries_of(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Return each fragment's cache entry index, encoding and inserting any cache misses."""
        values = distinct_fragments.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
        )
        order = np.argsort(hashes)
        entries = np.empty(len(values), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        entries[order] = self._entries[positions]
        is_miss = np.array(
            pc.not_equal(self._fragments.take(entries), distinct_fragments)
        )[order]
        misses = order[is_miss]
        positions = positions[is_miss]
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self._encode(values[misses].tolist()), pa.binary())]
        )
        entries[misses] = len(self._fragments) + np.arange(len(misses))
        self._fragments = pa.concat_arrays(
            [self._fragments, distinct_fragments.take(misses)]
        )
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._entries = np.insert(self._entries, positions, entries[misses])
        return entries

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache. Frequent words tend to be inserted early, so they are retained."""
        num_retained = (len(self._fragments) + 1) // 2
        is_retained = self._entries < num_retained
        self._fragments, self._ids = (
            self._fragments[:num_retained],
            self._ids[:num_retained],
        )
        self._hashes, self._entries = (
            self._hashes[is_retained],
            self._entries[is_retained],
        )

    def encode(self, texts: Texts) -> TokenIds:
        fragments = split_into_fragments(texts)
        dict_encoded = fragments.to_arrow().dictionary_encode()
        entries = self._entries_of(dict_encoded.dictionary.cast(pa.binary()))
        packed = Texts.of(
            self._ids.take(entries).cast(pa.large_binary()).take(dict_encoded.indices)
        )
        while self.nbytes > self._most_bytes and len(self._entries) > 1:
            self._forget_newer_half()
        return TokenIds.unpack(
            Texts(
                packed.data,
                packed.offsets[np.searchsorted(fragments.offsets, texts.offsets)],
            )
        )


def make_text_encoder(
    spark: SparkSession, encode: FragmentEncoder, by_word: bool
) -> Callable[[Texts], TokenIds]:
    """Return an executor-side function that tokenizes texts via the fragment cache if `by_word`, otherwise whole."""
    # Each Python worker has its own copy of a broadcast value and reuses it across the tasks of a job.
    broadcast_state = spark.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(encode)}
    )

    def encode_texts(texts: Texts) -> TokenIds:
        state = broadcast_state.value
        if "encode" not in state:
            state["encode"] = cloudpickle.loads(state["pickled"])
            state["cache"] = FragmentCache(state["encode"])
        return (
            state["cache"].encode(texts)
            if by_word
            else TokenIds.unpack(Texts.of(state["encode"](list(texts))))
        )

    return encode_texts
