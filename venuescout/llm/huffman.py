"""Canonical, length-limited Huffman codes for token ids, encoded and decoded in independent blocks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# A code must fit in the 32-bit window read from the byte in which it starts.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most `max_bits` bits, with 0 for symbols that do not occur.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used) > 1 << max_bits:
        raise ValueError(
            f"{len(used)} symbols cannot have codes of at most {max_bits} of up to {MAX_CODE_BITS} bits"
        )
    used = used[np.argsort(counts[used], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used))
        packages = weights[order][:-1:2] + weights[order][1::2]
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used) - 2, 1)
    for is_symbol in reversed(levels):
        num_symbols = np.count_nonzero(is_symbol[:num_selected])
        lengths[used[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class EncodedIds(NamedTuple):
    """An MSB-first bitstream of codes, and the bit offset at which each block of ids starts."""

    bits: bytes
    checkpoints: np.ndarray


class HuffmanCode:
    """A canonical Huffman code built from per-symbol code lengths, ordered by length and then by symbol."""

    def __init__(self, lengths: np.ndarray, block_size: int) -> None:
        self._lengths = lengths
        self._block_ids = block_size
        self._table_bits = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        padding_bits = self._table_bits - lengths[symbols].astype(np.int64)
        # A code fills every lookup table slot it is a prefix of. Each entry packs the symbol above the code length.
        slot_counts = 1 << padding_bits
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[symbols] = (np.cumsum(slot_counts) - slot_counts) >> padding_bits
        self._table = np.zeros(1 << self._table_bits, np.uint32)
        self._table[: slot_counts.sum()] = np.repeat(
            (symbols << 5 | lengths[symbols]).astype(np.uint32), slot_counts
        )

    def encode(self, ids: np.ndarray) -> EncodedIds:
        if not len(ids):
            return EncodedIds(b"", np.empty(0, np.int64))
        lengths = self._lengths.take(ids)
        if not lengths.all():
            raise ValueError("An id has no code")
        ends = np.cumsum(lengths, dtype=np.int64)
        starts = ends - lengths
        # Align each code in a 64-bit window starting at its 32-bit word; the lower half overflows into the next word.
        word_index = starts >> 5
        aligned = self._codes.take(ids) << (64 - lengths - (starts & 31)).view(
            np.uint64
        )
        pairs = np.bitwise_or.reduceat(
            aligned,
            np.flatnonzero(np.concatenate([[True], word_index[1:] != word_index[:-1]])),
        )
        words = np.append(pairs >> 32, np.uint64(0))
        words[1:] |= pairs & 0xFFFFFFFF
        return EncodedIds(
            words.astype(">u4").tobytes()[: (ends[-1] + 7) // 8],
            starts[:: self._block_ids].copy(),
        )

    def decode(self, encoded: EncodedIds, count: int) -> np.ndarray:
        """Decode the first `count` ids of the blocks that start at the checkpoints, vectorized across blocks."""
        steps = min(self._block_ids, count)
        padded = encoded.bits + bytes(steps * MAX_CODE_BITS // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = np.array(encoded.checkpoints, np.int64)
        entries = np.empty((steps, len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            step_entries[:] = self._table.take(lookahead >> (32 - self._table_bits))
            bit_offsets += step_entries & 31
        return entries.T.ravel()[:count] >> 5
