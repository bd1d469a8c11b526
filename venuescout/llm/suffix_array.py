"""Enhanced suffix arrays over integer symbols, built with vectorized operations.

Multiple texts are indexed together. Their alphabets are disjoint and each text is surrounded by unique sentinels, so
comparisons never cross a text boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of symbols or boundaries processed per step, which bounds the size of temporary arrays.
STEP_ITEMS = 1 << 20


def match_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, direction: int = 1
) -> np.ndarray:
    """Return the longest common extension of each pair of distinct positions, forwards (1) or backwards (-1)."""
    lengths = np.zeros(len(first), np.int32)
    matching, width = np.flatnonzero(symbols[first] == symbols[second]), 1
    lengths[matching] = 1
    while len(matching):
        offsets = direction * (
            lengths[matching, None] + np.arange(width, dtype=np.int32)
        )
        left, right = (
            symbols.take(starts[matching, None] + offsets, mode="clip")
            for starts in (first, second)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[matching] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        matching = matching[~has_mismatch]
        width = max(min(2 * width, STEP_ITEMS // max(len(matching), 1)), 1)
    return lengths


def _sort_tied_suffixes(
    keys: np.ndarray, tied: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Sort `order[tied]` in place by `keys` and return a mask marking the first suffix of each equal-key group."""
    sort_indices = np.argsort(keys).astype(np.int32)
    order[tied] = order[tied][sort_indices]
    is_first = np.ones(len(tied), bool)
    for start in range(1, len(tied), STEP_ITEMS):
        sorted_keys = keys[sort_indices[start - 1 : start + STEP_ITEMS]]
        is_first[start : start + STEP_ITEMS] = sorted_keys[1:] != sorted_keys[:-1]
    return is_first


def _rank_pairs(rank: np.ndarray, suffixes: np.ndarray, apart: int) -> np.ndarray:
    """Pack `(rank[i], rank[i + apart])` into a single integer sort key for each suffix `i`."""
    keys = np.multiply(rank[suffixes], len(rank), dtype=np.int64)
    keys += rank[apart:][suffixes]
    return keys


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling. Each pass sorts only suffixes that are still tied."""
    size = len(symbols)
    order = np.arange(size, dtype=np.int32)
    rank = np.empty(size, np.int32)
    tied = np.arange(size, dtype=np.int32)
    prefix_len = 0
    while len(tied):
        is_first = _sort_tied_suffixes(
            _rank_pairs(rank, order[tied], prefix_len) if prefix_len else symbols,
            tied,
            order,
        )
        rank[order[tied]] = np.maximum.accumulate(np.where(is_first, tied, 0))
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        prefix_len = max(2 * prefix_len, 1)
    return order, rank


class _RangeMinTree:
    """A segment tree of minima over aligned blocks of 1, 2, 4, ... values. The first value must be the minimum."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self.levels.append(values)

    def last_below(self, positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each position, return the nearest preceding index whose value is below the corresponding limit."""
        results = np.empty_like(positions)
        pending = np.arange(len(positions))
        nodes = positions - 1
        for height, level in enumerate(self.levels):
            is_found = level[nodes] < limits[pending]
            resolved = pending[is_found]
            leaves = nodes[is_found]
            for child_level in reversed(self.levels[:height]):
                leaves = 2 * leaves + (child_level[2 * leaves + 1] < limits[resolved])
            results[resolved] = leaves
            pending = pending[~is_found]
            nodes = (nodes[~is_found] - 1) >> 1
        return results


class Branchings(NamedTuple):
    """Child boundaries of longest common prefix (LCP) intervals, each with LCP value `depth`.

    Ranks in `[first, middle)` form one child interval, and ranks in `[middle, stop)` cover all later children.
    Two suffixes on opposite sides of a boundary have an LCP of exactly `depth` symbols.
    """

    depth: np.ndarray
    first: np.ndarray
    middle: np.ndarray
    stop: np.ndarray


class SuffixArray(NamedTuple):
    """A suffix array (`order`), its inverse (`rank`), and each suffix's LCP with its predecessor by rank (`common`)."""

    order: np.ndarray
    rank: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> SuffixArray:
        order, rank = _sort_suffixes(symbols)
        match_ends = np.zeros(len(symbols), np.int32)
        for start in range(0, len(symbols), STEP_ITEMS):
            suffixes = np.arange(
                start, min(start + STEP_ITEMS, len(symbols)), dtype=np.int32
            )
            predecessors = order[rank[suffixes] - 1]
            # If both suffixes follow the same symbol, their LCP is the previous pair's minus one. Only irreducible
            # pairs are compared, which is O(n log n) in the worst case (Kärkkäinen, Manzini and Puglisi, 2009).
            is_irreducible = (symbols[suffixes - 1] != symbols[predecessors - 1]) | (
                rank[suffixes] == 0
            )
            suffixes = suffixes[is_irreducible]
            predecessors = predecessors[is_irreducible]
            match_ends[suffixes] = suffixes + match_lengths(
                symbols, suffixes, predecessors
            )
        return cls(
            order,
            rank,
            np.maximum.accumulate(match_ends, out=match_ends)[order] - order,
        )

    def branchings(self) -> Iterator[Branchings]:
        """Yield the child boundaries of all non-root LCP intervals, using the nearest smaller values of `common`."""
        lcp = np.append(self.common, np.int32(0))
        left_tree = _RangeMinTree(lcp)
        right_tree = _RangeMinTree(lcp[::-1])
        last = len(self.common)
        for start in range(0, last, STEP_ITEMS):
            middle = np.flatnonzero(lcp[start : start + STEP_ITEMS]) + start
            depth = lcp[middle]
            first = left_tree.last_below(middle, depth + 1)
            stop = last - right_tree.last_below(last - middle, depth)
            yield Branchings(depth, first, middle, stop)
