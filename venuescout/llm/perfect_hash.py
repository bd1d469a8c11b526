"""A minimal perfect hash over byte strings, using hash-and-displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hashes(keys: Sequence[bytes], seed: int) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, keys, repeat(seed)), np.uint64, len(keys)
    )


def _displaced_slots(
    hashes: np.ndarray, displacements: np.ndarray, size: int
) -> np.ndarray:
    mixed = (
        hashes ^ displacements.astype(np.uint64) * _HASH_MULTIPLIER
    ) * _HASH_MULTIPLIER
    return ((mixed >> 32) % size).astype(np.intp)


class PerfectHash(NamedTuple):
    """Maps each of n known keys to a unique slot from 0 to n - 1, and unknown keys to an arbitrary slot in that range.

    A key's hash selects a bucket. A non-negative bucket entry is the displacement that maps the bucket's keys to
    free slots. A negative entry is the bitwise complement of the slot of the bucket's only key.
    """

    seed: int
    buckets: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[bytes]) -> PerfectHash:
        size = len(keys)
        if not size or len(set(keys)) != size:
            raise ValueError("A perfect hash needs at least one key, and none twice")
        seed = next(
            seed for seed in count() if len(np.unique(_hashes(keys, seed))) == size
        )
        hashes = _hashes(keys, seed)
        bucket_ids = (hashes % size).astype(np.intp)
        key_bucket_sizes = np.bincount(bucket_ids, minlength=size)[bucket_ids]
        buckets = np.zeros(size, np.int32)
        occupied = np.zeros(size, bool)
        # Place the largest buckets first. Equal-sized buckets are tried together; any that collide try the next displacement.
        for bucket_size in range(key_bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(key_bucket_sizes == bucket_size)
            while len(pending):
                slots = _displaced_slots(
                    hashes[pending], buckets[bucket_ids[pending]], size
                )
                colliding_buckets = np.unique(
                    bucket_ids[pending][
                        occupied[slots] | (np.bincount(slots)[slots] > 1)
                    ]
                )
                buckets[colliding_buckets] += 1
                needs_retry = np.isin(bucket_ids[pending], colliding_buckets)
                occupied[slots[~needs_retry]] = True
                pending = pending[needs_retry]
        buckets[bucket_ids[key_bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        return cls(seed, buckets)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hashes(keys, self.seed)
        size = len(self.buckets)
        entries = self.buckets[hashes % size]
        return np.where(entries < 0, ~entries, _displaced_slots(hashes, entries, size))
