"""A query-aware, collision-counting LSH index over one block of vectors (Huang et al., 2015).

The block is stored as one sorted array per random projection. Each array has a window centered on the query's
projection, with a width proportional to the search radius, and a vector collides with the query once per window
that contains it. Vectors that reach the collision threshold are verified by exact scoring. The radius and windows
expand until enough results lie within the radius. Expansion is incremental, with no rehashing or recounting: only
newly covered entries increment the counters, and only vectors that newly reach the threshold are verified.

Maximum inner product search reduces to nearest neighbor search by scaling the vectors into the unit ball and lifting
them onto the unit sphere with an extra coordinate, which is 0 for queries (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from venuescout.operators.batches import expand_ranges

# Window half-width per unit of radius. Collision counts best distinguish similar distances near this value.
_COLLISION_WIDTH_FACTOR = 1.6
_RADIUS_GROWTH_FACTOR = 1.5
_MIN_RADIUS = 0.02
_PILOT_ROWS = 32
_MAX_COUNTERS_PER_BATCH = 1 << 18


class LshParams(NamedTuple):
    """LSH settings. More `projections` mean fewer candidates; `miss_rate` bounds false negatives within the radius."""

    projections: int = 128
    miss_rate: float = 0.04
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the highest collision threshold that satisfies `miss_rate` for a vector exactly at the radius."""
        p = math.erf(_COLLISION_WIDTH_FACTOR / math.sqrt(2))
        trials = self.projections
        binomial_pmf = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


class Hits(NamedTuple):
    """Results for one query: block `rows` and inner product `scores`, highest first, and the `verified` row count."""

    rows: np.ndarray
    scores: np.ndarray
    verified: int


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


class CollisionIndex:
    """An LSH index of finite, non-zero vectors. Score ties go to the lower row index."""

    def __init__(self, vectors: np.ndarray, params: LshParams) -> None:
        self._vectors, norms = vectors, _lengths(vectors)
        self._scale = norms.max()
        self._threshold = params.collision_threshold()
        directions = np.random.default_rng(params.seed).standard_normal(
            (params.projections, vectors.shape[1] + 1)
        )
        self._directions = directions[:, :-1]
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        projected = directions @ augmented.T
        # Each projection's sort order (position to row) and its inverse permutation (row to position).
        self._order = np.argsort(projected, axis=1).astype(
            np.min_scalar_type(len(vectors))
        )
        self._places = np.empty_like(self._order)
        np.put_along_axis(self._places, self._order, np.arange(len(vectors)), axis=1)
        # Shift the sorted arrays into disjoint ranges and concatenate them, so one search finds all windows.
        self._beyond = np.abs(projected).max() + 1
        self._shifts = 2 * self._beyond * np.arange(params.projections)
        self._sorted = (
            np.take_along_axis(projected, self._order, axis=1) + self._shifts[:, None]
        ).ravel()

    def _distance(self, normalized_score: np.ndarray | float) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * normalized_score / self._scale, 0))

    def _first_radius(self, k: int) -> float:
        """Estimate the initial radius as the median needed for `k` results over a sample of the indexed vectors."""
        sample = self._vectors[:: math.ceil(len(self._vectors) / _PILOT_ROWS)]
        scores = np.sort((sample / _lengths(sample)[:, None]) @ self._vectors.T, axis=1)
        return max(
            float(np.median(self._distance(scores[:, -min(k + 1, scores.shape[1])]))),
            _MIN_RADIUS,
        )

    def _windows(
        self, centers: np.ndarray, radius: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of each center's window in the concatenated sorted arrays."""
        low, high = (
            np.clip(
                centers + sign * _COLLISION_WIDTH_FACTOR * radius,
                -self._beyond,
                self._beyond,
            )
            for sign in (-1, 1)
        )
        return self._sorted.searchsorted(low + self._shifts), self._sorted.searchsorted(
            high + self._shifts, "right"
        )

    def _first_collisions(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count collisions in the initial windows for each (query, vector) pair."""
        size = len(self._vectors)
        dtype = self._places.dtype
        collisions = np.zeros(
            (len(starts), size), np.min_scalar_type(len(self._places))
        )
        local_starts, widths = (
            values.T.astype(dtype)[:, :, None]
            for values in (starts % size, stops - starts)
        )
        for positions, start, width in zip(self._places, local_starts, widths):
            # Unsigned subtraction wraps positions before the window to values beyond any valid width at that start.
            collisions += (positions - start < width).view(np.uint8)
        return collisions

    def _gained_collisions(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count each vector's additional collisions in newly covered ranges of the sorted arrays."""
        return np.bincount(
            self._order.ravel()[expand_ranges(starts, stops)[1]],
            minlength=len(self._vectors),
        )

    def _verify(
        self, query: np.ndarray, rows: np.ndarray, previous_hits: Hits, k: int
    ) -> Hits:
        num_verified = previous_hits.verified + len(rows)
        scores = np.einsum("ij,j->i", self._vectors[rows], query)
        rows = np.append(previous_hits.rows, rows)
        scores = np.append(previous_hits.scores, scores)
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((rows, -scores))[:k]
        return Hits(rows[top_k], scores[top_k], num_verified)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        score_cutoffs: np.ndarray | float = -np.inf,
    ) -> list[Hits]:
        """Return the top `k` verified rows for each query, skipping its entry in `excluded_rows` (-1 for none).

        If a query already has enough results at some score, pass that score in `score_cutoffs` to limit the search
        radius to what is needed to find better ones.
        """
        norms = _lengths(queries)
        centers = (queries / norms[:, None]) @ self._directions.T
        max_radii = np.maximum(self._distance(score_cutoffs / norms), _MIN_RADIUS)
        radii = np.minimum(self._first_radius(k), max_radii)

        def search_query(
            query_idx: int, start: np.ndarray, stop: np.ndarray, collisions: np.ndarray
        ) -> Hits:
            hits = Hits(np.empty(0, np.int64), np.empty(0), 0)
            radius = radii[query_idx]
            is_unverified = np.arange(len(collisions)) != excluded_rows[query_idx]
            while True:
                rows = np.flatnonzero(is_unverified & (collisions >= self._threshold))
                hits, is_unverified[rows] = (
                    self._verify(queries[query_idx], rows, hits, k),
                    False,
                )
                kth_distance = (
                    self._distance(hits.scores[-1] / norms[query_idx])
                    if len(hits.rows) == k
                    else np.inf
                )
                required_radius = np.fmin(kth_distance, max_radii[query_idx])
                if required_radius <= radius or not is_unverified.any():
                    return hits
                radius = np.fmin(radius * _RADIUS_GROWTH_FACTOR, required_radius)
                new_start, new_stop = self._windows(centers[query_idx], radius)
                new_collisions = self._gained_collisions(
                    np.append(new_start, stop), np.append(start, new_stop)
                )
                start = new_start
                stop = new_stop
                collisions = collisions + new_collisions

        results = []
        batch_size = max(_MAX_COUNTERS_PER_BATCH // len(self._vectors), 1)
        for i in range(0, len(queries), batch_size):
            starts, stops = self._windows(
                centers[i : i + batch_size], radii[i : i + batch_size, None]
            )
            results += map(
                search_query,
                range(i, i + batch_size),
                starts,
                stops,
                self._first_collisions(starts, stops),
            )
        return results
