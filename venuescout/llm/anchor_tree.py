"""Exact top-k inner product search within score windows, for a batch of anchors.

Nearby anchors give a candidate x similar scores: by Cauchy-Schwarz,
``|dot(child, x) - dot(parent, x)| <= |child - parent| * |x|``. Anchors are therefore visited along a minimum spanning
tree, and each derives lower and upper score bounds from its parent. Only candidates whose bounds overlap one of the
anchor's windows are rescored; for the rest, the widened bounds are propagated to its children.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NO_PARENT = -1

# Edge lengths are padded by this fraction of their anchors' norms, which far exceeds any rounding error.
_MARGIN = 1e-9


class Points(NamedTuple):
    """Integer vectors, one per row, with their ids and label indices."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Tree(NamedTuple):
    """Each anchor's DFS preorder index (`turn`), its `parent`'s preorder index, and the `edge` length between them."""

    turn: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


class Matches(NamedTuple):
    """Results for one anchor: the top candidate `rows` and `scores` per window, and the number of rows `rescored`."""

    rows: list[np.ndarray]
    scores: list[np.ndarray]
    rescored: int


def _run_prim(points: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Run Prim's algorithm and return the insertion order and each point's parent."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    order = [0]
    parents = np.full(len(points), NO_PARENT)
    distances = np.full(len(points), np.inf)
    is_unvisited = np.ones(len(points), bool)
    for _ in range(len(points) - 1):
        current = order[-1]
        distances[current], is_unvisited[current] = np.inf, False
        new_distances = sq_norms + sq_norms[current] - 2 * (points @ points[current])
        is_closer = is_unvisited & (new_distances < distances)
        distances[is_closer], parents[is_closer] = new_distances[is_closer], current
        order.append(int(distances.argmin()))
    return order, parents


def build_spanning_tree(vectors: np.ndarray) -> Tree:
    """Build the Euclidean minimum spanning tree of the anchor vectors.

    Each anchor's largest subtree is visited last, so at most log n anchors have pending children at any time.
    """
    points = vectors.astype(np.float64)
    order, parents = _run_prim(points)
    subtree_sizes = np.ones(len(points), np.int64)
    children = [[] for _ in order]
    for anchor in reversed(order[1:]):
        subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
        children[parents[anchor]].append(anchor)
    preorder = np.empty(len(points), np.int64)
    stack = [0]
    for visit_idx in range(len(points)):
        anchor = stack.pop()
        preorder[anchor] = visit_idx
        stack += sorted(children[anchor], key=subtree_sizes.__getitem__, reverse=True)
    norms = np.linalg.norm(points, axis=1)
    edge_lengths = np.linalg.norm(points - points[parents], axis=1) + _MARGIN * (
        norms + norms[parents]
    )
    return Tree(
        preorder,
        np.where(parents == NO_PARENT, NO_PARENT, preorder[parents]),
        edge_lengths,
    )


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents integer sums up to `max_sum` exactly."""
    return (
        np.float32
        if max_sum < 1 << 23
        else np.float64 if max_sum < 1 << 52 else np.int64
    )


def _top_k_candidate_mask(
    lower: np.ndarray,
    upper: np.ndarray,
    eligible: np.ndarray,
    window: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the candidates whose score bounds could place them in the window's top `k`."""
    min_score, max_score = window
    guaranteed_scores = lower[eligible & (lower > min_score) & (upper < max_score)]
    if len(guaranteed_scores) >= k:
        min_score = np.partition(guaranteed_scores, -k)[-k]
    return (upper >= min_score) & (lower <= max_score)


def _top_k_in_window(scores: np.ndarray, window: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores in a window, highest first. Ties go to the lower index."""
    in_window = np.flatnonzero((scores >= window[0]) & (scores <= window[1]))
    if len(in_window) > k:
        in_window = in_window[
            scores[in_window] >= np.partition(scores[in_window], -k)[-k]
        ]
    return in_window[np.argsort(-scores[in_window], kind="stable")[:k]]


def search_windows(
    anchors: Points,
    tree: Tree,
    windows: list[np.ndarray],
    candidates: Points,
    same_label: bool,
    k: int,
) -> Iterator[Matches]:
    """Yield each anchor's top `k` candidates in each of its inclusive (min, max) score `windows`, excluding itself.

    Anchors must be sorted by `tree.turn`. Candidates must share the anchor's label if `same_label` is true, and
    have a different label otherwise.
    """
    candidate_norms = np.linalg.norm(candidates.vectors, axis=1)
    anchor_norms = np.linalg.norm(anchors.vectors, axis=1) * (1 + _MARGIN)
    dtype = _select_exact_dtype(candidate_norms.max() * anchor_norms.max())
    candidate_vectors = candidates.vectors.astype(dtype)
    anchor_vectors = anchors.vectors.astype(dtype)
    last_child = dict(zip(tree.parent.tolist(), tree.turn.tolist()))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    for anchor, parent in enumerate(tree.parent.tolist()):
        upper = anchor_norms[anchor] * candidate_norms
        lower = -upper
        if parent != NO_PARENT:
            parent_lower, parent_upper = (
                bounds.pop(parent) if last_child[parent] == anchor else bounds[parent]
            )
            max_delta = tree.edge[anchor] * candidate_norms
            lower, upper = np.maximum(parent_lower - max_delta, lower), np.minimum(
                parent_upper + max_delta, upper
            )

        eligible = ((candidates.labels == anchors.labels[anchor]) == same_label) & (
            candidates.ids != anchors.ids[anchor]
        )
        window_masks = [
            _top_k_candidate_mask(lower, upper, eligible, window, k)
            for window in windows[anchor]
        ]
        rows = np.flatnonzero(eligible & np.logical_or.reduce(window_masks))
        scores = (candidate_vectors.take(rows, axis=0) @ anchor_vectors[anchor]).astype(
            np.int64
        )
        if anchor in last_child:
            lower[rows] = upper[rows] = scores
            bounds[anchor] = lower, upper

        top_k = [_top_k_in_window(scores, window, k) for window in windows[anchor]]
        yield Matches(
            [rows[indices] for indices in top_k],
            [scores[indices] for indices in top_k],
            len(rows),
        )
