"""Self-join of 64-bit fingerprints within a Hamming distance, by traversing pairs of binary trie nodes.

A node pair and its descendants are pruned as soon as the nodes' prefixes differ by more than the maximum distance.
A single trie would prune almost nothing near the root, so the bits are split into blocks, with one trie for each
choice of prefix blocks on which a matching pair may agree exactly. Every matching pair then lies within one subtree
of some trie, and traversal starts at those subtrees.

Spark keeps expanding a pair while either node is too large for one task, which spreads a large cluster of similar
fingerprints across many tasks. Each task finishes the traversal locally and returns a spanning forest of its matches
instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from venuescout.llm.texts import bounded_ranges, sizes_to_offsets
from venuescout.operators.batches import expand_ranges
from venuescout.operators.graph import union_components
from venuescout.operators.skew import semi_join, skew_join
from venuescout.operators.tables import union_all
from venuescout.scratch import materialize

_NODE_KEY = ["trie", "node"]
_BITS_PER_PASS = 6
_MAX_TRIES = 128
_KEYS_PER_BATCH = 1 << 17
_PAIRS_PER_BATCH = 1 << 17


class _TrieForest(NamedTuple):
    """Path-compressed tries. Roots are stored first, so node i is the root for key list i.

    Each node stores the position of one key in its subtree, a mask of the bits not yet fixed by its prefix (zero at
    a leaf), and the index of the first of its two children.
    """

    position: np.ndarray
    open_bits: np.ndarray
    child: np.ndarray


def _build_tries(keys: np.ndarray, offsets: np.ndarray) -> _TrieForest:
    """Build one trie per key list delimited by `offsets`. Each list must be sorted, non-empty and duplicate-free."""
    first, last = offsets[:-1], offsets[1:] - 1
    levels, num_nodes = [], 0
    while len(first):
        suffix_mask = keys[first] ^ keys[last]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        is_internal = suffix_mask != 0
        num_nodes += len(first)
        levels.append(
            (first, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
        )
        first = first[is_internal]
        last = last[is_internal]
        branch_bit = (suffix_mask ^ (suffix_mask >> 1))[is_internal]
        node, position = expand_ranges(first, last + 1)
        in_left_child = (keys[position] ^ keys[first][node]) & branch_bit[node] == 0
        middle = first + np.bincount(node[in_left_child], minlength=len(first))
        first = np.column_stack([first, middle]).ravel()
        last = np.column_stack([middle - 1, last]).ravel()
    return _TrieForest(*map(np.concatenate, zip(*levels)))


def find_pairs_within_distance(
    keys: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of key pairs from lists `left[i]` and `right[i]` that differ in at most `max_distance` bits.

    A list may be paired with itself. Node pairs are traversed depth-first in batches to bound memory use.
    """
    position, suffix_mask, child = _build_tries(keys, offsets)
    node_keys = keys[position]
    stack = [(left, right)]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIRS_PER_BATCH:
            stack.extend(zip(np.array_split(a, 2), np.array_split(b, 2)))
            continue
        free_bits = suffix_mask[a] | suffix_mask[b]
        within_distance = (
            np.bitwise_count((node_keys[a] ^ node_keys[b]) & ~free_bits) <= max_distance
        )
        is_match = within_distance & (free_bits == 0) & (a != b)
        yield position[a[is_match]], position[b[is_match]]
        should_expand = within_distance & (free_bits != 0)
        if should_expand.any():
            a, b = a[should_expand], b[should_expand]
            shallower = np.where(suffix_mask[a] >= suffix_mask[b], a, b)
            shared = child[shallower[a == b]]
            split = child[shallower[a != b]]
            other = (a + b - shallower)[a != b]
            stack.append(
                (
                    np.r_[split, split + 1, shared, shared, shared + 1],
                    np.r_[other, other, shared, shared + 1, shared + 1],
                )
            )


def _spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match keys in each row's subtree or subtree pair, and yield edges from keys to their local component's root."""
    for batch in batches:
        row_offsets = sizes_to_offsets(batch["subtrees"].value_lengths().to_numpy())
        key_lists = batch["subtrees"].flatten()
        list_offsets = sizes_to_offsets(key_lists.value_lengths().to_numpy())
        for start, stop in bounded_ranges(list_offsets[row_offsets], _KEYS_PER_BATCH):
            bounds = row_offsets[start : stop + 1]
            offsets = list_offsets[bounds[0] : bounds[-1] + 1] - list_offsets[bounds[0]]
            keys = key_lists[bounds[0] : bounds[-1]].flatten().to_numpy()
            distinct_keys, vertex_ids = np.unique(keys, return_inverse=True)
            roots = np.arange(len(distinct_keys))
            for a, b in find_pairs_within_distance(
                keys.view(np.uint64),
                offsets,
                bounds[:-1] - bounds[0],
                bounds[1:] - 1 - bounds[0],
                max_distance,
            ):
                roots = union_components(roots, vertex_ids[a], vertex_ids[b])
            is_non_root = distinct_keys != distinct_keys[roots]
            yield pa.record_batch(
                {
                    "source": distinct_keys[is_non_root],
                    "target": distinct_keys[roots][is_non_root],
                }
            )


def _prefix_masks(max_distance: int, num_keys: int, max_subtree_keys: int) -> list[int]:
    """Return the prefix mask that defines each trie's subtrees. Larger inputs get more tries with longer prefixes."""
    num_blocks = max_distance + 1
    target_size = max(max_subtree_keys // 32, 1)
    while (
        num_keys >> (64 * (num_blocks - max_distance) // num_blocks) > target_size
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TRIES
    ):
        num_blocks += 1
    masks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    return [
        sum(prefix_blocks)
        for prefix_blocks in combinations(masks, num_blocks - max_distance)
    ]


def _extend_mask(mask: int) -> int:
    free_bits = [1 << bit for bit in reversed(range(64)) if not mask >> bit & 1]
    return mask | sum(free_bits[:_BITS_PER_PASS])


def _node_of(column: str, masks: list[int]) -> Column:
    signed_masks = array(
        *(lit(mask - (mask >> 63 << 64)).cast("long") for mask in masks)
    )
    return col(column).bitwiseAND(signed_masks[col("trie")])


def _child_pairs(pairs: DataFrame, children: DataFrame, max_distance: int) -> DataFrame:
    """Expand `pairs` by one pass into pairs of distinct child nodes that are still within `max_distance`."""
    children_by_parent = children.groupBy("trie", "parent").agg(
        collect_list(struct("node", "crowded"))
    )
    joined = skew_join(
        pairs, children_by_parent.toDF("trie", "left", "lefts"), ["trie", "left"]
    )
    joined = skew_join(
        joined, children_by_parent.toDF("trie", "right", "rights"), ["trie", "right"]
    )
    a, b = col("a"), col("b")

    def is_candidate(other: Column) -> Column:
        is_unique_pair = (col("left") != col("right")) | (a.node < other.node)
        return is_unique_pair & (
            bit_count(a.node.bitwiseXOR(other.node)) <= max_distance
        )

    exploded = joined.withColumn("a", explode("lefts")).withColumn(
        "b", explode(F.filter("rights", is_candidate))
    )
    return exploded.select(
        "trie",
        a.node.alias("left"),
        b.node.alias("right"),
        (a.crowded | b.crowded).alias("crowded"),
    )


def _partition_subtrees(
    fingerprints: DataFrame, max_distance: int, max_subtree_keys: int
) -> Iterator[DataFrame]:
    """Split oversized nodes until every pair fits in a task. Each output row holds the keys of one or two subtrees."""
    masks = _prefix_masks(max_distance, fingerprints.count(), max_subtree_keys)
    members = fingerprints.select(
        "fingerprint", explode(sequence(lit(0), lit(len(masks) - 1))).alias("trie")
    )
    frontier = parent = None
    while True:
        members = members.withColumn("node", _node_of("fingerprint", masks))
        nodes = members.groupBy(*_NODE_KEY).agg(
            (count("*") > max_subtree_keys).alias("crowded")
        )
        nodes = materialize(nodes.where("crowded") if frontier is None else nodes)
        oversized_nodes = nodes.where("crowded").select(*_NODE_KEY)
        is_last_pass = oversized_nodes.isEmpty()
        small_node_members = (
            members
            if is_last_pass
            else skew_join(members, oversized_nodes, _NODE_KEY, "left_anti")
        )
        subtrees = small_node_members.groupBy(*_NODE_KEY).agg(
            sort_array(collect_list("fingerprint")).alias("keys")
        )
        yield subtrees.where(size("keys") > 1).select(array("keys").alias("subtrees"))

        next_frontier = oversized_nodes.select(
            "trie", col("node").alias("left"), col("node").alias("right")
        )
        if frontier is not None:
            pairs = materialize(
                _child_pairs(frontier, nodes.withColumn("parent", parent), max_distance)
            )
            small_pairs = skew_join(
                pairs.where(~col("crowded")),
                subtrees.toDF("trie", "left", "a"),
                ["trie", "left"],
            )
            small_pairs = skew_join(
                small_pairs, subtrees.toDF("trie", "right", "b"), ["trie", "right"]
            )
            yield small_pairs.select(array("a", "b").alias("subtrees"))
            next_frontier = next_frontier.unionByName(
                pairs.where("crowded").drop("crowded")
            )
        if is_last_pass:
            return
        frontier_nodes = next_frontier.select(
            "trie", explode(array("left", "right")).alias("node")
        )
        members = materialize(semi_join(members, frontier_nodes, _NODE_KEY))
        frontier, parent, masks = (
            next_frontier,
            _node_of("node", masks),
            [_extend_mask(mask) for mask in masks],
        )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_subtree_keys: int = 2048
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be a materialized DataFrame with distinct, non-null longs in its `fingerprint` column. Tasks
    receive subtrees of at most `max_subtree_keys` keys; this limit affects the edges but not the components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"The bit distance must be from 0 to 63, not {max_distance}")
    subtrees = union_all(
        _partition_subtrees(fingerprints, max_distance, max(max_subtree_keys, 1))
    )
    return subtrees.mapInArrow(
        partial(_spanning_edges, max_distance), "source long, target long"
    )
