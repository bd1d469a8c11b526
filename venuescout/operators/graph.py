"""Connected components and shortest paths over an edge table with string or integer node ids.

Both algorithms iterate until convergence, so paths may be of any length. Each task first solves its local
subgraph, so the number of Spark iterations depends on how often a path crosses partitions rather than on
its length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from venuescout.operators.batches import map_chunks
from venuescout.operators.skew import semi_join, skew_join
from venuescout.operators.tables import named, union_all
from venuescout.scratch import materialize, materialize_all


def select_edges(df: DataFrame, source: str, target: str) -> DataFrame:
    """Select two columns as the `source` and `target` of an edge table."""
    return df.select(col(source).alias("source"), col(target).alias("target"))


def _index_nodes(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes sorted by hash, and each edge's source and target as indexes into that array."""
    endpoint_codes, nodes = pd.factorize(
        np.concatenate([edges["source"], edges["target"]])
    )
    order = np.argsort(pd.util.hash_array(nodes, categorize=False))
    source, target = np.split(np.argsort(order)[endpoint_codes], 2)
    return nodes[order], source, target


def union_components(
    root: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find forest where every node points directly to its component's smallest node."""
    while (roots_differ := root[source] != root[target]).any():
        source = source[roots_differ]
        target = target[roots_differ]
        a, b = root[source], root[target]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _local_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-hash node of its component, considering only the given edges."""
    nodes, source, target = _index_nodes(edges)
    root = union_components(np.arange(len(nodes)), source, target)
    rank = pd.util.hash_array(nodes, categorize=False) >> np.uint64(1)
    return pd.DataFrame(
        {"node": nodes, "root": nodes[root], "rank": rank[root].astype(np.int64)}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`source`, `target`) with a representative node as `component`.

    Each iteration contracts every task's edges to local roots. Roots that share a node are linked to the smallest
    of them, producing a smaller graph for the next iteration. Ordering nodes by hash shrinks the graph by a constant
    factor even along a chain of consecutive ids, and each task emits a single row for a high-degree node.
    """
    layers, id_type = [], dict(edges.dtypes)["source"]
    while True:
        rebalanced = edges.select("source", "target").hint("rebalance", "source")
        local_roots = materialize(
            map_chunks(
                rebalanced, _local_roots, f"node {id_type}, root {id_type}, rank bigint"
            )
        )
        parents = local_roots.groupBy("node").agg(
            F.min(struct("rank", "root")).root.alias("component")
        )
        layers.append(parents)
        unmerged = local_roots.join(parents, "node").where(
            col("root") != col("component")
        )
        edges = unmerged.select(
            col("root").alias("source"), col("component").alias("target")
        ).distinct()
        if edges.isEmpty():
            break
    labels = layers.pop()
    for layer in reversed(layers):
        merged = skew_join(
            layer, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = materialize(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels


def group_by_links(
    df: DataFrame, key: str, edges: DataFrame, **aggregations: Column
) -> DataFrame:
    """Return each row's `key` with the named `aggregations` computed over its connected component."""
    components = connected_components(edges).withColumnRenamed("node", key)
    labeled = materialize(
        df.join(components, key, "left").withColumn(
            "component", coalesce("component", key)
        )
    )
    component_stats = labeled.groupBy("component").agg(*named(aggregations))
    return skew_join(
        labeled.select(key, "component"), component_stats, ["component"]
    ).drop("component")


def _local_shortest_paths(edges: pd.DataFrame) -> pd.DataFrame:
    """Return the minimum (hops, origin) per node over the given edges, starting from sources with a known path."""
    nodes, source, target = _index_nodes(edges)
    origin, origins = pd.factorize(edges["origin"].to_numpy(), sort=True)
    # Encode each path as a single integer that sorts by hops, then by origin.
    scale = max(len(origins), 1)
    unreached = np.iinfo(np.int64).max // 2
    has_path = origin >= 0
    cost = np.full(len(nodes), unreached)
    cost[source[has_path]] = (
        edges["hops"][has_path].to_numpy(np.int64) * scale + origin[has_path]
    )
    weight = edges["length"].to_numpy(np.int64) * scale
    while (improves := cost[source] + weight < cost[target]).any():
        np.minimum.at(cost, target[improves], cost[source[improves]] + weight[improves])
    reached = cost < unreached
    hops, origin = np.divmod(cost[reached], scale)
    return pd.DataFrame(
        {
            "node": nodes[reached],
            "hops": hops.astype(np.int32),
            "origin": origins[origin],
        }
    )


def find_shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` and the `hops` from it. Ties go to the smallest origin.

    `origins` has the column `node`. Edges are directed from `source` to `target`, cost `length` hops, and have
    an `area` shared by nearby edges. Each iteration starts from the nodes improved by the previous one, processes
    only their areas, and materializes only the paths it improves.
    """
    path = col("path")
    initial_path = struct(lit(0).alias("hops"), col("node").alias("origin")).alias(
        "path"
    )
    edges, frontier = materialize_all(edges, origins.select("node", initial_path))
    improvements = [frontier]

    def select_shortest(paths: DataFrame) -> DataFrame:
        return paths.groupBy("node").agg(F.min(path).alias("path"))

    while not frontier.isEmpty():
        starts = frontier.toDF("source", "start")
        active_edges = semi_join(
            edges, skew_join(edges, starts, ["source"], "left_semi"), ["area"]
        )
        seeded_edges = skew_join(active_edges, starts, ["source"], "left").hint(
            "rebalance", "area"
        )
        by_area = seeded_edges.sortWithinPartitions("area").select(
            "source", "target", "length", "start.*"
        )
        local_paths = map_chunks(
            by_area, _local_shortest_paths, "node string, hops int, origin string"
        )
        candidates = materialize(
            select_shortest(
                local_paths.select("node", struct("hops", "origin").alias("path"))
            )
        )
        known = select_shortest(
            skew_join(
                union_all(improvements),
                candidates.select("node"),
                ["node"],
                "left_semi",
            )
        )
        compared = candidates.join(known.toDF("node", "known"), "node", "left")
        frontier = materialize(
            compared.where(col("known").isNull() | (path < col("known"))).drop("known")
        )
        improvements.append(frontier)
    return select_shortest(union_all(improvements)).select("node", "path.*")
