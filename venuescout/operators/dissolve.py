"""Dissolve shapes by key: compute the geometric union of each group, regardless of group size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from venuescout.operators import cells, graph, grid_join, overlay
from venuescout.operators.skew import semi_join, anti_join
from venuescout.operators.tables import repartition_by_keys, union_all
from venuescout.scratch import materialize
from venuescout.settings import SHAPES_PER_UNION

# Shapes that share no cell of this size (about 10 meters) cannot overlap, so they need no overlay.
_CLUSTER_CELL_DEGREES = 0.0001


def _is_one_simple_ring(shape: Column) -> Column:
    ring = shape[0][0]
    return (size(flatten(shape)) == 1) & (size(array_distinct(ring)) == size(ring) - 1)


def _union_in_stages(clusters: DataFrame, key: str) -> list[DataFrame]:
    """Tree-reduce the `slots` shapes of each cluster (`clump`) to one geometry, unioning a few at a time."""
    num_buckets, completed = col("slots"), []
    while not clusters.isEmpty():
        with_bucket_counts = clusters.withColumn(
            "slots", ceil(num_buckets / SHAPES_PER_UNION.get(clusters.sparkSession))
        )
        bucketed = repartition_by_keys(
            with_bucket_counts.withColumn(
                "slot", pmod(xxhash64("geometry"), num_buckets)
            ),
            "clump",
            "slot",
        )
        merged = overlay.union(sort_array(collect_list("geometry"))).alias("geometry")
        partial_unions = materialize(
            bucketed.groupBy(key, "clump", "slots", "slot").agg(merged)
        )
        completed.append(partial_unions.where(num_buckets == 1))
        clusters = partial_unions.where(num_buckets > 1)
    return completed


def dissolve_shapes(shapes: DataFrame, key: str) -> DataFrame:
    """Dissolve the shapes of each `key` into non-overlapping `geometry` rows that cover the same area.

    `shapes` must have a string id column `node` and no self-intersecting shapes. Shapes are deduplicated first, then
    unioned only within clusters of neighbors, so a key with many shapes is spread across many tasks.
    """
    shape = col("geometry")
    shared_keys = materialize(shapes.groupBy(key).count().where(col("count") > 1))
    candidates = semi_join(shapes, shared_keys, [key])
    candidates = materialize(
        candidates.groupBy(key, shape).agg(F.min("node").alias("node"))
    )
    edges = grid_join.build_cell_edges(
        cells.with_box(candidates), "node", [key], _CLUSTER_CELL_DEGREES
    )
    clusters = graph.group_by_links(
        candidates.select("node"), "node", edges, clump=F.min("node"), slots=count("*")
    )
    clustered = materialize(candidates.join(clusters, "node"))

    singletons = anti_join(shapes, shared_keys, [key]).union(
        clustered.where("slots = 1").select(*shapes.columns)
    )
    is_simple = _is_one_simple_ring(shape)
    results = [
        singletons.where(is_simple),
        singletons.where(~is_simple).withColumn(
            "geometry", overlay.union(array(shape))
        ),
        *_union_in_stages(clustered.where("slots > 1"), key),
    ]
    return union_all(df.select(key, shape) for df in results)
