"""Density-based clustering of points on the globe (DBSCAN; Ester et al., 1996)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from venuescout.operators import graph, proximity
from venuescout.operators.skew import semi_join, skew_join
from venuescout.scratch import materialize


def density_clusters(
    points: DataFrame, radius_meters: float, min_neighbors: int
) -> DataFrame:
    """Assign each (`id`, `center`) point a `role` (core, border or noise), `cluster_id` and `cluster_size`.

    A core point has at least `min_neighbors` other points within `radius_meters`. A cluster is a connected component of
    core points, identified by their smallest id. A border point takes the smallest `cluster_id` of its core neighbors.
    """
    neighborhoods = proximity.around_each_other(points, radius_meters)
    links = materialize(neighborhoods.links.select("id", "node", "weight"))
    neighborhood_sizes = links.groupBy("id").agg(F.sum("weight").alias("with_itself"))
    cores = materialize(
        neighborhood_sizes.where(col("with_itself") > min_neighbors).select(
            "id", lit("core").alias("role")
        )
    )

    neighbor_clusters = skew_join(
        links, _cluster_core_nodes(cores, links, neighborhoods.bundles), ["node"]
    )
    members = materialize(
        neighbor_clusters.groupBy("id").agg(F.min("cluster_id").alias("cluster_id"))
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    role = coalesce(
        "role", when(col("cluster_id").isNull(), "noise").otherwise("border")
    )
    return (
        points.join(cores, "id", "left")
        .join(skew_join(members, cluster_sizes, ["cluster_id"]), "id", "left")
        .select("id", role.alias("role"), "cluster_id", "cluster_size")
    )


def _cluster_core_nodes(
    cores: DataFrame, links: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Assign a `cluster_id` to each `node` that is a core point or a bundle containing one.

    All points in a bundle are mutual neighbors, so its core points belong to the same cluster.
    """
    core_points = cores.select("id", col("id").alias("node"))
    core_bundles = semi_join(bundles, core_points, ["node"])
    nodes = core_points.unionByName(
        core_bundles.selectExpr("bundle AS node").distinct(), allowMissingColumns=True
    )
    core_links = semi_join(semi_join(links, cores, ["id"]), nodes, ["node"])
    edges = graph.select_edges(core_links, "id", "node").union(
        graph.select_edges(core_bundles, "bundle", "node")
    )
    return graph.group_by_links(nodes, "node", edges, cluster_id=F.min("id"))
