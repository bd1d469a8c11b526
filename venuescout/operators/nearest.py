"""Exact k-nearest-neighbor search at any distance, without an all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct, when

from venuescout.functions import sphere
from venuescout.operators.proximity import CubeSearch
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import repartition_by_keys, top_per_group, union_all
from venuescout.scratch import materialize, materialize_all

_QUERY_KEYS = ["center", "center_group"]
_MAX_SEARCH_RADIUS = 2 * sphere.EARTH_RADIUS_METERS + 1

# With this few queries left, scanning every site is cheaper than another iteration.
_SPARSE_QUERY_LIMIT = 8

# Meters added to a bound so that rounding cannot exclude a neighbor that lies exactly on it.
_TOLERANCE = 1e-7


def nearest_in_other_groups(
    points: DataFrame, k: int, initial_radius: float = 250.0
) -> DataFrame:
    """Find the `k` nearest neighbors in other groups for each row of (`id`, `group`, `center`).

    Returns `id`, `place` (the rank), `neighbor` and `distance_m`. Ties go to the smaller id. Queries are
    deduplicated by point and group. Nearly all are resolved within `initial_radius` meters. The rest are
    retried with a search area that grows at least in inverse proportion to the number of queries left.
    """
    queries = points.selectExpr("id", "center", "group AS center_group")
    sites = points.selectExpr("id AS neighbor", "group", "center AS site")
    # Among co-located rows, at most `k` per group and `2 * k` overall can be in the top `k` once a group is excluded.
    sites = top_per_group(sites, ["site", "group"], ["neighbor"], k).drop("place")
    sites = top_per_group(sites, ["site"], ["neighbor"], 2 * k).drop("place")
    centers, sites = materialize_all(
        repartition_by_keys(queries.select(*_QUERY_KEYS).distinct(), *_QUERY_KEYS),
        repartition_by_keys(sites, "site"),
    )

    results = []
    radius = initial_radius
    site_count = sites.count()
    while radius < _MAX_SEARCH_RADIUS:
        neighbors = materialize(_search_neighbors(centers, sites, k, radius))
        resolved = neighbors.where(col("place") == k).select(*_QUERY_KEYS)
        results.append(neighbors.join(resolved, _QUERY_KEYS, "left_semi"))
        centers = materialize(centers.join(resolved, _QUERY_KEYS, "left_anti"))
        unresolved_count = centers.count()
        if unresolved_count <= _SPARSE_QUERY_LIMIT:
            break
        radius *= max(math.sqrt(site_count / unresolved_count), 4 ** len(results))
    if not centers.isEmpty():
        results.append(_search_neighbors(centers, sites, k, _MAX_SEARCH_RADIUS))
    return skew_join(queries, union_all(results), _QUERY_KEYS).drop(*_QUERY_KEYS)


def _search_neighbors(
    centers: DataFrame, sites: DataFrame, k: int, radius: float
) -> DataFrame:
    search = CubeSearch.start(centers, sites, radius)
    is_other_group = col("group") != col("center_group")
    pairs = []
    while (skewed_cubes := search.crowded_cubes()) is not None:
        pairs.append(search.pairs(is_other_group, except_in=skewed_cubes))
        search = search.split(materialize(_prune_probes(search, skewed_cubes, k)))
    pairs.append(search.pairs(is_other_group))
    distance = sphere.distance(col("center"), col("site")).alias("distance_m")
    candidates = union_all(pairs).select(*_QUERY_KEYS, "neighbor", distance)
    return top_per_group(candidates, _QUERY_KEYS, ["distance_m", "neighbor"], k)


def _prune_probes(search: CubeSearch, skewed_cubes: DataFrame, k: int) -> DataFrame:
    """Tighten the search radius of probes in skewed cubes and drop those that can no longer find a neighbor.

    A cube guaranteed to contain `k` sites from other groups gives an upper bound on the center's search radius.
    """
    per_group = (
        search.sites_in(skewed_cubes)
        .groupBy(*search.keys, "group")
        .agg(count("*").alias("sites"))
    )
    cube_stats = per_group.groupBy(*search.keys).agg(
        F.sum("sites").alias("_sites"),
        F.max(struct("sites", "group")).alias("_largest"),
    )
    largest = col("_largest")
    rest = col("_sites") - largest.sites
    min_eligible = when(largest.group == col("center_group"), rest).otherwise(
        greatest(rest, largest.sites)
    )
    bound = when(
        min_eligible >= k,
        sphere.max_distance_to_extent(col("_origin"), col("_extent")) + _TOLERANCE,
    )
    return (
        search.probes_at(skewed_cubes.join(cube_stats, search.keys))
        .where(min_eligible > 0)
        .withColumn(
            "_reach",
            least("_reach", F.min(bound).over(Window.partitionBy(*_QUERY_KEYS))),
        )
        .where(
            sphere.min_distance_to_extent(col("_origin"), col("_extent"))
            <= col("_reach")
        )
    )
