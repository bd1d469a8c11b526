"""Spatial analysis for exhibition planning: neighbors, nearby businesses, clusters, walks, sites and territories."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit, xxhash64

from venuescout.functions import sphere
from venuescout.functions.geometry import point_or_null
from venuescout.operators import graph, kmeans, proximity
from venuescout.operators.coverage import greedy_cover
from venuescout.operators.density import density_clusters
from venuescout.operators.nearest import nearest_in_other_groups
from venuescout.operators.skew import semi_join, skew_join
from venuescout.operators.tables import create_small_dataframe, sum_where
from venuescout.plans import buildings
from venuescout.plans.businesses import is_listed
from venuescout.scratch import materialize, materialize_all

ANCHOR_SUBCATEGORIES = ("gallery", "museum")

# Meters per degree of longitude and latitude near the city, used to project territories onto a plane.
TERRITORY_SCALE = (83_600.0, 111_200.0)

# Grid cell size in degrees (about 5 km). The venues in a cell are traversed by a single task.
_WALK_AREA = 0.05


def _venues_with_centroid(venues: DataFrame, *columns: str) -> DataFrame:
    """Select `id`, `center` and `columns` for the venues that have a centroid."""
    center = point_or_null(col("longitude"), col("latitude"))
    return venues.where(center.isNotNull()).select(
        col("objectid").alias("id"), center.alias("center"), *columns
    )


def _weighted_sites(businesses: DataFrame, *group_keys: str) -> DataFrame:
    """Return one site per point and combination of `group_keys`, weighted by its business count."""
    counts = businesses.groupBy(col("geometry").alias("site"), *group_keys).agg(
        F.count("*").alias("weight")
    )
    return counts.withColumn("node", col("site").cast("string"))


def nearest_venues(venues: DataFrame, count: int = 5) -> DataFrame:
    """Find each venue's `count` nearest neighbors in other buildings, with no distance limit."""
    venue_points = materialize(_venues_with_centroid(venues, "bin", "name"))
    neighbors = nearest_in_other_groups(
        venue_points.withColumnRenamed("bin", "group"), count
    )
    with_names = skew_join(
        neighbors,
        venue_points.selectExpr("id AS neighbor", "name AS neighbor_name"),
        ["neighbor"],
    )
    return with_names.selectExpr(
        "id AS objectid",
        "place",
        "neighbor AS neighbor_objectid",
        "neighbor_name",
        "distance_m",
    )


def count_nearby_businesses(
    venues: DataFrame, businesses: DataFrame, radius_meters: float = 150.0
) -> DataFrame:
    """Count all businesses, listed businesses and distinct subcategories within `radius_meters` of each venue."""
    geocoded = businesses.where(sphere.is_valid_lon_lat(col("geometry")))
    venue_points, sites = materialize_all(
        _venues_with_centroid(venues), _weighted_sites(geocoded, "subcategory")
    )
    links = proximity.neighborhoods(
        venue_points, sites, radius_meters, by=["subcategory"]
    ).links
    counts = links.groupBy("id").agg(
        F.sum("weight").alias("n_businesses"),
        sum_where(is_listed(col("subcategory")), "weight").alias("n_listed"),
        count_distinct("subcategory").alias("n_subcategories"),
    )
    return (
        venue_points.select("id")
        .join(counts, "id", "left")
        .fillna(0)
        .withColumnRenamed("id", "objectid")
    )


def clusters(
    venues: DataFrame, radius_meters: float = 50.0, min_neighbors: int = 3
) -> DataFrame:
    """Group venues into walkable, density-based clusters, with each venue's `role` as core, border or noise."""
    return density_clusters(
        materialize(_venues_with_centroid(venues)), radius_meters, min_neighbors
    ).withColumnRenamed("id", "objectid")


def anchor_bins(
    footprints: DataFrame,
    candidates: DataFrame,
    subcategories: Sequence[str] = ANCHOR_SUBCATEGORIES,
) -> DataFrame:
    """Return the BINs where art walks start: those containing a business in one of `subcategories`."""
    return buildings.occupied_bins(
        footprints, candidates.where(col("subcategory").isin(*subcategories))
    )


def art_walks(
    venues: DataFrame, anchors: DataFrame, max_hop_meters: float = 100.0
) -> DataFrame:
    """Find the fewest hops of at most `max_hop_meters` to each venue from any venue whose `bin` is in `anchors`."""
    grid_cell = xxhash64(*(floor(col("center")[axis] / _WALK_AREA) for axis in "xy"))
    venue_points = materialize(
        _venues_with_centroid(venues, "bin").withColumn("area", grid_cell)
    )
    neighborhoods = proximity.around_each_other(venue_points, max_hop_meters)
    hop_edges = neighborhoods.links.selectExpr(
        "id AS source", "node AS target", "1 AS length", "area"
    )
    # Zero-length edges connect a bundle to its venues, so reaching it reaches them all with no extra hop.
    bundle_members = neighborhoods.bundles.join(venue_points, col("node") == col("id"))
    edges = hop_edges.unionByName(
        bundle_members.selectExpr(
            "bundle AS source", "node AS target", "0 AS length", "area"
        )
    )
    paths = graph.find_shortest_paths(
        edges, semi_join(venue_points, anchors, ["bin"]).withColumnRenamed("id", "node")
    )
    venue_paths = venue_points.join(paths, col("node") == col("id"), "left")
    return venue_paths.selectExpr("id AS objectid", "hops", "origin AS anchor_objectid")


def select_exhibition_sites(
    venues: DataFrame,
    candidates: DataFrame,
    count: int = 10,
    radius_meters: float = 250.0,
    shortlist: int = 1_000,
) -> DataFrame:
    """Select venues greedily, each maximizing the number of newly covered candidates within `radius_meters`."""
    distinct_candidates = candidates.select(
        "source", "source_id", "geometry"
    ).distinct()
    venue_points, sites = materialize_all(
        _venues_with_centroid(venues, "name"), _weighted_sites(distinct_candidates)
    )
    picks = greedy_cover(venue_points, sites, radius_meters, count, shortlist)
    cumulative_coverage = accumulate(pick.gain for pick in picks)
    rows = [
        (rank, pick.id, pick.gain, total)
        for rank, (pick, total) in enumerate(zip(picks, cumulative_coverage), start=1)
    ]
    selected = create_small_dataframe(
        venues.sparkSession,
        rows,
        "pick int, id string, n_gained bigint, n_covered bigint",
    )
    return selected.join(venue_points, "id").selectExpr(
        "pick", "id AS objectid", "name", "n_gained", "n_covered"
    )


def territories(venues: DataFrame, count: int = 8, seed: int = 0) -> DataFrame:
    """Cluster venues into `count` compact territories using k-means, each with a hub at its cluster center."""
    x_scale, y_scale = TERRITORY_SCALE
    center, hub = col("center"), col("hub")
    points = materialize(_venues_with_centroid(venues)).withColumns(
        {"x": center.x * x_scale, "y": center.y * y_scale}
    )
    # Empty input yields no hubs. The placeholder only serves to preserve the schema of the empty result.
    hubs = kmeans.fit_centers(points, count, tolerance=10.0, seed=seed) or [(0.0, 0.0)]
    return points.withColumn("hub", kmeans.nearest_center(hubs).number).select(
        col("id").alias("objectid"),
        center.x.alias("longitude"),
        center.y.alias("latitude"),
        hub,
        lit([x / x_scale for x, _ in hubs])[hub].alias("hub_longitude"),
        lit([y / y_scale for _, y in hubs])[hub].alias("hub_latitude"),
    )
