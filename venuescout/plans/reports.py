"""Summaries, rankings and samples of venues, districts, buildings and businesses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    least,
    lit,
    median,
    percentile_approx,
    sequence,
    sha2,
    struct,
    when,
)

from venuescout.functions import sphere
from venuescout.functions.dates import parse_year
from venuescout.functions.geometry import point_or_null
from venuescout.functions.identifiers import borough_of
from venuescout.functions.text import (
    NOT_DETERMINED,
    ZERO,
    populated_or_null,
    is_populated,
    lookup,
)
from venuescout.operators.regions import RegionIndex
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import most_frequent, named, sum_where, top_per_group
from venuescout.plans import buildings
from venuescout.plans.businesses import FIT_TIERS, is_listed
from venuescout.scratch import materialize
from venuescout.sources.geojson import FEATURE_KEY

# Travel time in minutes for each boundary file.
TRAVEL_MINUTES = {
    "30_minute.geojson": 30,
    "60_minute.geojson": 60,
    "90_minute.geojson": 90,
}

HEIGHT_PERCENTILES = (10, 50, 90, 99)


def venue_rollup(venues: DataFrame) -> DataFrame:
    """Aggregate venues over a cube of borough, best tier and landmark status. `level` is the grouping ID bitmask."""
    group_cols = ["borough", "best_fit_category", "is_landmark"]
    height = col("height_roof")
    metrics = {
        "n_venues": count("*"),
        "n_bins": count_distinct("bin"),
        "n_with_sbs": count_if("has_sbs_business"),
        "mean_height_roof": avg(when(height > 0, height)),
    }
    totals = venues.cube(*group_cols).agg(
        grouping_id().cast("int").alias("level"), *named(metrics)
    )
    return totals.select("level", *group_cols, *metrics)


def top_venues(
    venues: DataFrame, footprints: DataFrame, candidates: DataFrame, limit: int = 25
) -> DataFrame:
    """Return each borough's top venues, ranked by distinct business counts per tier within their own footprint."""
    tier_aggs = {
        f"n_tier_{rank}": sum_where(col("fit_category") == tier, "count")
        for rank, tier in enumerate(FIT_TIERS, start=1)
    }
    counts = (
        buildings.join_counts_to_footprints(
            candidates.distinct(),
            buildings.footprints_with_bin(footprints),
            ["fit_category"],
        )
        .groupBy("objectid")
        .agg(*named(tier_aggs))
    )
    ranked = top_per_group(
        venues.join(counts, "objectid"),
        ["borough"],
        [*map(desc, tier_aggs), "objectid"],
        limit,
    )
    return ranked.select("borough", "place", "objectid", "name", "bin", *tier_aggs)


def review_sample(venues: DataFrame, size: int = 20, seed: str = "review") -> DataFrame:
    """Deterministically sample up to `size` venues per borough and tier. Weights sum to the total venue count."""
    stratum_cols = ["borough", "best_fit_category"]
    venue_cols = ["objectid", "name", "bin"]
    population = materialize(venues.select(*venue_cols, *stratum_cols)).withColumn(
        "stratum", struct(*stratum_cols)
    )
    digest = sha2(concat(lit(f"{seed}:"), "objectid"), 256)
    sampled = top_per_group(population, ["stratum"], [digest], size, place="draw")
    sizes = population.groupBy("stratum").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return sampled.join(sizes, "stratum").select(
        *venue_cols, *stratum_cols, "draw", "stratum_size", weight.alias("weight")
    )


def travel_bands(
    venues: DataFrame,
    boundaries: DataFrame,
    minutes: Mapping[str, int] = TRAVEL_MINUTES,
) -> DataFrame:
    """Label each venue with the shortest travel time whose boundary contains its centroid, or null if none does."""
    venue_cols = ["objectid", "bin", "best_fit_category"]
    centroids = venues.select(
        *venue_cols, point_or_null(col("longitude"), col("latitude")).alias("geometry")
    )
    index = RegionIndex(boundaries.where(col("file_name").isin(*minutes)), FEATURE_KEY)
    return (
        index.label(centroids)
        .groupBy(*venue_cols)
        .agg(F.min(lookup(col("file_name"), minutes)).alias("minutes"))
    )


def district_profile(landmarks: DataFrame, venue_bins: DataFrame) -> DataFrame:
    """Summarize each historic district's size, most frequent style, median year and venue building count."""
    district = "historic_district"
    entries = landmarks.where(is_populated(col(district), ZERO)).select(
        district,
        populated_or_null(col("bin")).alias("bin"),
        populated_or_null(col("style_primary"), ZERO, NOT_DETERMINED).alias("style"),
        parse_year(col("date_low")).alias("year"),
    )
    # The exact median keeps one counter per distinct year, so its state is bounded at 10,000 counters.
    entry_stats = entries.groupBy(district).agg(
        count("*").alias("n_entries"), median("year").alias("median_year")
    )
    style_counts = entries.groupBy(district, "style").count().groupBy(district)
    venue_flags = venue_bins.select("bin", lit(True).alias("is_venue"))
    grouped_bins = skew_join(
        entries.select(district, "bin").distinct(), venue_flags, ["bin"], "left"
    ).groupBy(district)
    return (
        entry_stats.join(
            grouped_bins.agg(
                count("bin").alias("n_bins"), count("is_venue").alias("n_venue_bins")
            ),
            district,
        )
        .join(
            style_counts.agg(most_frequent("style", "count").alias("top_style")),
            district,
        )
        .select(
            district, "n_entries", "n_bins", "n_venue_bins", "top_style", "median_year"
        )
    )


def height_quantiles(footprints: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate roof height percentiles by borough and decade, with a relative rank error of 1 / `accuracy`."""
    year = parse_year(col("construction_year"))
    estimates = percentile_approx(
        "height_roof", [percent / 100 for percent in HEIGHT_PERCENTILES], accuracy
    )
    return (
        footprints.where(col("height_roof") > 0)
        .groupBy(
            borough_of(col("base_bbl")).alias("borough"),
            (year - year % 10).alias("decade"),
        )
        .agg(
            count("*").alias("n_buildings"),
            *(
                estimates[i].alias(f"p{percent}")
                for i, percent in enumerate(HEIGHT_PERCENTILES)
            ),
        )
    )


def map_tiles(
    businesses: DataFrame, min_zoom: int = 8, max_zoom: int = 16
) -> DataFrame:
    """Count all businesses and those in listed subcategories per web map tile, rolling up from `max_zoom`."""
    point = col("geometry")
    tile_x, tile_y = sphere.map_tile(point, max_zoom)
    return (
        businesses.where((point.x >= -180) & (point.x < 180) & point.y.between(-85, 85))
        .groupBy(tile_x.alias("x"), tile_y.alias("y"))
        .agg(
            count("*").alias("all"),
            count_if(is_listed(col("subcategory"))).alias("listed"),
        )
        .withColumn("zoom", explode(sequence(lit(min_zoom), lit(max_zoom))))
        .groupBy(
            "zoom",
            *(
                expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(F.sum("all").alias("n_businesses"), F.sum("listed").alias("n_listed"))
    )
