"""Greedy maximum coverage: select a few centers that together cover the most weight within a radius."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from venuescout.functions import sphere
from venuescout.functions.reuse import applied
from venuescout.operators import proximity
from venuescout.scratch import materialize


class SelectedCenter(NamedTuple):
    """A selected center with its position and marginal gain in covered weight."""

    id: str
    x: float
    y: float
    z: float
    gain: int


def _rank_by_gain(links: DataFrame) -> DataFrame:
    gains = links.groupBy("id", *sphere.AXES).agg(F.sum("weight").alias("gain"))
    return gains.orderBy(desc("gain"), "id")


def _is_beyond(center: SelectedCenter, radius_meters: float) -> Column:
    origin = sphere.map_axes(lambda axis: lit(getattr(center, axis)))
    return sphere.euclidean_distance(origin, col("place")) > sphere.chord_length(
        radius_meters
    )


def greedy_cover(
    centers: DataFrame,
    sites: DataFrame,
    radius_meters: float,
    max_centers: int,
    max_candidates: int,
) -> list[SelectedCenter]:
    """Select up to `max_centers` centers, each time choosing the one that covers the most uncovered site weight.

    `centers` has `id` and `center`; see `proximity.neighborhoods` for the `sites` schema. Ties go to the smaller id.
    Marginal gains never increase, so centers are selected from the top `max_candidates` candidates for as long as
    they are guaranteed to outrank every excluded center. Only then are all gains recomputed.
    """
    centers = centers.select(
        "*", applied(sphere.position, "center").alias("at")
    ).select("id", "center", "at.*")
    sites = sites.withColumn("place", applied(sphere.position, "site"))
    selected: list[SelectedCenter] = []
    while len(selected) < max_centers:
        candidates = materialize(
            _rank_by_gain(
                proximity.neighborhoods(centers, sites, radius_meters).links
            ).limit(max_candidates)
        )
        num_candidates, cutoff = candidates.agg(
            count("*"), F.max(struct(-col("gain"), "id"))
        ).first()
        pairs = proximity.pairs_within(
            centers.join(candidates, "id", "left_semi"), sites, radius_meters
        )
        pairs = materialize(pairs.select("id", *sphere.AXES, "place", "weight"))
        while len(selected) < max_centers and (best := _rank_by_gain(pairs).first()):
            if num_candidates == max_candidates and (-best.gain, best.id) > tuple(
                cutoff
            ):
                break
            selected.append(SelectedCenter(*best))
            is_uncovered = _is_beyond(selected[-1], radius_meters)
            pairs = pairs.where(is_uncovered)
            sites = sites.where(is_uncovered)
        if num_candidates < max_candidates:
            break
    return selected
