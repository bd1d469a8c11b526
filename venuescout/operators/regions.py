"""Spatial joins against a few large regions with many edges, such as travel boundaries.

Region edges are bucketed into narrow latitude bands. A point is tested against the few edges in its
own band rather than the thousands in the full boundary.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from venuescout.functions import geometry, topology
from venuescout.functions.reuse import applied
from venuescout.operators.cells import with_box
from venuescout.operators.skew import skew_join
from venuescout.settings import BROADCAST_EDGES

logger = logging.getLogger(__name__)

_MIN_BAND_HEIGHT = 1e-5


def _clamp_latitude(y: Column) -> Column:
    return least(greatest(y, lit(-90.0)), lit(90.0))


class RegionIndex:
    """An index of region boundaries by latitude band. `keys` identify a region, and `geometry` is its shape.

    The band height is the average edge height, so the index has at most three entries per edge. It is broadcast
    when the edge count is at most `BROADCAST_EDGES`; otherwise the other side of the join is shuffled by band.
    """

    def __init__(self, regions: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        edge = col("edge")
        edges = (
            regions.select(*keys, posexplode("geometry").alias("polygon", "rings"))
            .select(*keys, "polygon", posexplode("rings").alias("ring", "points"))
            .select(
                *keys,
                "polygon",
                "ring",
                explode(applied(geometry.ring_edges, "points")).alias("edge"),
            )
        )
        lat_span = F.abs(_clamp_latitude(edge.y2) - _clamp_latitude(edge.y1))
        count, height, south, north = edges.agg(
            F.count("*"), avg(lat_span), F.min(edge.y1), F.max(edge.y1)
        ).first()
        self._south = lit(south or 0.0)
        self._north = lit(north or 0.0)
        if not count:
            logger.warning(
                "there are no usable regions, so nothing will lie inside one"
            )
        self._height = max(height or 0.0, _MIN_BAND_HEIGHT)
        self._is_small = count <= BROADCAST_EDGES.get(regions.sparkSession)
        ring = topology.outline_ring(col("ring") == 0, collect_list(edge))
        self._bands = (
            edges.withColumn(
                "_band", explode(sequence(self._band(edge.y1), self._band(edge.y2)))
            )
            .repartition(*keys, "_band")
            .groupBy(*keys, "_band", "polygon", "ring")
            .agg(ring.alias("part"))
            .groupBy(*keys, "_band", "polygon")
            .agg(collect_list("part").alias("parts"))
            .groupBy(*keys, "_band")
            .agg(collect_list("parts").alias("_outline"))
        )

    def _band(self, y: Column) -> Column:
        return floor(_clamp_latitude(y) / self._height)

    def _join(self, df: DataFrame, how: str, where: Column | None = None) -> DataFrame:
        if not self._is_small:
            return skew_join(df, self._bands, ["_band"], how, where)
        bands = broadcast(self._bands.withColumnRenamed("_band", "_indexed"))
        same_band = col("_band") == col("_indexed")
        return df.join(
            bands, same_band if where is None else same_band & where, how
        ).drop("_indexed")

    def _locate(self, df: DataFrame, how: str) -> DataFrame:
        point = col("geometry")
        banded = df.withColumn("_band", when(point.isNotNull(), self._band(point.y)))
        return self._join(
            banded, how, applied(topology.encloses, "_outline", "geometry")
        ).drop("_band", "_outline")

    def pair(self, df: DataFrame) -> DataFrame:
        """Join each row to the keys of every region that strictly contains its point `geometry`."""
        return self._locate(df, "inner")

    def label(self, df: DataFrame) -> DataFrame:
        """Like `pair`, but as a left join: rows outside every region are kept with null keys."""
        return self._locate(df, "left")

    def keep_inside(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose point `geometry` lies strictly inside at least one region."""
        return self._locate(df, "left_semi")

    def relate(self, shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """For each shape with a `geometry`, count the regions it intersects and check if any strictly contains it.

        If no region edge touches or enters a shape, each of its rings is entirely inside or entirely outside
        that region, so testing one vertex per ring is enough. Returns `keys`, `n_regions` and `is_inside`.
        """
        shape = col("geometry")
        box = col("box")
        band_outline = col("_outline")

        def intersects_shape(edge: Column) -> Column:
            touches = exists(
                geometry.shape_edges(shape),
                lambda shape_edge: topology.edges_intersect(shape_edge, edge),
            )
            enters = topology.contains(shape, geometry.xy(edge.x1, edge.y1))
            return geometry.boxes_intersect(topology.edge_box(edge), box) & (
                touches | enters
            )

        def starts_inside(ring: Column) -> Column:
            return (self._band(ring[0].y) == col("_band")) & topology.encloses(
                band_outline, ring[0]
            )

        # Bands outside the regions' extent are empty, so clamp the range in case a shape has a distant outlier vertex.
        band_range = (
            self._band(least(greatest(y, self._south), self._north))
            for y in (box.ymin, box.ymax)
        )
        banded = with_box(shapes).withColumn("_band", explode(sequence(*band_range)))
        per_band = self._join(banded, "left").select(
            *keys,
            *self._keys,
            size(flatten(shape)).alias("rings"),
            exists(flatten(flatten(band_outline).edges), intersects_shape).alias(
                "is_cut"
            ),
            size(F.filter(flatten(shape), starts_inside)).alias("rings_inside"),
        )
        intersects_boundary = coalesce(bool_or("is_cut"), lit(False))
        rings_inside = F.sum("rings_inside")
        per_region = (
            per_band.repartition(*keys)
            .groupBy(*keys, *self._keys)
            .agg(
                (intersects_boundary | (rings_inside > 0)).alias("meets"),
                (~intersects_boundary & (rings_inside == F.max("rings"))).alias(
                    "is_inside"
                ),
            )
        )
        return per_region.groupBy(*keys).agg(
            count_if("meets").cast("int").alias("n_regions"),
            bool_or("is_inside").alias("is_inside"),
        )
