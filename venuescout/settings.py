"""Session settings for performance tuning. None of them affects results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark configuration option with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Inputs up to this size fit in a single task, so joins skip hot key detection for them.
SMALL_INPUT_BYTES = Setting("spark.venuescout.smallInputBytes", 128 << 20)

# Use a shuffle join when both sides read more than this many bytes, regardless of Spark's size estimates.
BROADCAST_INPUT_BYTES = Setting("spark.venuescout.broadcastInputBytes", 10 << 20)

# A join key with more rows than this is split across multiple tasks.
ROWS_PER_TASK = Setting("spark.venuescout.rowsPerTask", 500_000)

# A join key that is hot on both sides is split so that each task compares at most roughly this many pairs.
PAIRS_PER_TASK = Setting("spark.venuescout.pairsPerTask", 30_000_000)

# A grid cell or distance-search cube counts as dense if it would produce more than this many pairs per row.
PAIRS_PER_ROW = Setting("spark.venuescout.pairsPerRow", 256)

# Broadcast boundaries with up to this many edges, which keeps their index under 100 MB.
BROADCAST_EDGES = Setting("spark.venuescout.broadcastEdges", 250_000)

# Approximate maximum number of rows of a partition that a Python task processes at a time.
CHUNK_ROWS = Setting("spark.venuescout.chunkRows", 1_000_000)

# A union of more than this many geometries is computed in stages.
SHAPES_PER_UNION = Setting("spark.venuescout.shapesPerUnion", 32)

# During merge-on-read, broadcast the keys of a table's patches if the patches total at most this many bytes.
BROADCAST_PATCH_BYTES = Setting("spark.venuescout.broadcastPatchBytes", 32 << 20)

# Broadcast the initial nesting state of each JSON block (about 60 bytes) for up to this many blocks.
BROADCAST_BLOCKS = Setting("spark.venuescout.broadcastBlocks", 4_000_000)

# Approximate number of labels a classifier broadcasts at once. More labels require multiple passes over the rows.
BROADCAST_LABELS = Setting("spark.venuescout.broadcastLabels", 20_000)
