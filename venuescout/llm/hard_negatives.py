"""Hard negative mining for embedding models: (anchor, same-label positive, high-scoring negative) training triplets.

Triplets are built with two exact searches. The first finds each anchor's positives, whose scores define the windows in
which the second searches for negatives. Both hash-partition by id, candidates into blocks and anchors into batches, so
a dominant label or a heavily duplicated vector does not cause skew. The spanning tree is built once per batch, and
each task traverses that tree against one block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from venuescout.llm.anchor_tree import Points, Tree, search_windows, build_spanning_tree
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import top_per_group
from venuescout.scratch import materialize

# The inner product of two vectors with norms below this limit fits in a 64-bit integer.
_MAX_VECTOR_NORM = float(1 << 31) - 1
_FULL_SCORE_RANGE = [-(1 << 63) + 1, (1 << 63) - 1]

_MAX_TASKS = 100_000
_MIN_ROWS_PER_TASK = 4_096
_TREE_SCHEMA = "turn long, parent long, edge double"
_HIT_COLUMN_TYPES = {
    "anchor_id": "long",
    "window": "long",
    "id": "long",
    "score": "long",
}


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float, columns: Sequence[str]
) -> DataFrame:
    """Return valid rows, deduplicated by id, as `id`, `label`, an integer `vector`, `dimensions` and `is_anchor`."""
    identifier, label, vector = map(col, columns)
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    # A null component makes the norm null, and NaN compares greater than any number.
    norm = sqrt(aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x))
    quantized = when(
        norm < _MAX_VECTOR_NORM, transform(scaled, lambda x: floor(x).cast("int"))
    )
    row = struct(
        label.cast("string").alias("label"),
        quantized.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    valid_rows = embeddings.where(
        identifier.isNotNull() & label.isNotNull() & (norm < _MAX_VECTOR_NORM)
    )
    deduplicated = valid_rows.groupBy(identifier.cast("long").alias("id")).agg(
        F.min(row).alias("row")
    )
    return deduplicated.select("id", "row.*", size("row.vector").alias("dimensions"))


def _vectors(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), len(values) // len(table))


def _with_spanning_tree(batch: pa.Table) -> pa.Table:
    batch = batch.sort_by("id")
    for name, values in build_spanning_tree(_vectors(batch))._asdict().items():
        batch = batch.append_column(name, pa.array(values))
    return batch


def _search_tile(
    batch: pa.Table, block: pa.Table, same_label: bool, top_k: int
) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMN_TYPES), 0), np.int64)]
    if len(batch) and len(block):
        labels = pa.chunked_array(
            [*batch["label"].chunks, *block["label"].chunks]
        ).combine_chunks()
        label_codes = np.split(
            labels.dictionary_encode().indices.to_numpy(), [len(batch)]
        )
        anchors, candidates = (
            Points(table["id"].to_numpy(), codes, _vectors(table))
            for table, codes in zip((batch, block), label_codes)
        )
        tree = Tree(*(batch[name].to_numpy() for name in Tree._fields))
        windows = [
            np.array(anchor_windows, np.int64)
            for anchor_windows in batch["windows"].to_pylist()
        ]
        results = search_windows(anchors, tree, windows, candidates, same_label, top_k)
        for anchor_id, matches in zip(anchors.ids, results):
            window_indices = np.repeat(
                np.arange(len(matches.rows)), [len(rows) for rows in matches.rows]
            )
            ids = candidates.ids[np.concatenate(matches.rows)]
            scores = np.concatenate(matches.scores)
            hits.append(
                np.stack([np.full_like(ids, anchor_id), window_indices, ids, scores])
            )
    return pa.table(list(np.hstack(hits)), list(_HIT_COLUMN_TYPES))


@dataclass(frozen=True)
class _TopKSearch:
    """Finds the top `count` candidates per score window, within either the anchor's label or all other labels."""

    same_label: bool
    count: int
    block_rows: int
    batch_rows: int

    def run(self, anchors: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the `id`, `score` and `rank` of the top candidates per `anchor_id` and index into its `windows`."""
        same_label, top_k = self.same_label, self.count
        group_keys = ["dimensions", "label"] if same_label else ["dimensions"]
        bucket_counts = materialize(self._parts(anchors, candidates, group_keys))
        num_tiles = (
            bucket_counts.agg(F.sum(col("blocks") * col("batches"))).first()[0] or 1
        )
        tile_keys = [*group_keys, "block", "batch"]

        def assign_buckets(
            df: DataFrame, bucket_column: str, count_column: str
        ) -> DataFrame:
            return skew_join(df, bucket_counts, group_keys).withColumn(
                bucket_column, pmod(xxhash64("id"), count_column)
            )

        def replicate(
            df: DataFrame, bucket_column: str, count_column: str
        ) -> DataFrame:
            replicated = df.withColumn(
                bucket_column, explode(sequence(lit(0), col(count_column) - 1))
            )
            return replicated.drop("blocks", "batches").repartition(
                min(2 * num_tiles, _MAX_TASKS), *tile_keys
            )

        def search(batch: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tile(
                batch.sort_by("turn"), block.sort_by("id"), same_label, top_k
            )

        batches = assign_buckets(anchors, "batch", "batches")
        tree_schema = StructType([*batches.schema, *StructType.fromDDL(_TREE_SCHEMA)])
        trees = batches.groupBy(*group_keys, "batch").applyInArrow(
            _with_spanning_tree, tree_schema
        )
        blocks = replicate(
            assign_buckets(candidates, "block", "blocks"), "batch", "batches"
        )
        cogrouped = (
            replicate(trees, "block", "blocks")
            .groupBy(*tile_keys)
            .cogroup(blocks.groupBy(*tile_keys))
        )
        hits = cogrouped.applyInArrow(
            search, ", ".join(map(" ".join, _HIT_COLUMN_TYPES.items()))
        )
        return top_per_group(
            hits, ["anchor_id", "window"], [desc("score"), "id"], top_k, "rank"
        )

    def _parts(
        self, anchors: DataFrame, candidates: DataFrame, group_keys: list[str]
    ) -> DataFrame:
        """Return the number of `blocks` and `batches` per group with anchors. Blocks shrink to avoid idle cores."""
        num_rows = F.count("*")
        cores = anchors.sparkSession.sparkContext.defaultParallelism
        num_blocks = greatest(
            ceil(num_rows / self.block_rows),
            least(ceil(num_rows / _MIN_ROWS_PER_TASK), lit(cores)),
        )
        batch_counts = anchors.groupBy(*group_keys).agg(
            ceil(num_rows / self.batch_rows).alias("batches")
        )
        return (
            candidates.groupBy(*group_keys)
            .agg(num_blocks.alias("blocks"))
            .join(batch_counts, group_keys)
        )


def _score_window(score: Column, percents: tuple[int, int]) -> Column:
    """Return the inclusive integer bounds between two percentages of a score, using exact decimal arithmetic."""
    lower, upper = (score.cast("decimal(20,0)") * percent / 100 for percent in percents)
    return array(ceil(lower), floor(upper)).cast("array<long>")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    window_percents: tuple[int, int] = (50, 95),
    scale: float = 256,
    block_rows: int = 65_536,
    batch_rows: int = 16_384,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Mine triplets as `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score`, `negative_score`.

    Each component x is quantized to ``floor(scale * x)`` and a score is the integer inner product with the anchor, so
    results are exact and deterministic. Candidates are ranked by descending score, with ties broken by the smaller id.
    Each row matching `is_anchor` is paired with its top `positives` other rows of the same label. Each pair then gets
    the top `negatives` rows of other labels that score within `window_percents` (inclusive) of the positive's score:
    lower-scoring rows give little training signal, and higher-scoring ones are probably mislabelled. A positive with
    no such rows, including any that scores below zero, produces no triplet.

    Rows are dropped if their id, label or vector is null, a component is null or not finite, or the scaled vector's
    norm exceeds 2^31, as its scores could overflow 64 bits. Duplicate ids keep their smallest valid row, ordered by
    label as a string and then by vector. Only vectors of equal dimension are compared; zero and empty vectors score 0.
    Extra columns are ignored, and empty input returns an empty result.
    """
    if (
        min(positives, negatives) < 1
        or not 0 <= window_percents[0] < window_percents[1] <= 100
    ):
        raise ValueError(
            "Ask for at least one positive and negative, in a window that rises within 0 to 100 percent"
        )
    quantized = materialize(
        _quantize_embeddings(
            embeddings, is_anchor, scale, (id_column, label_column, vector_column)
        )
    )
    anchors = quantized.where("is_anchor").drop("is_anchor")
    candidates = quantized.drop("is_anchor")

    unbounded_anchors = anchors.withColumn("windows", array(lit(_FULL_SCORE_RANGE)))
    positive_hits = _TopKSearch(True, positives, block_rows, batch_rows).run(
        unbounded_anchors, candidates
    )
    positive = struct(
        "rank",
        "id",
        "score",
        _score_window(col("score"), window_percents).alias("window"),
    )
    anchor_positives = materialize(
        positive_hits.where("score >= 0")
        .groupBy("anchor_id")
        .agg(sort_array(collect_list(positive)).alias("positives"))
    )

    windows = anchor_positives.select(
        col("anchor_id").alias("id"), col("positives.window").alias("windows")
    )
    negative_hits = _TopKSearch(False, negatives, block_rows, batch_rows).run(
        anchors.join(windows, "id"), candidates
    )
    matched_positive = col("positives")[col("window")]
    return negative_hits.join(anchor_positives, "anchor_id").select(
        "anchor_id",
        matched_positive["id"].alias("positive_id"),
        "rank",
        col("id").alias("negative_id"),
        matched_positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )
