"""Approximate nearest neighbour search by inner product.

Vectors are grouped into bands by L2 norm, and each band is hash-partitioned by id into blocks of bounded size, so
duplicate vectors do not cause skew. Each query first probes one block of the highest-norm band. Its k-th best score
becomes a lower bound that prunes bands whose norms are too small and limits the search radius in the rest.
Each task indexes one block for a large batch of queries, and Spark keeps the top k results per query across all blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from venuescout.functions.arrays import let, total
from venuescout.llm.collision_index import CollisionIndex, LshParams
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import top_per_group
from venuescout.scratch import materialize, materialize_all

_BLOCK_KEY = ["dimensions", "band", "block"]
_TILE_KEY = [*_BLOCK_KEY, "batch"]
_MAX_TASKS = 100_000

# Norms are bucketed on a log scale with this base, and a bucket is never split across bands.
_NORM_BAND_RATIO = 1.1
_ROUNDING_TOLERANCE = 1e-9


def _l2_norm(vector: Column) -> Column:
    """Compute the L2 norm, scaling by the largest absolute component first to avoid overflow and underflow."""
    max_abs = greatest(array_max(vector), -array_min(vector)).cast("double")
    return let(
        max_abs,
        lambda scale: scale
        * sqrt(total(vector, lambda value: (value / scale) * (value / scale))),
    )


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one finite, non-zero `vector` per `id`, with its `dimensions` and L2 norm (`length`)."""
    vector = col("vector")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    projected = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    valid = projected.where(
        col("id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    deduplicated = valid.groupBy("id").agg(F.min(vector).alias("vector"))
    return deduplicated.withColumns(
        {"dimensions": size(vector), "length": _l2_norm(vector)}
    )


def _hash_bucket(num_buckets: Column | int) -> Column:
    return pmod(xxhash64("id"), lit(num_buckets))


def _assign_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with their `band` and `block`, and each band's number of `blocks` and max norm (`longest`)."""
    bucketed = vectors.withColumn("grade", F.round(log(_NORM_BAND_RATIO, "length")))
    norm_buckets = bucketed.groupBy("dimensions", "grade").agg(
        F.count("*").alias("rows"), F.max("length").alias("longest")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("dimensions").orderBy(desc("grade"))
    ) - col("rows")
    by_band = Window.partitionBy("dimensions", "band")
    band_stats = {
        "blocks": ceil(F.sum("rows").over(by_band) / block_rows),
        "longest": F.max("longest").over(by_band),
    }
    norm_buckets = materialize(
        norm_buckets.withColumn("band", floor(preceding_rows / block_rows)).withColumns(
            band_stats
        )
    )
    block_vectors = skew_join(
        bucketed, norm_buckets, ["dimensions", "grade"]
    ).withColumn("block", _hash_bucket(col("blocks")))
    return (
        block_vectors.select(*_BLOCK_KEY, "id", "vector"),
        norm_buckets.select("dimensions", "band", *band_stats).distinct(),
    )


def _vectors(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .astype(np.float64)
    )


def _search_tile(
    block: pa.Table, batch: pa.Table, count: int, hashing: LshParams, skip_own_id: bool
) -> pa.Table:
    if not len(block) or not len(batch):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    query_ids = batch["id"].to_numpy()
    excluded_rows = np.where(
        skip_own_id & np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
    )
    results = CollisionIndex(_vectors(block), hashing).search(
        _vectors(batch), count, excluded_rows, batch["floor"].to_numpy()
    )
    hit_rows, scores, _ = zip(*results)
    hit_query_ids = np.repeat(query_ids, [len(query_hits) for query_hits in hit_rows])
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": ids[np.concatenate(hit_rows)],
            "score": np.concatenate(scores),
        }
    )


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    skip_own_id: bool = True,
    hashing: LshParams = LshParams(),
    block_rows: int = 16_384,
    batch_rows: int = 131_072,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `count` neighbours per query: `query_id`, 1-based `rank`, `vec_id` and the inner product `score`.

    Every vector is indexed; only the initial search radius is estimated, from 32 vectors per block. Scores are exact
    in double precision, and ties are broken by the smaller id. A query returns fewer than `count` rows only if it has
    fewer candidates. With `skip_own_id`, the vector with the same id as the query is excluded.

    Rows are dropped if their id or vector is null, or the vector is empty, zero, or contains a null or non-finite
    value. Duplicate ids keep their lexicographically smallest valid vector. Only vectors of the same dimension are
    compared. Extra columns are ignored, and the result is empty if either input is empty.
    """
    if count < 1:
        raise ValueError(f"count must be positive, not {count}")
    vectors, queries = materialize_all(
        *(_get_valid_vectors(df, id_column, vector_column) for df in (vectors, queries))
    )
    block_vectors, bands = _assign_blocks(vectors, block_rows)
    num_batches = max(math.ceil(queries.count() / batch_rows), 1)
    num_tasks = min(4 * num_batches * (vectors.count() // block_rows + 1), _MAX_TASKS)

    def search_tile(block: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_tile(block, batch, count, hashing, skip_own_id)

    def search(probes: DataFrame) -> DataFrame:
        batch = pmod(F.hash("id"), lit(num_batches)).alias("batch")
        tile_queries = probes.select(*_BLOCK_KEY, batch, "id", "vector", "floor")
        tile_vectors = block_vectors.join(
            materialize(tile_queries.select(*_TILE_KEY).distinct()), _BLOCK_KEY
        )
        # Re-alias the columns with toDF so Spark does not treat the two sides as an ambiguous self-join.
        blocks, tile_queries = (
            df.toDF(*df.columns).repartition(num_tasks, *_TILE_KEY)
            for df in (tile_vectors, tile_queries)
        )
        cogrouped = blocks.groupBy(*_TILE_KEY).cogroup(tile_queries.groupBy(*_TILE_KEY))
        return cogrouped.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )

    def select_top_k(hits: DataFrame) -> DataFrame:
        return top_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], count, "rank"
        )

    initial_block = _hash_bucket(col("blocks"))
    initial_probes = skew_join(queries, bands.where("band = 0"), ["dimensions"])
    initial_hits = materialize(
        select_top_k(
            search(
                initial_probes.withColumns(
                    {"block": initial_block, "floor": lit(-math.inf)}
                )
            )
        )
    )

    lower_bounds = initial_hits.where(col("rank") == count).selectExpr(
        "query_id AS id", "score AS floor"
    )
    bounded_queries = queries.join(lower_bounds, "id", "left").fillna(
        {"floor": -math.inf}
    )
    can_reach_bound = col("longest") * col("length") * (1 + _ROUNDING_TOLERANCE) >= col(
        "floor"
    )
    probes = skew_join(bounded_queries, bands, ["dimensions"], where=can_reach_bound)
    probes = probes.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    remaining_hits = search(
        probes.where((col("band") > 0) | (col("block") != initial_block))
    )
    return select_top_k(remaining_hits.union(initial_hits.drop("rank"))).select(
        "query_id", "rank", "vec_id", "score"
    )
