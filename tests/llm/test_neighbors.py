"""Tests for collision-counting LSH search against a brute-force inner product search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows, table
from venuescout.llm import neighbors, queries
from venuescout.llm.collision_index import CollisionIndex, LshParams
from venuescout.llm.neighbors import nearest_neighbors

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def _vectors(kind: str, count: int = 3_000) -> np.ndarray:
    rng = np.random.default_rng(5)
    noise = rng.normal(size=(count, 48))
    if kind == "sphere":
        return noise / np.linalg.norm(noise, axis=1, keepdims=True)
    if kind == "lengths":
        return noise * rng.lognormal(0, 1.5, (count, 1))
    if kind == "clusters":
        return rng.normal(size=(12, 48))[rng.integers(12, size=count)] + 0.2 * noise
    return np.where(np.arange(count)[:, None] % 3 == 0, noise[0] + 1e-3 * noise, noise)


def _recall(neighbors_df: DataFrame, vectors: np.ndarray, k: int) -> float:
    """Validate the results and return recall@k. Assumes IDs start at 0 and every 20th vector is a query."""
    results, hits = defaultdict(list), 0
    for query_id, rank, neighbor_id, score in collect_sorted_rows(neighbors_df):
        assert query_id != neighbor_id and score == pytest.approx(
            vectors[query_id] @ vectors[neighbor_id], rel=1e-12
        )
        assert rank == len(results[query_id]) + 1
        results[query_id].append((-score, neighbor_id))
    assert sorted(results) == list(range(0, len(vectors), 20))
    for query_id, ranked in results.items():
        assert ranked == sorted(set(ranked)) and len(ranked) == k
        true_neighbors = [
            neighbor_id
            for neighbor_id in np.argsort(-vectors @ vectors[query_id], kind="stable")
            if neighbor_id != query_id
        ][:k]
        hits += len(
            {neighbor_id for _, neighbor_id in ranked}.intersection(true_neighbors)
        )
    return hits / (k * len(results))


@pytest.mark.parametrize(
    ("kind", "block_rows"),
    [("sphere", 9_000), ("lengths", 9_000), ("clusters", 700), ("hot", 700)],
)
def test_recall(spark, kind, block_rows):
    vectors = _vectors(kind).astype(np.float32).astype(float)
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 10, block_rows=block_rows
    )
    assert _recall(neighbors_df, vectors, 10) >= 0.95


def test_search_prunes_most_candidates_and_min_score_prunes_more():
    vectors = _vectors("sphere", 20_000)
    index = CollisionIndex(vectors, LshParams())
    verified_baseline, verified_with_min_score = (
        sum(
            hits.verified
            for hits in index.search(vectors[:50], 10, np.arange(50), min_score)
        )
        for min_score in (-np.inf, 0.6)
    )
    assert 4 * verified_with_min_score < verified_baseline < 0.15 * 50 * len(vectors)


def test_incremental_collision_counts_match_full_recount():
    vectors = _vectors("sphere", 256)
    index = CollisionIndex(vectors, LshParams())
    centers = vectors[:1] @ index._directions.T
    for small, large in [(0.02, 0.5), (0.5, 0.6), (0.6, 50.0)]:
        (start, stop), (new_start, new_stop) = index._windows(
            centers, small
        ), index._windows(centers, large)
        delta = index._gained_collisions(
            np.append(new_start, stop), np.append(start, new_stop)
        )
        assert (
            index._first_collisions(start, stop) + delta
            == index._first_collisions(new_start, new_stop)
        ).all()


def test_prunes_low_norm_bands(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = neighbors.materialize
    monkeypatch.setattr(
        neighbors,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    vectors = _vectors("lengths").astype(np.float32).astype(float)
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    neighbors_df = nearest_neighbors(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        10,
        block_rows=300,
        batch_rows=100,
    )
    assert _recall(neighbors_df, vectors, 10) >= 0.95
    max_band, max_visited_band = (
        max(collect_sorted_rows(df, "band"))[0]
        for df in (materialized_dfs[0], materialized_dfs[-1])
    )
    assert max_visited_band < max_band / 2


def test_handles_edge_case_rows_ties_and_too_few_candidates(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [9.0, 9.0]),
        (1, [-3e38, 0.0]),
    ]
    rows += [
        (None, [7.0, 7.0]),
        (4, [1.0, 1.0, 1.0]),
        (5, [0.0, 0.5, 0.0]),
        (6, [1.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors_df = with_conflicting_columns(table(spark, VECTORS_SCHEMA, rows))
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.where("vec_id IS NULL OR vec_id NOT IN (1, 2, 3, 5)"), 20
    )
    assert collect_sorted_rows(neighbors_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, float(np.float32(-3e38))),
        (4, 1, 5, 0.5),
    ]


def test_duplicate_vectors_rank_by_id_across_blocks(spark):
    vectors_df = table(
        spark, VECTORS_SCHEMA, [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(900)]
    )
    query_df = vectors_df.where("vec_id = 1")
    assert collect_sorted_rows(
        nearest_neighbors(vectors_df, query_df, 3, block_rows=100), "rank", "vec_id"
    ) == [(1, 0), (2, 2), (3, 3)]
    assert collect_sorted_rows(
        nearest_neighbors(vectors_df, query_df, 2, skip_own_id=False), "rank", "vec_id"
    ) == [(1, 0), (2, 1)]


def test_empty_input_returns_no_neighbors(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(0, [1.0])])
    assert (
        nearest_neighbors(empty_df, single_row_df, 5).isEmpty()
        and nearest_neighbors(single_row_df, empty_df, 5).isEmpty()
    )


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_similar_embeddings_query_recall_on_sample_data(spark, data_dir, tables):
    vectors = np.array(
        [
            row[1]
            for row in sorted(
                read_sample_rows(data_dir / tables, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        _recall(queries.similar_embeddings(spark, str(data_dir / tables)), vectors, 20)
        >= 0.95
    )
