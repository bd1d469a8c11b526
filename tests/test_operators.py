"""Test salted joins, graph operators and the similarity join."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
    session_settings,
    table,
)
from venuescout import settings
from venuescout.operators import graph
from venuescout.operators.similarity import find_similar_texts
from venuescout.operators.skew import skew_join

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = table(
        spark,
        "key string, a int",
        [("hot", 1)] * 60 + [(None, 2)] * 20 + [(str(n), n) for n in range(9)],
    )
    lookup_df = table(
        spark,
        "key string, b int",
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)],
    )
    assert_same_rows(
        skew_join(skewed_df, lookup_df, ["key"], how),
        collect_sorted_rows(skewed_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    ("rows_per_task", "weight"), [("100", None), ("5000", "IF(key = -1, 50, 1)")]
)
def test_skew_join_distributes_duplicate_rows_of_hot_or_high_weight_key(
    spark, as_if_large, rows_per_task, weight
):
    skewed_df = spark.range(9_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    with session_settings(
        spark, {**NO_COALESCE_CONF, settings.ROWS_PER_TASK.name: rows_per_task}
    ):
        joined_df = skew_join(
            skewed_df,
            spark.range(-1, 9_000).toDF("key"),
            ["key"],
            weight=weight and expr(weight),
        )
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("key") == -1).alias("hot")
        )
        hot_key_counts = [
            count for (count,) in collect_sorted_rows(partition_counts_df, "hot")
        ]
    assert sum(hot_key_counts) == 3_000 and max(hot_key_counts) < 1_200


@pytest.mark.parametrize(
    ("rows_per_task", "partners", "weight"), [("100", 1, None), ("5000", 40, 1)]
)
def test_skew_join_distributes_hot_key_from_single_input_partition(
    spark, as_if_large, rows_per_task, partners, weight
):
    skewed_df = (
        spark.range(3_000).selectExpr("id DIV 3000 AS key", "id").repartition(4, "key")
    )
    lookup_df = (
        spark.range(partners).selectExpr("id DIV 3000 AS key").repartition(4, "key")
    )
    with session_settings(
        spark, {**NO_COALESCE_CONF, settings.ROWS_PER_TASK.name: rows_per_task}
    ):
        joined_df = skew_join(
            skewed_df, lookup_df, ["key"], weight=weight and lit(weight)
        )
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 3_000 * partners and max(
        partition_sizes
    ) < 0.4 * sum(partition_sizes)


def test_connected_components_on_long_chains_hubs_and_random_edges(spark, at_any_size):
    rng = random.Random(9)
    edges = list(pairwise(f"chain{i:04}" for i in range(600))) + [
        ("hub", f"spoke{i}") for i in range(400)
    ]
    edges += [
        (f"n{rng.randrange(500)}", f"n{rng.randrange(500)}") for _ in range(350)
    ] + [("loop", "loop")] * 2
    actual = collect_by_key(
        graph.connected_components(table(spark, "source string, target string", edges)),
        "node",
        "component",
    )
    assert brute_force.connected_components(
        actual.items()
    ) == brute_force.connected_components(edges)
    assert len(set(actual.values())) == len(
        set(brute_force.connected_components(edges).values())
    )


def test_empty_graph_has_no_components(spark):
    assert graph.connected_components(
        table(spark, "source string, target string", [])
    ).isEmpty()


def test_shortest_paths_across_areas(spark, as_if_large):
    nodes = [f"n{i:03}" for i in range(301)]
    edges = [
        (a, b, 1, int(a[1:]) // 60)
        for pair in pairwise(nodes)
        for a, b in (pair, pair[::-1])
    ]
    edges_df = table(
        spark,
        "source string, target string, length int, area int",
        [*edges, ("x", "y", 1, 0)],
    )
    origins_df = table(spark, "node string", [("n300",), ("n000",), ("alone",)])
    expected = [
        (node, *min((i, "n000"), (300 - i, "n300"))) for i, node in enumerate(nodes)
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            graph.find_shortest_paths(edges_df, origins_df),
            [*expected, ("alone", 0, "alone")],
        )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similarity_join_finds_all_pairs_meeting_threshold(spark, threshold):
    rng = random.Random(10)

    def mutate(text: str) -> str:
        pos = rng.choice([0, len(text), rng.randrange(len(text))])
        return (
            text[:pos]
            + "".join(rng.choices("xy🎨", k=rng.randint(0, 1 + len(text) // 9)))
            + text[pos + 1 :]
        )

    base_texts = [
        "".join(rng.choices("abcdefgh ", k=size))
        for size in [*range(2, 14), *range(2, 110, 2)]
    ]
    left, right = (
        {mutate(base_text) for base_text in base_texts for _ in range(3)}
        | {"aaaa", "abab"}
        for _ in range(2)
    )
    right |= {"aaa", "baba"}
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for text in left | right
    }
    scores = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a in left
        for b in right
        if trigrams[a]
    ]
    input_dfs = (
        table(spark, "text string", [(text,) for text in [*side, *side, None]])
        for side in (left, right)
    )
    expected = [
        (a, b, score) for a, b, score in scores if a != b and score >= threshold
    ]
    assert len(expected) > 100
    assert_same_rows(find_similar_texts(*input_dfs, threshold), expected)
