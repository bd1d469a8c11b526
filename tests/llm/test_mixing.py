"""Tests for source mixing: targets against a reference quota redistribution, and the output blocks, shards and texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.llm import plain_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    uses_python_udf,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows
from venuescout.llm import queries
from venuescout.llm.mixing import mix_sources, permute_index


def _redistribute_quotas(source_sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = source_sizes.total() - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * source_sizes[source]
                for source in uncapped
                if targets[source] > 3 * source_sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def _assert_default_mix(usage_df: DataFrame, rows: list[tuple]) -> None:
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = _redistribute_quotas(
        source_sizes,
        dict(
            zip(
                sorted(source_sizes, key=lambda name: (name is None, name)),
                cycle([5, 2, 1]),
            )
        ),
    )
    usage_rows = collect_sorted_rows(usage_df)
    sampled_counts = Counter()
    assert Counter((row[0], row[1], row[5]) for row in usage_rows) == Counter(
        (doc_id, len(split_words(doc_text)), doc_source)
        for doc_id, doc_text, doc_source in rows
    )
    for _, doc_size, source_size, target, n_sampled, source in usage_rows:
        assert (
            source_size == source_sizes[source]
            and target == pytest.approx(targets[source])
            and 0 <= n_sampled <= 3 * doc_size
        )
        sampled_counts[source] += n_sampled
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def _make_numbered_documents(count: int) -> list[tuple]:
    """Generate documents whose words encode their document ID and offset. About half belong to one source."""
    rng = random.Random(4)
    texts = [
        " ".join(f"{doc_id}:{offset}" for offset in range(rng.choice([1, 7, 30, 120])))
        for doc_id in range(count)
    ]
    return [
        (doc_id, text, rng.choices(["hot", "b", "c", None], [10, 6, 3, 1])[0])
        for doc_id, text in enumerate(texts)
    ]


def test_permute_index_is_a_permutation_for_any_size(spark):
    indices_df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_cols = [
        permute_index(col("index"), col("size"), lit(key)).alias(f"by_{key}")
        for key in (1, 2)
    ]
    rows = collect_sorted_rows(indices_df, "size", "index", *permuted_cols)
    assert sorted((size, permuted) for size, _, permuted, _ in rows) == [
        row[:2] for row in rows
    ]
    assert (
        np.mean(
            [
                index == permuted_1 or permuted_1 == permuted_2
                for _, index, permuted_1, permuted_2 in rows
            ]
        )
        < 0.1
    )


def test_handles_edge_case_rows(spark, at_any_size):
    docs_df = create_edge_case_documents(spark)
    mix = queries.build_default_mix(docs_df)
    _assert_default_mix(mix.usage().drop("placed"), EDGE_CASE_ROWS)
    mixed_df, word_counts = mix.documents(), Counter()
    assert (
        mixed_df.columns == docs_df.columns
        and not uses_python_udf(mixed_df)
        and not uses_python_udf(mix.usage())
    )
    for doc_id, text, conflicting_value in collect_sorted_rows(
        mixed_df, "doc_id", "text", "size"
    ):
        assert conflicting_value == "size"
        word_counts[doc_id] += len(split_words(text))
    assert word_counts == Counter(
        dict(collect_sorted_rows(mix.usage().groupBy("doc_id").sum("taken")))
    )


def test_blocks_are_full_and_no_word_repeats_within_an_epoch(spark):
    rows = _make_numbered_documents(600)
    weights = {"hot": 1, "b": 2, None: 5}
    mix = mix_sources(
        documents(spark, rows), weights, block_tokens=16, shard_blocks=100
    )
    slots = defaultdict(list)
    sampled_counts = Counter()
    source_epochs = set()
    for (
        shard,
        slot,
        position,
        source,
        epoch,
        _,
        doc_id,
        first_token,
        n_tokens,
    ) in collect_sorted_rows(mix.layout()):
        slots[shard, slot] += range(position, position + n_tokens)
        sampled_counts.update(
            (epoch, f"{doc_id}:{offset}")
            for offset in range(first_token, first_token + n_tokens)
        )
        source_epochs.add((source, epoch))
    source_sizes = Counter(source for _, text, source in rows for _ in text.split())
    required_epochs = {
        source: math.ceil(target / source_sizes[source])
        for source, target in _redistribute_quotas(source_sizes, weights).items()
    }
    assert source_epochs == {
        (source, epoch)
        for source, count in required_epochs.items()
        for epoch in range(count)
    }
    assert all(
        positions == list(range(len(positions))) and len(positions) <= 16
        for positions in slots.values()
    )
    assert (
        sum(len(positions) < 16 for positions in slots.values()) <= len(source_epochs)
        and max(sampled_counts.values()) == 1
    )

    passages = collect_sorted_rows(mix.documents(), "doc_id", "text")
    assert Counter(word for _, text in passages for word in text.split()) == Counter(
        word for _, word in sampled_counts
    )
    assert all(text in rows[doc_id][1] for doc_id, text in passages)


def test_sampling_matches_word_level_reference(spark):
    rows = _make_numbered_documents(150) + [(150, None, "b"), (None, "no id", "b")] * 2
    weights = {"hot": 1, "b": 2, None: 5}
    source_sizes = Counter(
        source for _, text, source in rows for _ in split_words(text)
    )
    quotas = {
        source: math.floor(target + 0.5)
        for source, target in _redistribute_quotas(source_sizes, weights).items()
    }
    expected = sum(
        (
            plain_mix.count_sampled_words(rows, source, quota, 16, 7)
            for source, quota in quotas.items()
        ),
        Counter(),
    )
    mix = mix_sources(
        documents(spark, rows), weights, block_tokens=16, shard_blocks=50, seed=7
    )
    layout = collect_sorted_rows(mix.layout(), "doc_id", "first_token", "tokens")
    assert (
        Counter(
            (doc_id, first_token + offset)
            for doc_id, first_token, n_tokens in layout
            for offset in range(n_tokens)
        )
        == expected
    )
    sampled_counts = dict(
        collect_sorted_rows(
            mix.usage().where("taken > 0").groupBy("doc_id").sum("taken")
        )
    )
    assert sampled_counts == Counter(doc_id for doc_id, _ in expected.elements())


def test_shard_source_counts_follow_multinomial_distribution(spark):
    mix = mix_sources(
        documents(spark, _make_numbered_documents(600)),
        {"hot": 3, "b": 1},
        block_tokens=2,
        shard_blocks=64,
    )
    slots = collect_sorted_rows(
        mix.layout().select("shard", "slot", "source").distinct()
    )
    last_shard = max(shard for shard, _, _ in slots)
    shard_sizes = Counter(shard for shard, _, _ in slots if shard < last_shard)
    hot_counts = list(
        Counter(
            shard
            for shard, _, source in slots
            if shard < last_shard and source == "hot"
        ).values()
    )
    assert last_shard > 150 and all(
        abs(size - 64) <= 3 for size in shard_sizes.values()
    )
    assert np.mean(hot_counts) == pytest.approx(48, abs=0.5) and np.var(
        hot_counts
    ) == pytest.approx(64 * 3 / 16, rel=0.35)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, _make_numbered_documents(200))
    weights = {"hot": 1, "b": 1, "c": 1}
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            mix_sources(df, weights, share=0.5, block_tokens=8, seed=seed).usage()
        )
        for df, seed in [(docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_duplicate_rows_are_distributed_across_blocks(spark, at_any_size):
    rows = [(doc_id, "one two", "a") for doc_id in range(1, 600)] + [
        (0, "same row", "a")
    ] * 5_000
    mix = mix_sources(documents(spark, rows), {"a": 1}, block_tokens=400)
    layout = collect_sorted_rows(mix.layout(), "block", "doc_id")
    assert (
        {block for block, doc_id in layout if doc_id == 0}
        == {block for block, doc_id in layout if doc_id}
        == set(range(28))
    )
    assert collect_sorted_rows(mix.documents(), "doc_id", "text", "source") == sorted(
        rows
    )


def test_oversized_mix_caps_every_source_at_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b c d", "x"), (2, "e f", "y"), (3, "", "z")])
    usage_df = mix_sources(
        docs_df, {"x": 1, "y": 9, "z": 1}, share=10, max_epochs=1.5
    ).usage()
    assert collect_sorted_rows(usage_df, "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 3.0, 3),
        (3, 0.0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_yields_empty_mix(spark, rows):
    mix = queries.build_default_mix(documents(spark, rows))
    assert collect_sorted_rows(mix.usage()) == [
        (doc_id, 0, 0, 0.0, 0, source, []) for doc_id, _, source in rows
    ]
    assert mix.documents().isEmpty()


def test_documents_are_ordered_by_shard_and_slot(spark):
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}/{offset}" for offset in range(doc_id % 37)),
            "xyz"[doc_id % 3],
        )
        for doc_id in range(120)
    ]
    mix = mix_sources(
        documents(spark, rows),
        {"x": 5, "y": 2, "z": 1},
        block_tokens=8,
        shard_blocks=20,
    )
    layout = collect_sorted_rows(
        mix.layout(),
        "shard",
        "slot",
        "position",
        "doc_id",
        "epoch",
        "first_token",
        "tokens",
    )
    segment_ends = {
        (doc_id, epoch, first_token + n_tokens)
        for *_, doc_id, epoch, first_token, n_tokens in layout
    }
    first_words = [
        f"{doc_id}/{first_token}"
        for *_, doc_id, epoch, first_token, _ in layout
        if (doc_id, epoch, first_token) not in segment_ends
    ]
    assert (
        layout[-1][0] > 5
        and [row.text.split()[0] for row in mix.documents().collect()] == first_words
    )
    placements = {
        doc_id: [(row[0], row[1], row[-1]) for row in layout if row[3] == doc_id]
        for doc_id, *_ in rows
    }
    assert dict(collect_sorted_rows(mix.usage(), "doc_id", "placed")) == placements


def test_source_mix_query_distributes_sources_across_shards(spark, tmp_path):
    docs_df = spark.range(1_800).selectExpr(
        "id AS doc_id", "repeat('a ', 10240) AS text", "string(id % 3) AS source"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    placements_df = queries.source_mix(spark, str(tmp_path)).selectExpr(
        "source", "inline(placed)"
    )
    block_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(placements_df.groupBy("shard", "source").count())
    }
    for shard, size in enumerate([16_384, 18_000 - 16_384]):
        for source, share in {"0": 5 / 8, "1": 2 / 8, "2": 1 / 8}.items():
            assert block_counts[shard, source] == pytest.approx(
                size * share, abs=4 * (size * share * (1 - share)) ** 0.5
            )


def test_source_mix_query_meets_targets_on_sample_data(spark, sample):
    rows = read_sample_rows(sample.folder, "documents", "doc_id", "text", "source")
    _assert_default_mix(queries.source_mix(spark, sample.folder).drop("placed"), rows)
