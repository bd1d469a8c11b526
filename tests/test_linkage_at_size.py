"""Tests that record linkage finds every matching pair with low disk usage."""

from __future__ import annotations

import random
from pathlib import Path
from tests.support import create_loaded_df, collect_sorted_rows
from venuescout import scratch


def _random_name(rng: random.Random) -> str:
    return "".join(rng.choices("abcdefghijklmnop", k=24))


def test_materialization_cleans_up_intermediate_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    counts_df = (
        spark.range(100).selectExpr("id % 2 AS parity").groupBy("parity").count()
    )
    [materialized_df] = scratch.materialize_and_clean_up(spark, lambda: [counts_df])
    assert collect_sorted_rows(materialized_df) == [(0, 50), (1, 50)]
    assert list_shuffle_files() <= files_before
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) is None
