"""Tests that text processing steps release executor memory, so usage does not accumulate across steps."""

from __future__ import annotations

import os
import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.corpus import documents
from venuescout.llm import queries
from venuescout.llm.quality import quality_score
from venuescout.llm.texts import BATCH_BYTES_SETTING, CHUNK_BYTES, map_texts

VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"
TEXT_BYTES, TEXT_COUNT = 10_000, 6_000


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    session.conf.unset(BATCH_BYTES_SETTING)
    return session


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a documents table with 60 MB of text in a single row group and return its directory."""
    path = tmp_path_factory.mktemp("texts")
    texts = pa.table({"text": ["x" * TEXT_BYTES] * TEXT_COUNT})
    pq.write_table(
        texts,
        path / "documents.parquet",
        compression="none",
        use_dictionary=False,
        write_batch_size=10,
    )
    return str(path)


@pytest.mark.parametrize("step", ["map_texts", "quality_score"])
def test_worker_releases_freed_memory_to_os(spark, step):
    retained_blocks = spark.sparkContext.broadcast([])

    def get_rss_mb(pid: int) -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    def fragment_heap(_) -> np.ndarray:
        """Allocate 200 MB and retain 2 MB scattered across it. Return the worker's PID and RSS packed into one number."""
        blocks = [np.ones(50_000, np.uint8) for _ in range(4_000)]
        retained_blocks.value.extend(blocks[::-100])
        return np.array([float(os.getpid() << 16 | get_rss_mb(os.getpid()))])

    docs = documents(spark, [(1, "one")])
    if step == "map_texts":
        result_df = map_texts(
            docs, "text", [], lambda texts: [fragment_heap(texts)], "worker double"
        )
    else:
        result_df = docs.select(quality_score(SimpleNamespace(predict=fragment_heap)))
    [[packed_pid_rss]] = result_df.collect()
    pid, task_rss_mb = divmod(int(packed_pid_rss), 1 << 16)
    assert get_rss_mb(pid) < task_rss_mb - 120


def test_scan_does_not_retain_row_group_off_heap(plain_session, folder):
    direct_memory = getattr(
        getattr(plain_session._jvm.org.apache.spark.metrics, "DirectPoolMemory$"),
        "MODULE$",
    )
    docs = queries.read_table(plain_session, folder, "documents")
    baseline_bytes = direct_memory.getMetricValue(None)
    assert docs.agg(F.sum(length("text"))).first()[0] == TEXT_BYTES * TEXT_COUNT
    assert (
        direct_memory.getMetricValue(None) - baseline_bytes
        < TEXT_BYTES * TEXT_COUNT / 4
    )


def test_arrow_batches_are_limited_to_chunk_size(plain_session, folder):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs = queries.read_table(plain_session, folder, "documents")
    batch_sizes = [
        row.size for row in docs.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert (
        sum(batch_sizes) >= TEXT_BYTES * TEXT_COUNT
        and max(batch_sizes) < CHUNK_BYTES + 2 * TEXT_BYTES
    )


@pytest.mark.parametrize("prefix", ["", "spark.hadoop."])
def test_read_table_preserves_explicit_session_config(plain_session, folder, prefix):
    plain_session.conf.set(BATCH_BYTES_SETTING, "32m")
    plain_session.conf.set(prefix + VECTORED_IO_KEY, "true")
    queries.read_table(plain_session, folder, "documents")
    assert plain_session.conf.get(BATCH_BYTES_SETTING) == "32m"
    assert plain_session.conf.get(VECTORED_IO_KEY, "true") == "true"
