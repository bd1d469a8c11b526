"""Exact deduplication using a tree merge of sorted runs of digests.

Each task converts its rows into sorted runs with one record per distinct text. In each round, groups of `fan_in`
shards (the `holder` column) exchange their runs: each takes one slice of their shared digest range and merges the
segments it receives. Each slice is thus reduced along its own binomial tree, and the trees have different roots.
A task never holds more than about one run, and a text takes one record per run however many duplicates it has.

Records are merged only if the full SHA-256 digest, the length and an independent checksum all match. The texts
themselves are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    substring,
    when,
)

from venuescout.llm.rows import ROW_KEY, filter_kept_documents, row_key
from venuescout.llm.texts import Texts, doc_id, map_texts
from venuescout.operators.skew import skew_join
from venuescout.scratch import materialize
from venuescout.settings import CHUNK_ROWS

KeepStrategy = Literal["smallest", "largest"]

_DIGEST_BYTES = 32
_CONTENT_KEY_BYTES = _DIGEST_BYTES + 4 + 8

# Fields are big-endian so that records sort bytewise by content key, with the row to keep first in each group.
_RECORD_DTYPE = np.dtype(
    [
        ("content", f"V{_CONTENT_KEY_BYTES}"),
        ("unnamed", "?"),
        ("rank", ">i8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
_RUNS_SCHEMA = "holder long, slice long, records binary"
_GROUPS_SCHEMA = (
    "content binary, keep_unnamed boolean, keep_rank long, keep_row long, copies long"
)

# An id's rank is the id XOR its strategy's mask. The id to keep has the smallest unsigned rank.
_RANK_MASKS = {"smallest": -(1 << 63), "largest": (1 << 63) - 1}


def _content_key(text: bytes) -> bytes:
    return (
        hashlib.sha256(text).digest()
        + len(text).to_bytes(4)
        + xxhash.xxh3_64_digest(text)
    )


def merge_runs(runs: list[bytes]) -> np.ndarray:
    """Merge runs into one sorted run, keeping the smallest record per content key and summing `copies`.

    NumPy's stable sort of byte strings detects presorted runs and merges them.
    """
    records = np.sort(
        np.frombuffer(b"".join(runs), f"S{_RECORD_DTYPE.itemsize}"), kind="stable"
    ).view(_RECORD_DTYPE)
    group_starts = np.flatnonzero(
        np.concatenate([[True], records["content"][1:] != records["content"][:-1]])
    )
    merged = records[group_starts]
    merged["copies"] = np.add.reduceat(records["copies"], group_starts)
    return merged


def _partition_run(run: np.ndarray, shard_id: int, slice_bits: int) -> pa.Table:
    """Partition a run by digest prefix into one segment per task of the next round."""
    prefixes = np.ndarray(len(run), ">u8", run, strides=run.strides)
    slices, starts = np.unique(prefixes >> (64 - slice_bits), return_index=True)
    segments = [segment.tobytes() for segment in np.split(run, starts[1:])]
    return pa.table(
        {
            "holder": [shard_id] * len(segments),
            "slice": slices.astype(np.int64),
            "records": segments,
        }
    )


def _as_records(batch: pa.RecordBatch) -> bytes:
    records = np.empty(len(batch), _RECORD_DTYPE)
    records["content"] = Texts.of(batch["content"]).data.view(_RECORD_DTYPE["content"])
    records["copies"] = 1
    for name in ("unnamed", "rank", "row"):
        records[name] = batch[name].to_numpy(zero_copy_only=False)
    return records.tobytes()


def _sorted_runs(
    batches: Iterator[pa.RecordBatch], rows_per_run: int
) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(_as_records(batch))
        num_rows += len(batch)
        if num_rows >= rows_per_run:
            yield merge_runs(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield merge_runs(buffer)


def _make_merge_step(slice_bits: int, next_bits: int) -> Callable[[pa.Table], pa.Table]:
    def merge_step(pieces: pa.Table) -> pa.Table:
        shard_id = pieces["holder"][0].as_py() >> (next_bits - slice_bits)
        return _partition_run(
            merge_runs(pieces["records"].to_pylist()), shard_id, next_bits
        )

    return merge_step


def _merge_at_root(pieces: pa.Table) -> pa.Table:
    run = merge_runs(pieces["records"].to_pylist())
    run = run[run["copies"] > 1]
    columns = [pa.array(run["content"].tolist(), pa.binary()), run["unnamed"]]
    columns += [run[name].astype(np.int64) for name in ("rank", "row", "copies")]
    return pa.table(
        columns, ["content", "keep_unnamed", "keep_rank", "keep_row", "copies"]
    )


def _find_duplicate_groups(digests: DataFrame, rank: Column, fan_in: int) -> DataFrame:
    """Return one row per duplicated text, with its occurrence count and the row to keep."""
    spark = digests.sparkSession
    rows_per_run = CHUNK_ROWS.get(spark)
    num_shards = max(
        math.ceil(digests.count() / rows_per_run),
        spark.sparkContext.defaultParallelism,
        2,
    )
    shard_bits = (num_shards - 1).bit_length()
    bits_per_round = fan_in.bit_length() - 1
    # The number of slices in a round equals the number of shards merged together so far.
    levels = [*range(bits_per_round, shard_bits, bits_per_round), shard_bits]

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run_idx, run in enumerate(_sorted_runs(batches, rows_per_run)):
            shard_id = xxhash.xxh64_intdigest(
                run_idx.to_bytes(8), TaskContext.get().partitionId()
            ) % (1 << shard_bits)
            yield from _partition_run(
                run, shard_id >> levels[0], levels[0]
            ).to_batches()

    ranked = digests.select(
        "content",
        rank.isNull().alias("unnamed"),
        coalesce(rank, lit(0)).alias("rank"),
        "row",
    )
    runs = ranked.mapInArrow(build_initial_runs, _RUNS_SCHEMA)
    for slice_bits, next_bits in pairwise(levels):
        runs = runs.groupBy("holder", "slice").applyInArrow(
            _make_merge_step(slice_bits, next_bits), _RUNS_SCHEMA
        )
    return runs.groupBy("slice").applyInArrow(_merge_at_root, _GROUPS_SCHEMA)


def _mark_duplicates(
    docs: DataFrame,
    keep: KeepStrategy,
    fold_case: bool,
    fan_in: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if keep not in _RANK_MASKS:
        raise ValueError(f"keep must be one of {sorted(_RANK_MASKS)}, not {keep!r}")
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"fan_in must be a power of two from 2 up, not {fan_in}")

    def compute_content_keys(texts: Texts) -> list[list[bytes]]:
        return [[_content_key(text.lower() if fold_case else text) for text in texts]]

    passthrough_columns = [doc_id(id_column), *row_key(id_column, text_column)]
    digests = map_texts(
        docs, text_column, passthrough_columns, compute_content_keys, "content binary"
    )
    digests = materialize(digests.withColumn("row", monotonically_increasing_id()))
    mask = lit(_RANK_MASKS[keep])
    duplicate_groups = materialize(
        _find_duplicate_groups(digests, col("doc_id").bitwiseXOR(mask), fan_in)
    )
    is_unique = col("copies").isNull()
    keep_id = when(is_unique, col("doc_id")).when(
        ~col("keep_unnamed"), col("keep_rank").bitwiseXOR(mask)
    )
    return skew_join(digests, duplicate_groups, ["content"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
        substring("content", 1, _DIGEST_BYTES).alias("digest"),
        *ROW_KEY,
    )


def find_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fold_case: bool = False,
    fan_in: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (the retained row's id), `group_size`, `kept` and SHA-256 `digest`.

    With `fold_case`, A-Z are lowercased first. Full texts are compared, and a null text equals the empty string.
    Exactly one row per group is `kept`, even among identical rows; a null id is kept only if its group has no
    non-null id. Other columns are ignored, and empty input returns no rows.
    """
    return _mark_duplicates(docs, keep, fold_case, fan_in, id_column, text_column).drop(
        *ROW_KEY
    )


def drop_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fold_case: bool = False,
    fan_in: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_duplicates` keeps, with all input columns unchanged regardless of their names."""
    marked = _mark_duplicates(docs, keep, fold_case, fan_in, id_column, text_column)
    return filter_kept_documents(docs, row_key(id_column, text_column), marked)
