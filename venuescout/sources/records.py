"""Shared helpers for the CSV and JSON readers: read files in blocks and reassemble records that span blocks."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    max_by,
    min_by,
    sort_array,
    struct,
)

from venuescout.sources.files import FileEntry

# Boundary type for a fragment that opens or closes mid-record at a block split. Each format defines its other types.
NO_BOUNDARY = 0

# Cap the block size, since a task may hold several copies of a block in memory.
_MAX_BLOCK_BYTES = 32 << 20


def get_splittable_files(
    spark: SparkSession, files: Sequence[FileEntry]
) -> list[FileEntry]:
    """Return the files Spark may split across tasks. The rest are read as one block regardless of parallelism."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_block_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        sql_conf.filesOpenCostInBytes(),
        _MAX_BLOCK_BYTES,
    )
    return [file for file in files if file.size > min_block_bytes]


@lru_cache(maxsize=4)
def _clone_session(
    spark: SparkSession, conf: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in conf - session.conf.getAll.items():
        # The session config may include application-wide settings, which cannot be changed at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a cloned session whose file splits are the same in every scan, even if the executor count changes."""
    block_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        _MAX_BLOCK_BYTES,
    )
    conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    return _clone_session(
        spark,
        frozenset(
            {**conf, "spark.sql.files.maxPartitionBytes": str(block_bytes)}.items()
        ),
    )


def read_delimited_text(
    spark: SparkSession, files: Sequence[FileEntry], separator: str
) -> DataFrame:
    """Read the `text` between separators, in order, with its source `file` and the byte offset of its `block`."""
    session = _with_fixed_splits(spark) if get_splittable_files(spark, files) else spark
    raw_df = session.read.text([file.path for file in files], lineSep=separator)
    df = raw_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS text",
    )
    # Rebind to the caller's session: a union uses the session of its left side, while the scan keeps its own config.
    return (
        df
        if session is spark
        else spark.sql("SELECT '' AS file, 0L AS block, '' AS text LIMIT 0").union(df)
    )


def is_whole() -> Column:
    """Return whether a fragment both `opens` and `closes` at a record boundary."""
    return (col("opens") != NO_BOUNDARY) & (col("closes") != NO_BOUNDARY)


def reassemble_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span blocks, returning `file`, `opens`, `closes` and `text`.

    Each block contains at most two partial records.
    """
    is_record_start = col("opens") != NO_BOUNDARY
    record_number = count_if(is_record_start).over(
        Window.partitionBy("file").orderBy("block", is_record_start)
    )
    records = (
        fragments.where(~is_whole())
        .withColumn("record", record_number)
        .groupBy("file", "record")
    )
    return records.agg(
        min_by("opens", "block").alias("opens"),
        max_by("closes", "block").alias("closes"),
        array_join(sort_array(collect_list(struct("block", "text"))).text, "").alias(
            "text"
        ),
    ).drop("record")
