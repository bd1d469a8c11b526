"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from venuescout.session import setting, run_concurrently
from venuescout.sources.files import Files, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


@cache
def _application_folder(spark: SparkSession, root: str) -> str:
    return Files(spark).folder_until_exit(root)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage, cleaned up when the application or scratch scope exits."""
    return f"{_scope.get() or _application_folder(spark, _shared_root(spark))}/{prefix}-{unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Required for jobs that run indefinitely."""
    with Files(spark).temporary_folder(_shared_root(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _write_and_read_back(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `df` once, write it to a scratch table and return that table.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size statistics
    for choosing join strategies. `spark` is the session used to read it back and defaults to that of `df`.
    """
    spark = spark or df.sparkSession
    return _write_and_read_back(spark, df, scratch_folder(spark, "table"))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Materialize the results of `build` and delete the intermediate scratch and shuffle files.

    Shuffle files are removed as soon as each step finishes. By default they remain until JVM garbage collection.
    """
    folder = scratch_folder(spark, "tables")
    with scratch_scope(spark), setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return [
            _write_and_read_back(spark, df, f"{folder}/{index}")
            for index, df in enumerate(build())
        ]
