"""Spark session setup for the CLI, and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site per column operation takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage, but it is unused with the web UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Let a load write valid and rejected rows concurrently without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A Python worker holds several copies of a batch, so the 64 MB default is expensive for long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A single refresh generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("venuescout").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the Arrow batch size from `SETTINGS`, even if the session was created elsewhere."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    return setting(spark, key, SETTINGS[key])


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently under the caller's job group and return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
