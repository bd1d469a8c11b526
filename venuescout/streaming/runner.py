"""Helpers for reading file streams and applying each micro-batch to a warehouse table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from venuescout.operators.skew import semi_join
from venuescout.scratch import materialize, scratch_scope
from venuescout.sources.inputs import SCHEMAS
from venuescout.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession,
    source: str,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream the files that arrive under `path` (a folder or glob) using the source's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[source]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d").load(path, file_format)


class MicroBatch(NamedTuple):
    """The `rows` of one micro-batch and their target `table`."""

    rows: DataFrame
    number: int
    warehouse: Warehouse
    table: str

    def with_stored(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Union `df` with the table's existing rows that match on `keys`."""
        if not self.warehouse.has(self.table):
            return df
        return df.union(
            semi_join(self.warehouse.read(self.table), df, keys).select(*df.columns)
        )

    def store(
        self, df: DataFrame, keys: Sequence[str], cleared: DataFrame | None = None
    ) -> None:
        """Upsert `df` into the table, skipping the write if this batch was already committed before a restart."""
        if self.warehouse.notes(self.table).get("batch", -1) < self.number:
            self.warehouse.upsert(self.table, df, keys, cleared, {"batch": self.number})


def maintain_table(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    handler: Callable[[MicroBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that updates `table`. Without a trigger `interval`, it stops after the available input.

    The checkpoint is stored in the table's folder to keep batch IDs in sync with the table.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(
                MicroBatch(
                    materialize(batch_df, warehouse.spark), batch_id, warehouse, table
                )
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # Default to RocksDB because the deduplication state holds every delivery ID and can outgrow the heap. The query
    # copies the session config at startup, so the original setting can be restored afterwards.
    conf = stream.sparkSession.conf
    original_provider = conf.get(_STATE_STORE_PROVIDER_KEY, None)
    conf.set(_STATE_STORE_PROVIDER_KEY, original_provider or _ROCKSDB_PROVIDER)
    try:
        return writer.start(checkpointLocation=warehouse.path(f"{table}/_checkpoint"))
    finally:
        if not original_provider:
            conf.unset(_STATE_STORE_PROVIDER_KEY)
