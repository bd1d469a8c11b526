"""Streaming aggregations of license updates: counts per export day and active licenses per building."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from venuescout.jobs import merge
from venuescout.jobs.merge import LICENSE_KEY, LICENSE_ORDER
from venuescout.operators.skew import semi_join
from venuescout.plans.licenses import (
    active_by_bin,
    active_contributions,
    daily_update_counts,
)
from venuescout.scratch import materialize
from venuescout.sources.warehouse import Warehouse
from venuescout.streaming.runner import MicroBatch, maintain_table

DAILY_COUNTS = "license_daily_counts"
ACTIVE_BY_BIN = "active_licenses_by_bin"
COUNTED_LICENSES = "counted_licenses"

_COUNTED_COLUMNS = (*LICENSE_KEY, "bin", "license_status")


def maintain_daily_counts(
    updates: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `license_daily_counts`, correcting past days for late-arriving updates."""

    def process_batch(batch: MicroBatch) -> None:
        # Null is a valid grouping value, so wrap the upsert key in a struct, where nulls compare as equal.
        batch.store(
            batch.rows.withColumn(
                "group", struct("export_day", "borough", "license_status")
            ),
            ["group"],
        )

    return maintain_table(
        daily_update_counts(updates), warehouse, DAILY_COUNTS, process_batch, interval
    )


def maintain_active_counts(
    updates: DataFrame,
    licenses: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `active_licenses_by_bin`, initializing it from `licenses` on the first run.

    `counted_licenses` tracks each license's contribution so it can be retracted when a newer export arrives.
    The counts are committed first and only once per batch, so a restart between the two writes is safe.
    """
    if not warehouse.has(ACTIVE_BY_BIN):
        warehouse.replace(COUNTED_LICENSES, licenses.select(*_COUNTED_COLUMNS))
        warehouse.replace(
            ACTIVE_BY_BIN,
            active_by_bin(active_contributions(warehouse.read(COUNTED_LICENSES), 1, 1)),
        )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = merge.load_valid_license_updates(warehouse, batch.rows).select(
            *_COUNTED_COLUMNS, *LICENSE_ORDER
        )
        new_df = merge.get_newer_updates(
            warehouse, COUNTED_LICENSES, valid_df, LICENSE_KEY, LICENSE_ORDER
        )
        old_df = semi_join(warehouse.read(COUNTED_LICENSES), new_df, LICENSE_KEY)
        deltas = materialize(
            active_contributions(new_df, 0, 1).unionByName(
                active_contributions(old_df, 0, -1)
            )
        )
        batch.store(
            active_by_bin(batch.with_stored(deltas, ["bin"])), ["bin"], cleared=deltas
        )
        warehouse.upsert(COUNTED_LICENSES, new_df, LICENSE_KEY)

    return maintain_table(updates, warehouse, ACTIVE_BY_BIN, process_batch, interval)
