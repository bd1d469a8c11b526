"""Helpers for joining decisions computed on narrow tables back to the full documents.

Ids may be null or duplicated, so the join key combines the id with a hash of the columns the decision was based on.
Rows with the same id and hash are duplicates that no operator can distinguish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    to_json,
    xxhash64,
)

from venuescout.operators.skew import skew_join
from venuescout.operators.tables import top_per_group
from venuescout.scratch import materialize

ROW_KEY = ["row_id", "row_hash"]

_MAX_BROADCAST_ROWS = 2_000_000


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join a narrow, materialized lookup table on `key`: broadcast if its row count is small, otherwise shuffle."""
    if lookup.count() <= _MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), key)
    return skew_join(df, lookup, [key])


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build the two `ROW_KEY` columns, which are never null."""
    identifier = col(id_column).cast("long")
    content = [col(name).cast("string") for name in content_columns]
    null_flags = [column.isNull() for column in (identifier, *content)]
    return [
        coalesce(identifier, lit(0)).alias("row_id"),
        xxhash64(*null_flags, *content).alias("row_hash"),
    ]


def wrap_with_key(docs: DataFrame, key_columns: Sequence[Column]) -> DataFrame:
    """Select the key columns and nest all input columns in a `document` struct to avoid name collisions."""
    return docs.select(*key_columns, struct("*").alias("document"))


def apply_dedup_decisions(keyed_docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `wrap_with_key` output per key marked as `kept`. Every row must have a decision.

    Only dropped or duplicate keys are joined to the documents, and only rows with duplicate keys are ranked.
    """
    key_stats = decisions.groupBy(*ROW_KEY).agg(
        count("*").alias("twins"), bool_or("kept").alias("kept")
    )
    affected_keys = materialize(key_stats.where((col("twins") > 1) | ~col("kept")))
    if affected_keys.where("twins > 1").isEmpty():
        return keyed_docs.join(affected_keys, ROW_KEY, "left_anti")
    unaffected_docs = skew_join(
        keyed_docs, affected_keys.select(*ROW_KEY), ROW_KEY, "left_anti"
    )
    duplicate_docs = skew_join(
        keyed_docs, affected_keys.where("kept").select(*ROW_KEY), ROW_KEY, "left_semi"
    )
    return unaffected_docs.union(
        top_per_group(duplicate_docs, ROW_KEY, [to_json("document")], 1).drop("place")
    )


def filter_kept_documents(
    docs: DataFrame, key_columns: Sequence[Column], decisions: DataFrame
) -> DataFrame:
    """Return the rows of `docs` that `decisions` marks as `kept`, preserving all columns."""
    return apply_dedup_decisions(wrap_with_key(docs, key_columns), decisions).select(
        "document.*"
    )
