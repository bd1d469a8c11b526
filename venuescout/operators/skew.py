"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from venuescout.operators.tables import repartition_by_keys
from venuescout.scratch import materialize
from venuescout.settings import (
    BROADCAST_INPUT_BYTES,
    PAIRS_PER_ROW,
    PAIRS_PER_TASK,
    ROWS_PER_TASK,
    SMALL_INPUT_BYTES,
)

_NUM_BUCKETS = 1 << 16
_MAX_SPLITS = 2_000
_SALT_COLUMNS = ("_salt", "_right_salt")


def input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the source data a DataFrame reads, without triggering a job."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def exceeds_task_capacity(df: DataFrame) -> bool:
    """Return whether a DataFrame's input is too large for a single task."""
    return input_bytes(df) > SMALL_INPUT_BYTES.get(df.sparkSession)


def _all_exceed_broadcast_threshold(*dfs: DataFrame) -> bool:
    """Return whether every input exceeds the lower of the library's and Spark's broadcast thresholds."""
    spark = dfs[0].sparkSession
    spark_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return min(map(input_bytes, dfs)) > min(
        BROADCAST_INPUT_BYTES.get(spark), max(spark_threshold, 0)
    )


def materialize_lookup(lookup: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize `lookup` for a large batch join so Spark plans on its actual size, which may be far below its input size."""
    return (
        materialize(lookup)
        if _all_exceed_broadcast_threshold(lookup, df) and not df.isStreaming
        else lookup
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_BUCKETS)).cast("int")


def _find_hot_buckets(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], weight: Column | None
) -> dict[int, int]:
    """Map each hash bucket of `keys` that is too large for one task to the number of tasks it needs.

    Aggregating by bucket instead of by key bounds the collected result regardless of data size.
    """
    loads = df.select(*keys, lit(1).alias("load"))
    if weight is not None:
        weights = lookup.groupBy(*keys).agg(
            greatest(F.sum(weight), lit(1.0)).alias("weight")
        )
        loads = (
            df.groupBy(*keys)
            .count()
            .join(weights, list(keys))
            .withColumn("load", expr("count * weight"))
        )
    bucket_loads = dict(loads.groupBy(_hash_bucket(keys)).sum("load").collect())
    target_load = max(
        ROWS_PER_TASK.get(df.sparkSession), sum(bucket_loads.values()) / _MAX_SPLITS
    )
    return {
        bucket: math.ceil(load / target_load)
        for bucket, load in bucket_loads.items()
        if load > target_load
    }


def _add_salt(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    splits: Mapping[int, int],
    salt_col: str = "_salt",
) -> tuple[DataFrame, DataFrame]:
    """Salt the `df` rows in each hot bucket and replicate the bucket's `lookup` rows for every salt value.

    The salt is a hash of the row and its input partition ID. Rows within a partition are distributed by value, and
    duplicate rows by partition. A retried task assigns each row the same salt, regardless of the order in which it
    reads them.
    """
    splits_map = map_from_arrays(
        *(lit(list(items)).cast("array<int>") for items in (splits, splits.values()))
    )
    num_splits = coalesce(try_element_at(splits_map, _hash_bucket(keys)), lit(1))
    hashable_cols = [
        df[index] for index, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    ]
    salt = (
        when(
            num_splits > 1,
            pmod(xxhash64(spark_partition_id(), *hashable_cols), num_splits),
        )
        .otherwise(0)
        .cast("int")
    )
    return df.withColumn(salt_col, salt), lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_splits - 1))
    )


def _join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    right_keys = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key) == col(right_key) for key, right_key in right_keys.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *_SALT_COLUMNS, *right_keys.values()
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys` with an optional `where` predicate, handling key skew in `df`.

    A `lookup` with a small input is left for Spark to broadcast; see `materialize_lookup`. Two large inputs use a
    sort-merge join, and if `df` is too large for one task, its hot keys are detected and salted first. When `lookup`
    has array columns or duplicate keys, `weight` gives the cost of matching each of its rows relative to an ordinary
    row, and skew is measured by weighted pair count.

    `how` is "inner", "left", "left_semi" or "left_anti". The join keys must have the same types on
    both sides, and appear once in the result.
    """
    if _all_exceed_broadcast_threshold(df, lookup):
        # Spark's size estimate assumes one element per array, so it would otherwise broadcast entire geometry tables.
        lookup = lookup.hint("merge")
        may_be_skewed = (
            exceeds_task_capacity(df) or weight is not None
        ) and not df.isStreaming
        if may_be_skewed and (splits := _find_hot_buckets(df, lookup, keys, weight)):
            df, lookup = _add_salt(df, lookup, keys, splits)
            keys = [*keys, "_salt"]
    return _join_on_keys(df, lookup, keys, how, where)


def _find_hot_pair_buckets(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[tuple[int, int, int]]:
    """Return (bucket, left splits, right splits) for the hash buckets whose keys produce the most pairs."""
    spark = left.sparkSession
    rows_per_task = ROWS_PER_TASK.get(spark)
    pairs_per_task = PAIRS_PER_TASK.get(spark)

    def count_splits(side: str, other_side: str) -> Column:
        rows_per_split = least(
            pairs_per_task / least(other_side, lit(math.sqrt(pairs_per_task))),
            lit(rows_per_task),
        )
        return F.max(least(ceil(col(side) / rows_per_split), lit(_MAX_SPLITS))).alias(
            side
        )

    key_counts = [
        df.groupBy(*keys).agg(count("*").alias(name))
        for df, name in ((left, "left"), (right, "right"))
    ]
    buckets = key_counts[0].join(key_counts[1], list(keys)).groupBy(_hash_bucket(keys))
    num_tiles = col("left") * col("right")
    hot_buckets = buckets.agg(
        count_splits("left", "right"), count_splits("right", "left")
    ).where(num_tiles > 1)
    return hot_buckets.orderBy(num_tiles.desc()).limit(_MAX_SPLITS).collect()


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join like `skew_join`, but handle skew on both sides, where even small inputs can produce very many pairs.

    Both sides of a hot key are split, and each pair of left and right splits is joined in its own task (Okcan and
    Riedewald, 2011). Near-square tiles limit row replication to the square root of the number of tasks.

    `how` is "inner" or "left_semi". A semi join returns a left row once per right split that contains a match.
    """
    if hot_buckets := _find_hot_pair_buckets(left, right, keys):
        left, right = _add_salt(
            left,
            right,
            keys,
            {bucket: splits for bucket, splits, _ in hot_buckets},
            _SALT_COLUMNS[0],
        )
        right, left = _add_salt(
            right,
            left,
            keys,
            {bucket: splits for bucket, _, splits in hot_buckets},
            _SALT_COLUMNS[1],
        )
        keys = [*keys, *_SALT_COLUMNS]
        left = repartition_by_keys(left, *keys)
        right = repartition_by_keys(right, *keys)
    return _join_on_keys(
        left,
        (
            right.hint("merge")
            if hot_buckets or _all_exceed_broadcast_threshold(left, right)
            else right
        ),
        keys,
        how,
        where,
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `left` rows whose `keys` occur in `right`. Handles skew on either side; a small key set is broadcast."""
    return skew_join(
        left,
        materialize_lookup(right.select(*keys).distinct(), left),
        keys,
        "left_semi",
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `left` rows that `semi_join` excludes, including those with a null key."""
    return skew_join(
        left,
        materialize_lookup(right.select(*keys).distinct(), left),
        keys,
        "left_anti",
    )


class DominantValues(NamedTuple):
    """The dominant value of the `kind` column per key: the global mode (`usual`), or a hot key's own mode.

    If two rows share a key but differ in value, at least one has a non-dominant value, so a search for such pairs can
    start from the non-dominant rows alone. The choice of dominant value affects performance, but never the result.
    """

    kind: str
    usual: object
    exceptions: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Column, value_col: str) -> DominantValues:
        counts = materialize(
            df.dropna(subset=[value_col])
            .groupBy(key.alias("_hot_key"), value_col)
            .count()
        )
        global_mode = (
            counts.groupBy(value_col)
            .agg(F.sum("count").alias("count"))
            .agg(max_by(value_col, "count"))
            .first()[0]
        )
        hot_keys = counts.where(
            col("count") > PAIRS_PER_ROW.get(df.sparkSession)
        ).groupBy("_hot_key")
        hot_keys = hot_keys.agg(
            max_by(value_col, "count").alias("_majority"), F.max("count").alias("count")
        )
        overrides = (
            hot_keys.where(col("_majority") != global_mode)
            .orderBy(desc("count"))
            .limit(_NUM_BUCKETS)
        )
        return cls(value_col, global_mode, materialize(overrides.drop("count")))

    def outside(self, df: DataFrame, *keys: Column) -> DataFrame:
        """Return the rows whose value is null or differs from the dominant value for any of their `keys`."""
        flagged = df.withColumn("_is_inside", lit(True))
        for key in keys:
            is_dominant = col("_is_inside") & (
                col(self.kind) == coalesce("_majority", lit(self.usual))
            )
            flagged = flagged.withColumn("_hot_key", key).join(
                broadcast(self.exceptions), "_hot_key", "left"
            )
            flagged = flagged.select(*df.columns, is_dominant.alias("_is_inside"))
        return flagged.where("_is_inside IS NOT TRUE").drop("_is_inside")
