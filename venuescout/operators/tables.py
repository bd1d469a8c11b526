"""General-purpose DataFrame and aggregation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    max_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LIST_SEPARATOR = "; "


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, for rows that are small but expensive to process.

    Adaptive query execution coalesces by byte size and would leave such rows in a few partitions. A subsequent
    aggregation on the same keys needs no additional shuffle.
    """
    spark = df.sparkSession
    num_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return df.repartition(int(num_partitions), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def sum_where(condition: Column, column: str) -> Column:
    """Sum `column` over a group's rows that match `condition`, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def concat_sorted_distinct(value: Column) -> Column:
    """Concatenate a group's distinct values in code point order, returning null if there are none."""
    values = sort_array(collect_set(value))
    return when(size(values) > 0, array_join(values, LIST_SEPARATOR))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return a group's non-null value with the highest positive count, given pre-aggregated counts.

    Ties go to the smallest value. Pre-aggregating by value avoids processing a large group in a single task.
    """
    sort_key = struct((-col(count_col)).alias("rank"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull() & (col(count_col) > 0), sort_key))[
        "value"
    ]


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_rows = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return latest_rows.select(*keys, "_row.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per group, with a 1-based row number in the column named by `place`.

    Spark pushes this filter down to each task before the shuffle, so a large group shuffles at
    most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(place, row_number).where(col(place) <= limit)
