"""Helpers for vectorized processing of partitions in bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from venuescout.settings import CHUNK_ROWS


def map_chunks(
    df: DataFrame,
    reduce_chunk: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply `reduce_chunk` to each partition in chunks. It must be correct regardless of chunk boundaries."""
    chunk_rows = CHUNK_ROWS.get(df.sparkSession)

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= chunk_rows:
                yield reduce_chunk(pd.concat(buffer, ignore_index=True))
                buffer, num_rows = [], 0
        if num_rows:
            yield reduce_chunk(pd.concat(buffer, ignore_index=True))

    return df.mapInPandas(process_batches, schema)


class Unnested(NamedTuple):
    """Nested lists of points as flat arrays. ``parents[d]`` maps each item at depth d + 1 to its parent list index."""

    x: np.ndarray
    y: np.ndarray
    parents: list[np.ndarray]


def unnest(nested: pa.Array) -> Unnested:
    """Flatten a column of lists of points, nested to any depth. Null lists are treated as empty."""
    parents = []
    while not pa.types.is_struct(nested.type):
        parents.append(
            np.repeat(
                np.arange(len(nested)), nested.value_lengths().fill_null(0).to_numpy()
            )
        )
        nested = nested.flatten()
    return Unnested(nested.field("x").to_numpy(), nested.field("y").to_numpy(), parents)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(sizes))[range_indices],
    )
