"""Vectorized processing of UTF-8 texts in chunks of a few megabytes."""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CHUNK_BYTES = 2 << 20
SPACE = ord(" ")
WHITE_SPACE = b" \t\n\x0b\x0c\r"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Group items into consecutive index ranges, each smaller than `limit` in size when its last item is excluded."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer, where string i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[bytes]) -> Texts:
        """Wrap non-null string or binary values. The data buffer of an Arrow array is not copied."""
        array = (
            values.cast(pa.large_binary())
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        _, offsets, data = array.buffers()
        unsliced = cls(
            np.frombuffer(data or b"", np.uint8),
            np.frombuffer(offsets or bytes(8), np.int64),
        )
        return unsliced.between(array.offset, array.offset + len(array))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]].tobytes()

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:stop] for start, stop in pairwise(self.offsets.tolist()))

    def between(self, first: int, stop: int) -> Texts:
        offsets = self.offsets[first : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with ASCII letters lowercased.

    `spaced` stores each word with one trailing space, so consecutive words form a contiguous slice. The words of text
    i run from ``first[i]`` up to ``first[i + 1]``. `origins` holds each word's byte offset in its source text.
    """

    spaced: Texts
    first: np.ndarray
    origins: np.ndarray


def split_words(texts: Texts, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into maximal runs of non-separator bytes. `separators` must include the space character."""
    translation_table = bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    data = np.frombuffer(
        np.insert(texts.data, texts.offsets[1:], SPACE)
        .tobytes()
        .translate(translation_table),
        np.uint8,
    )
    text_starts = texts.offsets + np.arange(len(texts) + 1)
    keep_mask = data != SPACE
    boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    keep_mask[stops] = True
    first_word_indices = np.searchsorted(starts, text_starts)
    source_offsets = starts - np.repeat(text_starts[:-1], np.diff(first_word_indices))
    return Words(
        Texts(data[keep_mask], sizes_to_offsets(stops - starts + 1)),
        first_word_indices,
        source_offsets,
    )


def iter_slices(text: Texts, separators: bytes = WHITE_SPACE) -> Iterator[Texts]:
    """Yield zero-copy slices of a single text, about `CHUNK_BYTES` each, splitting right after a separator."""
    separator_pattern = re.compile(b"[%b]" % re.escape(separators))
    data = text.data
    start = 0
    while start < len(data):
        match = separator_pattern.search(memoryview(data), start + CHUNK_BYTES)
        stop = match.end() if match else len(data)
        yield Texts(data[start:stop], np.array([0, stop - start]))
        start = stop


def split_by_length(texts: Texts) -> Iterator[tuple[Texts, bool]]:
    """Split texts into ordered ``(group, is_long)`` pairs, giving each text over `CHUNK_BYTES` its own group."""
    is_long = np.diff(texts.offsets) > CHUNK_BYTES
    boundaries = np.flatnonzero(is_long[:-1] | is_long[1:]) + 1
    return (
        (texts.between(a, b), is_long[a:b].any())
        for a, b in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def doc_id(column: str) -> Column:
    return col(column).cast("long").alias("doc_id")


def text_bytes(column: str) -> Column:
    """Convert a text column to UTF-8 bytes, replacing nulls with empty strings and malformed sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).cast("binary")


def text_chunks(column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """Split a column into chunks of whole texts, each paired with the index of its first row."""
    texts = Texts.of(column)
    return (
        (start, texts.between(start, stop))
        for start, stop in bounded_ranges(texts.offsets, CHUNK_BYTES)
    )


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy and Python allocate from the C heap, which glibc only trims from the top unless malloc_trim is called.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def with_memory_release(results: Iterator[Result]) -> Iterator[Result]:
    """Yield a task's results, releasing unused memory to the OS before the first and after the last.

    Workers are reused across tasks and allocators retain freed memory, so an idle worker would otherwise stay at its
    peak memory usage.
    """
    _release_unused_memory()
    yield from results
    _release_unused_memory()


def map_texts(
    docs: DataFrame,
    text_column: str,
    passthrough: Sequence[Column],
    func: Callable[[Texts], Sequence],
    columns: str,
) -> DataFrame:
    """Apply `func` to chunks of texts, returning the `passthrough` columns followed by the computed `columns`.

    Requires no shuffle. Besides one Arrow batch, sized by `BATCH_BYTES_SETTING`, a task uses memory proportional to a
    chunk or its longest text, and releases it on completion.
    """
    input_df = docs.select(*passthrough, text_bytes(text_column))
    computed_schema = StructType.fromDDL(columns)
    schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])
    names = schema.names
    types = to_arrow_schema(computed_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_arrays, text_array = batch.columns
            for start, texts in text_chunks(text_array):
                results = [
                    pa.array(values, dtype)
                    for values, dtype in zip(func(texts), types, strict=True)
                ]
                yield pa.record_batch(
                    [
                        *(
                            values.slice(start, len(texts))
                            for values in passthrough_arrays
                        ),
                        *results,
                    ],
                    names,
                )

    return input_df.mapInArrow(
        lambda batches: with_memory_release(process_batches(batches)), schema
    )
