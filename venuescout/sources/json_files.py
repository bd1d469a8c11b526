"""Read objects in parallel from JSON arrays that are too large for one task, regardless of file formatting.

Whether a brace starts an array item depends on the preceding text. The first pass summarizes how each chunk of a block
changes the nesting state, for a start both inside and outside a string, and retains the text at both block edges. A
prefix scan over the summaries resolves the actual state before each chunk. The second pass parses the items contained
in one block; items that span blocks are reassembled from the retained edges. Single-block files are scanned only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    from_json,
    get,
    inline,
    last,
    left,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from venuescout.functions.arrays import let, evaluate_once
from venuescout.scratch import materialize
from venuescout.session import use_small_batches
from venuescout.settings import BROADCAST_BLOCKS
from venuescout.sources.files import FileEntry
from venuescout.sources.records import (
    NO_BOUNDARY,
    is_whole,
    get_splittable_files,
    read_delimited_text,
    reassemble_records,
)

# Boundary types: the start or end of a file, the start of a top-level object, and the start of an array item.
_EDGE_OF_FILE, _OUTERMOST, _ITEM = -1, 1, 2

# Bytes retained at each block edge. Blocks need a third pass only if a longer item spans them.
END_BYTES = 256 << 10

# Approximate bytes scanned at a time. Indexing brackets and quotes takes many times more memory than the text itself.
_CHUNK_BYTES = 1 << 20

# Lookup table from each byte to its depth delta, as a signed byte: 1, -1 or 0. Quotes map to a sentinel value.
_QUOTE = 2
_DEPTH_DELTAS = bytes(
    1 if byte in b"{[" else 255 if byte in b"}]" else _QUOTE * (byte in b'"')
    for byte in range(256)
)

_CHUNK_SUMMARY_SCHEMA = """
    file long, block long, stretch int, ends_block boolean, text binary, flips boolean,
    effects array<struct<change long, least long, open_arrays array<long>>>
"""
_FRAGMENT_SCHEMA = "file long, block long, opens int, closes int, text binary"


class _NestingState(NamedTuple):
    """Parser state at an offset: whether it is in a string, its bracket depth, and whether it is in the target array."""

    quoted: bool = False
    depth: int = 0
    in_array: bool = False


class _BracketIndex:
    """Index of the brackets in a text chunk. The target array is the top-level value or its `member` field."""

    def __init__(self, text: bytes, member: str | None) -> None:
        masked_text = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        deltas = np.frombuffer(masked_text.translate(_DEPTH_DELTAS), np.int8)
        offsets = np.flatnonzero(deltas)
        is_quote = deltas[offsets] == _QUOTE
        array_start_pattern = rf'"{re.escape(member)}"\s*:\s*\[' if member else r"\["
        self.flips = bool(is_quote.sum() % 2)
        self.item_depth = 2 if member else 1
        self._text = np.frombuffer(text, np.uint8)
        self._steps = deltas
        self._marks = offsets[~is_quote]
        self._follows_odd_quotes = np.logical_xor.accumulate(is_quote)[~is_quote]
        self._openings = [
            match.end() - 1
            for match in re.finditer(array_start_pattern.encode(), masked_text)
        ]

    def _outside_strings(self, quoted: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of brackets outside strings, and the relative depths: 0, then the depth after each."""
        offsets = self._marks[self._follows_odd_quotes == quoted]
        return offsets, np.append(0, np.cumsum(self._steps[offsets]))

    def effect(self, quoted: bool) -> tuple[int, int, list[int]]:
        """Return the net depth change, the minimum depth, and the depths inside unclosed candidate target arrays."""
        offsets, depths = self._outside_strings(quoted)
        is_unclosed = (depths == np.minimum.accumulate(depths[::-1])[::-1])[1:]
        return (
            int(depths[-1]),
            int(depths.min()),
            depths[1:][is_unclosed & np.isin(offsets, self._openings)].tolist(),
        )

    def borders(
        self, before: _NestingState
    ) -> tuple[list[tuple[int, int]], _NestingState]:
        """Return the offset and type of each split boundary, and the nesting state at the end of the chunk.

        Only the first and last items of each array are boundaries, so the items between them are parsed as a batch.
        """
        offsets, depths = self._outside_strings(before.quoted)
        depths += before.depth
        if depths.min() < 0:
            raise ValueError(
                "MALFORMED_RECORD: a JSON file closes a bracket that it never opened"
            )
        opens_container = (depths[:-1] < self.item_depth) & (
            depths[1:] == self.item_depth
        )
        container_ids = np.cumsum(opens_container)
        is_target_array = np.append(
            before.in_array, np.isin(offsets[opens_container], self._openings)
        )
        is_object = self._text[offsets] == ord("{")
        types = np.where(is_object & (depths[:-1] == 0), _OUTERMOST, NO_BOUNDARY)
        item_indices = np.flatnonzero(
            is_object
            & (depths[:-1] == self.item_depth)
            & is_target_array[container_ids]
        )
        container_changes = (
            np.diff(container_ids[item_indices], prepend=-1, append=-1) != 0
        )
        types[item_indices[container_changes[:-1] | container_changes[1:]]] = _ITEM
        boundaries = zip(
            offsets[types != NO_BOUNDARY].tolist(), types[types != NO_BOUNDARY].tolist()
        )
        return list(boundaries), _NestingState(
            before.quoted != self.flips, int(depths[-1]), bool(is_target_array[-1])
        )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each block's metadata and text chunks, restoring the brace delimiters that Spark stripped on read."""

    def iter_chunks() -> Iterator[tuple[dict, bytes]]:
        for batch in filter(len, batches):
            pieces = batch["text"].cast(pa.binary())
            chunk_ids = np.cumsum(pc.binary_length(pieces)) // _CHUNK_BYTES
            split_indices = (
                np.flatnonzero(
                    np.diff(batch["file"])
                    | np.diff(batch["block"])
                    | np.diff(chunk_ids)
                )
                + 1
            )
            offsets = np.concatenate([[0], split_indices, [len(batch)]], dtype=np.int32)
            texts = (
                pc.binary_join(pa.ListArray.from_arrays(span, pieces), b"{")[0].as_py()
                for span in pairwise(offsets)
            )
            yield from zip(
                batch.drop_columns("text").take(offsets[:-1]).to_pylist(), texts
            )

    for block, chunks in groupby(iter_chunks(), itemgetter(0)):
        yield block, (
            b"{" + text if index or block["block"] else text
            for index, (_, text) in enumerate(chunks)
        )


def _rechunk_with_edges(
    texts: Iterable[bytes], end_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield `(chunk, is_last)`, splitting before braces only where both edge chunks keep at least `end_bytes`."""
    buffer, is_first = b"", True
    for text in texts:
        buffer += text
        if (
            is_first
            and 0
            < (split_offset := buffer.find(b"{", end_bytes))
            <= len(buffer) - end_bytes
        ):
            yield buffer[:split_offset], False
            buffer, is_first = buffer[split_offset:], False
        if not is_first and (split_offset := buffer.rfind(b"{", 0, -end_bytes)) > 0:
            yield buffer[:split_offset], False
            buffer = buffer[split_offset:]
    yield buffer, True


def _summarize_chunks(
    member: str | None, end_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    for block, texts in _group_by_block(batches):
        for index, (text, is_last) in enumerate(_rechunk_with_edges(texts, end_bytes)):
            brackets, edge_text = _BracketIndex(text, member), (
                text if is_last or not index else None
            )
            effects = [brackets.effect(quoted) for quoted in (False, True)]
            yield [
                (
                    block["file"],
                    block["block"],
                    index,
                    is_last,
                    edge_text,
                    brackets.flips,
                    effects,
                )
            ]


def _split_fragments(
    member: str | None, place: dict, texts: Iterable[bytes]
) -> Iterator[list[tuple]]:
    """Split text from one block into fragments at its boundaries. A `place` with no nesting state is a whole file."""
    is_whole_file = place.get("depth") is None
    key = (place["file"], place["block"])
    if is_whole_file and place["block"]:
        raise RuntimeError(
            "A JSON file was a single block when it was opened, and no longer is"
        )
    state = (
        _NestingState()
        if is_whole_file
        else _NestingState(*map(place.get, _NestingState._fields))
    )
    start_type = NO_BOUNDARY if place["block"] else _EDGE_OF_FILE
    buffer = []
    for text in texts:
        boundaries, state = _BracketIndex(text, member).borders(state)
        fragments, start = [], 0
        for end, end_type in boundaries:
            fragments.append(
                (*key, start_type, end_type, b"".join([*buffer, text[start:end]]))
            )
            start_type, buffer, start = end_type, [], end
        buffer.append(text[start:])
        yield fragments
    yield [
        (
            *key,
            start_type,
            _EDGE_OF_FILE if is_whole_file or place["ends_file"] else NO_BOUNDARY,
            b"".join(buffer),
        )
    ]


def _split_blocks(
    member: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    return (
        fragments
        for block, texts in _group_by_block(batches)
        for fragments in _split_fragments(member, block, texts)
    )


def _extract_edge_fragments(
    member: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    """Yield each block's first and last fragments from its edge chunks, with null text if one exceeds its chunk."""
    for edge in (row for batch in batches for row in batch.to_pylist()):
        fragments = [
            fragment
            for group in _split_fragments(member, edge, [edge["text"]])
            for fragment in group
        ]
        if edge["ends_block"] and not edge["stretch"]:
            yield fragments[:1] + fragments[1:][-1:]
        else:
            yield [
                (
                    fragments[-1 if edge["ends_block"] else 0]
                    if len(fragments) > 1
                    else (*fragments[0][:-1], None)
                )
            ]


def _map_in_arrow(df: DataFrame, func: partial, columns: str) -> DataFrame:
    """Apply `mapInArrow` with a function that yields lists of tuples."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(map(list, zip(*rows))), schema=schema)
            for rows in func(batches)
            if rows
        )

    return df.mapInArrow(map_batches, columns)


def _with_nesting_state(notes: DataFrame) -> DataFrame:
    """Compute the nesting state before each chunk from per-file running totals. Text is dropped before windowing."""
    file_window = Window.partitionBy("file").orderBy("block", "stretch")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    effect = col("effects")[col("quoted").cast("int")]
    relative_item_depth = col("item_depth") - col("depth")
    ends_in_array = when(
        effect.least < relative_item_depth,
        array_contains(effect.open_arrays, relative_item_depth),
    )
    return (
        notes.drop("text")
        .withColumn("quoted", count_if("flips").over(preceding_window) % 2 == 1)
        .withColumn(
            "depth", coalesce(F.sum(effect.change).over(preceding_window), lit(0))
        )
        .withColumn(
            "in_array",
            last(ends_in_array, True).over(preceding_window).eqNullSafe(True),
        )
        .withColumn(
            "ends_file", col("block") == F.max("block").over(Window.partitionBy("file"))
        )
        .select("file", "block", "stretch", *_NestingState._fields, "ends_file")
    )


def _join_block_start_state(
    pieces: DataFrame, states_df: DataFrame, how: str
) -> DataFrame:
    """Join each row of `pieces` to the nesting state at the start of its block, preserving row order within blocks."""
    starts_df = states_df.where("stretch = 0").drop("stretch")
    if starts_df.count() <= BROADCAST_BLOCKS.get(pieces.sparkSession):
        return pieces.join(broadcast(starts_df), ["file", "block"], how)
    indexed_df = pieces.withColumn("number", monotonically_increasing_id()).join(
        starts_df, ["file", "block"], how
    )
    return (
        indexed_df.repartition("file", "block")
        .sortWithinPartitions("file", "block", "number")
        .drop("number")
    )


def _read_fragments(
    spark: SparkSession, files: Sequence[FileEntry], member: str | None
) -> DataFrame:
    """Read the full text of the files as fragments, each running from one boundary to the next."""

    def to_fragments(df: DataFrame, func: partial) -> DataFrame:
        return _map_in_arrow(df, func, _FRAGMENT_SCHEMA).withColumn(
            "text", col("text").cast("string")
        )

    def read_pieces(entries: Sequence[FileEntry]) -> DataFrame:
        return read_delimited_text(spark, entries, "{").selectExpr(
            "xxhash64(file) AS file", "block", "binary(text) AS text"
        )

    splittable_files = get_splittable_files(spark, files)
    split_blocks = partial(_split_blocks, member)
    if not splittable_files:
        return to_fragments(read_pieces(files), split_blocks)
    pieces = read_pieces(splittable_files)
    summaries_df = materialize(
        _map_in_arrow(
            pieces, partial(_summarize_chunks, member, END_BYTES), _CHUNK_SUMMARY_SCHEMA
        )
    )
    states_df = materialize(
        _with_nesting_state(
            summaries_df.withColumn("item_depth", lit(2 if member else 1))
        )
    )
    edge_chunks_df = (
        summaries_df.where("text IS NOT NULL")
        .drop("flips", "effects")
        .join(states_df, ["file", "block", "stretch"])
    )
    with use_small_batches(spark):
        edges_df = materialize(
            to_fragments(edge_chunks_df, partial(_extract_edge_fragments, member))
        )
    truncated_df = edges_df.where("text IS NULL").select("file", "block")
    if not truncated_df.isEmpty():
        rescanned_df = to_fragments(
            _join_block_start_state(
                pieces,
                states_df.join(truncated_df, ["file", "block"], "left_semi"),
                "inner",
            ),
            split_blocks,
        )
        edges_df = edges_df.join(truncated_df, ["file", "block"], "left_anti").union(
            materialize(rescanned_df.where(~is_whole()))
        )
    complete_df = to_fragments(
        _join_block_start_state(pieces, states_df, "left"), split_blocks
    ).where(is_whole())
    if single_block_files := sorted(set(files) - set(splittable_files)):
        complete_df = complete_df.union(
            to_fragments(read_pieces(single_block_files), split_blocks)
        )
    return complete_df.drop("block").unionByName(reassemble_records(edges_df))


def read_json_array(
    spark: SparkSession,
    files: Sequence[FileEntry],
    schema: StructType,
    member: str | None = None,
) -> DataFrame:
    """Read each file's top-level JSON array into one row per object. A malformed file fails the read.

    If `member` is set, a file instead contains any number of objects, and items are read from that array field of each.
    Each fragment is wrapped into a small, valid document with the same structure and parsed by Spark.
    """
    text = col("text")
    is_continued = col("closes") == _ITEM
    fragments_df = _read_fragments(spark, files, member)
    if member:
        fragments_df = fragments_df.where(
            (col("opens") != _EDGE_OF_FILE) | text.rlike(r"\S")
        )
    prefix, suffix = (f'{{"{member}":[', "{}]}") if member else ("[", "{}]")
    document_json = concat_ws(
        "", when(col("opens") == _ITEM, prefix), text, when(is_continued, suffix)
    )
    document_schema = (
        StructType().add(member, ArrayType(schema)) if member else ArrayType(schema)
    )

    def extract_items(documents: Column) -> Column:
        error = raise_error(
            concat(
                lit("MALFORMED_RECORD: not one JSON document: "), left(text, lit(200))
            )
        )
        is_single_document = (size(documents) == 1) & get(documents, 0).isNotNull()
        return when(
            is_single_document, documents[0][member] if member else documents[0]
        ).otherwise(error)

    # Wrap the document in an array so that trailing content raises an error instead of being ignored.
    array_json = concat(lit("["), document_json, lit("]"))
    documents = from_json(
        array_json,
        ArrayType(document_schema),
        {"mode": "FAILFAST", "allowSingleQuotes": "false"},
    )
    parsed_df = fragments_df.select(
        is_continued.cast("int").alias("added"),
        evaluate_once(let(documents, extract_items)).alias("items"),
    )
    return parsed_df.select(inline(F.slice("items", 1, size("items") - col("added"))))
