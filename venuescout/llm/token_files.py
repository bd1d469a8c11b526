"""Read and write a tokenized corpus as Huffman-coded files, sorted by ascending document id.

The folder holds three Parquet tables, so Spark's writers can commit it on any file system:

``code``
    The code length of each token id in the corpus, which is enough to rebuild the canonical Huffman code.
``pages``
    One file per `shard`. Each row holds consecutive documents: their `doc_ids` and `sizes`, the `offset` of their first
    token in the shard, their token ids as one bitstream (`bits`), and the `checkpoints` where its blocks start. Blocks
    can be decoded independently. `checksum` is the CRC-32 of the token ids as little-endian 32-bit integers.
``shards``
    The global token offset of each shard (`shard_start`) and the number of tokens per block (`block_ids`). This table
    is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from string import ascii_lowercase
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from tokenizers import Encoding, Tokenizer

from venuescout.llm.fragments import ID_TYPE, TokenIds, pack_ids, make_text_encoder
from venuescout.llm.huffman import EncodedIds, HuffmanCode, compute_code_lengths
from venuescout.llm.rows import join_lookup
from venuescout.llm.texts import (
    Texts,
    bounded_ranges,
    doc_id,
    map_texts,
    sizes_to_offsets,
    text_chunks,
)
from venuescout.scratch import scratch_folder, scratch_scope

_CODE_SCHEMA = "token_id long, bits int"
_PAGES_SCHEMA = (
    "shard int, offset long, tokens long, doc_ids array<long>, sizes array<long>, "
    "checkpoints array<long>, bits binary, checksum long"
)
_SHARDS_SCHEMA = "shard int, shard_start long, block_ids int"
_CHARACTERS_PER_CALL = 1 << 10
# Small row groups keep a reader's batch of pages small, and let several tasks share a file.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class FragmentTokenizer(Protocol):
    """Tokenizer interface for the writer. Ids are below `size`, and `by_word` allows encoding words independently."""

    size: int
    by_word: bool

    def encode_fragments(self, fragments: list[bytes]) -> list[bytes]: ...


class LibraryTokenizer:
    """Wrapper for a `tokenizers.Tokenizer` that encodes without adding special tokens, padding or truncating.

    `by_word` is several times faster, but produces the same ids only if the tokenizer drops all whitespace and always
    splits on whitespace and between a letter and punctuation.
    """

    def __init__(self, path: str | Path, *, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self.by_word = by_word
        self._model_takes_plain_words = by_word and self._leaves_plain_words_alone()

    def _leaves_plain_words_alone(self) -> bool:
        """Check whether lowercase ASCII words reach the model unchanged, so preprocessing can be skipped for them."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = (
            normalizer.normalize_str(f" {ascii_lowercase}")
            if normalizer is not None
            else f" {ascii_lowercase}"
        )
        words = (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(probe)]
            if pre_tokenizer is not None
            else [probe]
        )
        return words == [ascii_lowercase] and not any(map(str.isalpha, added_tokens))

    def encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each UTF-8 fragment."""
        if not self.by_word:
            return [
                pack_ids(self._encode(fragment.decode()).ids) for fragment in fragments
            ]
        words = [fragment.lstrip(b" ") for fragment in fragments]
        tokenize = self._tokenizer.model.tokenize
        plain_mask = [
            self._model_takes_plain_words and word.isalpha() and word.islower()
            for word in words
        ]
        fallback_ids = iter(
            self._encode_together(
                [
                    word.decode()
                    for word, is_plain in zip(words, plain_mask)
                    if not is_plain
                ]
            )
        )
        return [
            (
                pack_ids([token.id for token in tokenize(word.decode())])
                if is_plain
                else next(fallback_ids)
            )
            for word, is_plain in zip(words, plain_mask)
        ]

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        """Encode words in space-joined batches, then split the ids back into words by token start offset."""
        word_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        packed: list[bytes] = []
        for first, stop in bounded_ranges(word_starts, _CHARACTERS_PER_CALL):
            encoding = self._encode(" ".join(texts[first:stop]))
            token_starts = [start for start, _ in encoding.offsets]
            offsets = np.searchsorted(
                token_starts, word_starts[first : stop + 1] - word_starts[first]
            )
            packed += TokenIds(np.array(encoding.ids, ID_TYPE), offsets).pack()
        return packed

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)


def _tokenize(
    docs: DataFrame,
    tokenizer: FragmentTokenizer,
    end_id: int | None,
    id_type: np.dtype,
    columns: tuple[str, str],
) -> DataFrame:
    """Tokenize documents into a scratch table of `doc_id`, packed `ids` and two tie-breakers for duplicate doc ids."""
    spark, (id_column, text_column) = docs.sparkSession, columns
    encode = make_text_encoder(spark, tokenizer.encode_fragments, tokenizer.by_word)

    def tokenize_chunk(texts: Texts) -> list[pa.Array]:
        ids = encode(texts)
        if end_id is not None:
            ids = TokenIds(
                np.insert(ids.values, ids.offsets[1:], end_id),
                ids.offsets + np.arange(len(texts) + 1),
            )
        return [ids.pack(id_type).to_arrow()]

    tokens = map_texts(
        docs, text_column, [doc_id(id_column)], tokenize_chunk, "ids binary"
    )
    tokens = tokens.withColumns(
        {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
    )
    folder = scratch_folder(spark, "ids")
    tokens.write.parquet(folder, compression="zstd")
    return spark.read.schema(tokens.schema).parquet(folder)


def _count_ids(tokens: DataFrame, vocab_size: int, id_type: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task emits at most one row per token id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for _, packed in text_chunks(batch["ids"]):
                counts += np.bincount(packed.data.view(id_type), minlength=vocab_size)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "token_id long, count long"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, ID_TYPE))


def _write_pages(
    lengths: np.ndarray,
    block_ids: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    code, offset = HuffmanCode(lengths, block_ids), 0
    for batch in batches:
        for start, packed in text_chunks(batch["ids"]):
            ids = TokenIds.unpack(packed, id_type)
            encoded = code.encode(ids.values)
            page = {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "tokens": [len(ids.values)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(packed)], batch["doc_id"].slice(start, len(packed))
                ),
                "sizes": [np.diff(ids.offsets)],
                "checkpoints": [encoded.checkpoints],
                "bits": [encoded.bits],
                "checksum": [_checksum(ids.values)],
            }
            yield pa.record_batch(page)
            offset += len(ids.values)


def write_token_files(
    docs: DataFrame,
    tokenizer: FragmentTokenizer,
    folder: str,
    *,
    end_id: int | None = None,
    max_code_bits: int = 20,
    block_ids: int = 256,
    shard_ids: int = 1 << 25,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document in full, append `end_id` if given, and write the ids to a new `folder` on shared storage.

    The Huffman code is built from corpus-wide token counts. Each shard holds about `shard_ids` tokens, or fewer if
    needed to use all cores; documents are never split. A null or empty text produces only the end id. Null document ids
    sort last. Rows with duplicate ids are all written, in an arbitrary but deterministic order. Extra columns are
    ignored, and empty input produces an empty corpus. The write fails rather than overwrite tables in `folder`.
    """
    if min(block_ids, shard_ids) < 1 or (end_id or 0) < 0:
        raise ValueError(
            "Blocks and shards need a positive size, and the end id must not be negative"
        )
    spark = docs.sparkSession
    vocab_size = max(tokenizer.size, (end_id or 0) + 1)
    id_type = np.dtype("<u2") if vocab_size <= 1 << 16 else ID_TYPE
    with scratch_scope(spark):
        tokens = _tokenize(docs, tokenizer, end_id, id_type, (id_column, text_column))
        counts = _count_ids(tokens, vocab_size, id_type)
        lengths = compute_code_lengths(counts, max_code_bits)
        code_table = pa.table(
            {
                "token_id": np.flatnonzero(lengths),
                "bits": lengths[lengths > 0].astype(np.int32),
            }
        )
        spark.createDataFrame(code_table, _CODE_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/code"
        )

        num_shards = max(
            math.ceil(counts.sum() / shard_ids), spark.sparkContext.defaultParallelism
        )
        sort_keys = [col("doc_id").asc_nulls_last(), "content", "row"]
        sorted_tokens = (
            tokens.repartitionByRange(num_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "ids")
        )
        pages = sorted_tokens.mapInArrow(
            partial(_write_pages, lengths, block_ids, id_type), _PAGES_SCHEMA
        )
        pages.write.options(**_ROW_GROUP_OPTIONS).parquet(f"{folder}/pages")

    totals = (
        spark.read.schema(_PAGES_SCHEMA)
        .parquet(f"{folder}/pages")
        .groupBy("shard")
        .agg(F.sum("tokens").alias("tokens"))
    )
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shard_index = totals.select(
        "shard", shard_start.alias("shard_start"), lit(block_ids).alias("block_ids")
    )
    shard_index.write.parquet(f"{folder}/shards")


def _read_pages(
    lengths: np.ndarray, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = None
    for page in (page for batch in batches for page in batch.to_struct_array()):
        code = code or HuffmanCode(lengths, page["block_ids"].as_py())
        offsets = sizes_to_offsets(page["sizes"].values.to_numpy())
        encoded = EncodedIds(
            page["bits"].as_py(), page["checkpoints"].values.to_numpy()
        )
        ids = TokenIds(code.decode(encoded, offsets[-1]), offsets)
        if _checksum(ids.values) != page["checksum"].as_py():
            raise ValueError(
                f"The page at offset {page['offset']} of shard {page['shard']} is damaged"
            )
        documents = {
            "doc_id": page["doc_ids"].values,
            "start": page["shard_start"].as_py()
            + page["offset"].as_py()
            + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": (
                ids.pack().to_arrow().cast(pa.binary()) if packed else ids.to_arrow()
            ),
        }
        yield pa.record_batch(documents)


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read `folder` as one row per document, with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is set, a binary value of little-endian unsigned 32-bit integers. The job fails
    if a page's decoded ids do not match its checksum.
    """
    code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{folder}/code").toArrow()
    token_ids = code_table["token_id"].to_numpy()
    lengths = np.zeros(token_ids.max(initial=0) + 1, np.uint8)
    lengths[token_ids] = code_table["bits"].to_numpy()
    pages = spark.read.schema(_PAGES_SCHEMA).parquet(f"{folder}/pages")
    pages_with_offsets = join_lookup(
        pages, spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards"), "shard"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return pages_with_offsets.mapInArrow(partial(_read_pages, lengths, packed), schema)
