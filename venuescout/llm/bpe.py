"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary of ranked tokens.

A regex splits text into pre-tokens. Those already in the vocabulary are looked up with a minimal perfect hash.
Each remaining pre-token starts as a linked list of bytes, and a heap selects the lowest-rank adjacent pair to merge.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf

from venuescout.llm.fragments import TokenIds, pack_ids, make_text_encoder
from venuescout.llm.perfect_hash import PerfectHash
from venuescout.llm.pre_tokens import PreTokenizer
from venuescout.llm.texts import Texts, doc_id, map_texts, sizes_to_offsets

# The pre-tokenization regex that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties, and return the ranks of the resulting tokens."""
    size, get_rank = len(piece), ranks.get
    # The token starting at byte i ends at `ends[i]`, where the next one starts; 0 marks a token removed by a merge.
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != stop:
            continue
        ends[start], ends[middle], previous[stop] = stop, 0, start
        if start and (rank := get_rank(piece[previous[start] : stop])) is not None:
            heappush(heap, (rank, previous[start], stop))
        if stop < size and (rank := get_rank(piece[start : ends[stop]])) is not None:
            heappush(heap, (rank, start, ends[stop]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


class BytePairTokenizer:
    """A byte-level BPE tokenizer that uses each token's rank as its id. It has no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) != len(ranks) or min(tokens_by_rank) < 0:
            raise ValueError("Ranks must be distinct and not negative")
        self.size = max(tokens_by_rank) + 1
        self.by_word = pattern == SPLIT_PATTERN
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer(pattern)
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self.size)), pa.large_binary()
        )
        self._hash = PerfectHash.of(list(ranks))
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Load a vocabulary file with one base64 token and its rank per line. Executors do not need the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def look_up(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return the id of each pre-token, or -1 if it is not in the vocabulary."""
        ids = self._id_in_slot[self._hash.slots(pre_tokens)]
        return np.where(
            pc.equal(self._tokens.take(ids), pa.array(pre_tokens, pa.large_binary())),
            ids,
            -1,
        )

    def encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 fragment as packed token ids."""
        pre_tokenized = list(map(self._splitter.split, fragments))
        distinct = list(
            {pre_token for pre_tokens in pre_tokenized for pre_token in pre_tokens}
        )
        packed_ids = {
            pre_token: pack_ids(
                [token_id] if token_id >= 0 else merge_bytes(pre_token, self._ranks)
            )
            for pre_token, token_id in zip(distinct, self.look_up(distinct).tolist())
        }
        return [
            b"".join(map(packed_ids.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]

    def decode(self, ids: TokenIds) -> Texts:
        """Decode each text's token ids to bytes. An out-of-vocabulary id raises `IndexError`."""
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("An id falls in a gap of the vocabulary")
        concatenated = Texts.of(tokens)
        return Texts(concatenated.data, concatenated.offsets[ids.offsets])


def encode_texts(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    *,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids` and, if `with_decoded`, the round-tripped `decoded` bytes.

    Texts are never truncated, and a null or empty text has no tokens. Rows with null ids and duplicate rows each get
    a result, other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    encode = make_text_encoder(
        docs.sparkSession, tokenizer.encode_fragments, tokenizer.by_word
    )

    def encode_batch(texts: Texts) -> list[pa.Array]:
        ids = encode(texts)
        return (
            [ids.to_arrow(), tokenizer.decode(ids).to_arrow()]
            if with_decoded
            else [ids.to_arrow()]
        )

    schema = "ids array<int>, decoded binary" if with_decoded else "ids array<int>"
    return map_texts(docs, text_column, [doc_id(id_column)], encode_batch, schema)


def decoded(ids: Column, tokenizer: BytePairTokenizer) -> Column:
    """Decode token id arrays to bytes. Null arrays and ids produce no bytes; an out-of-vocabulary id fails the job."""

    def decode(column: pa.Array) -> pa.Array:
        batch = TokenIds(
            column.flatten().to_numpy(),
            sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )
        return tokenizer.decode(batch).to_arrow().cast(pa.binary())

    return arrow_udf(decode, "binary")(array_compact(ids))
