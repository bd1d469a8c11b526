"""Tests for Huffman coding and for a lossless round trip of `tokenizers` library output through token files."""

from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    read_sample_rows,
    get_tokenizer_path,
)
from tests.llm.test_bpe import EDGE_CASE_TEXTS, SINGLE_BYTE_VOCAB
from tests.support import assert_same_rows, collect_sorted_rows
from venuescout.llm import queries
from venuescout.llm.bpe import BytePairTokenizer
from venuescout.llm.fragments import FragmentCache
from venuescout.llm.huffman import EncodedIds, HuffmanCode, compute_code_lengths
from venuescout.llm.texts import Texts
from venuescout.llm.token_files import (
    LibraryTokenizer,
    read_token_files,
    write_token_files,
)


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer() -> LibraryTokenizer:
    return LibraryTokenizer(
        get_tokenizer_path(queries.WORD_TOKENIZER_FILE), by_word=True
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    lengths = compute_code_lengths(np.array([0, *counts]), limit).tolist()
    feasible_lengths = [
        candidate
        for candidate in product(range(1, limit + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in feasible_lengths
    assert np.dot(lengths[1:], counts) == (np.array(feasible_lengths) @ counts).min()


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_canonical_codes_match_hand_computed_values():
    encoded = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), 2).encode(
        np.array([1, 4, 0, 3, 1])
    )
    assert encoded.bits == bytes(
        [0b0_10_110_11, 0b1_0_000000]
    ) and encoded.checkpoints.tolist() == [0, 3, 9]


@pytest.mark.parametrize(
    ("count", "limit"), [(0, 8), (1, 8), (64, 6), (65, 24), (5_000, 24), (5_000, 6)]
)
def test_blocks_decode_independently(count, limit):
    lengths = compute_code_lengths(2 ** np.arange(40), limit)
    code = HuffmanCode(lengths, 64)
    ids = np.random.default_rng(count).integers(40, size=count)
    encoded = code.encode(ids)
    assert lengths.max() == limit and np.array_equal(code.decode(encoded, count), ids)
    for block, checkpoint in enumerate(encoded.checkpoints):
        expected_ids = ids[64 * block : 64 * block + 64]
        encoded_block = EncodedIds(
            encoded.bits[checkpoint // 8 :], np.array([checkpoint % 8])
        )
        assert np.array_equal(
            code.decode(encoded_block, len(expected_ids)), expected_ids
        )


@settings(deadline=None, database=None, max_examples=500)
@given(texts=EDGE_CASE_TEXTS)
def test_fragment_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    ids = FragmentCache(tokenizer.encode_fragments).encode(
        Texts.of([text.encode() for text in texts])
    )
    assert ids.to_arrow().to_pylist() == list(map(plain_ids, texts))


@pytest.mark.parametrize(
    ("by_word", "end_id"), [(True, 1), (False, 70_000), (True, None)]
)
def test_handles_edge_case_rows(spark, tmp_path, plain_ids, by_word, end_id):
    library_tokenizer = LibraryTokenizer(
        get_tokenizer_path(queries.WORD_TOKENIZER_FILE), by_word=by_word
    )
    write_token_files(
        create_edge_case_documents(spark),
        library_tokenizer,
        str(tmp_path),
        end_id=end_id,
    )
    stored_df = read_token_files(spark, str(tmp_path))
    expected = [
        (doc_id, plain_ids(text) + [end_id] * (end_id is not None))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(stored_df.select("doc_id", "ids"), expected)
    starts, token_counts, doc_ids = zip(
        *collect_sorted_rows(
            stored_df.where("n_tokens > 0"), "start", "n_tokens", "doc_id"
        )
    )
    assert list(starts) == [0, *accumulate(token_counts[:-1])]
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )


def test_files_are_sorted_by_doc_id_and_compressed(spark, tmp_path, tokenizer):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 300))
            for doc_id in random.Random(1).sample(range(500), 500)
        ],
    )
    write_token_files(docs_df, tokenizer, str(tmp_path), shard_ids=20_000)
    files = sorted(tmp_path.glob("pages/part-*"))
    pages = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    assert len(files) > 10 and [
        doc_id for doc_ids in pages["doc_ids"] for doc_id in doc_ids
    ] == list(range(500))
    assert sum(map(len, pages["bits"])) < 1.1 * sum(pages["tokens"])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df.limit(1), tokenizer, str(tmp_path))


def test_detects_corrupted_page(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "abcabca")]),
        BytePairTokenizer(SINGLE_BYTE_VOCAB),
        str(tmp_path / "good"),
    )
    # Copy the token files, deliberately corrupting the encoded page data.
    for name in ("code", "shards", "pages"):
        df = spark.read.parquet(str(tmp_path / "good" / name))
        df = (
            df.selectExpr("* EXCEPT (bits)", "X'FFFF' AS bits")
            if name == "pages"
            else df
        )
        df.write.parquet(str(tmp_path / "bad" / name))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path / "good"))) == [
        (1, 0, 7, [*b"abcabca"])
    ]
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path / "bad")).collect()


@pytest.mark.parametrize("rows", [[], [(4, None)]])
def test_handles_corpus_without_tokens(spark, tmp_path, tokenizer, rows):
    write_token_files(documents(spark, rows), tokenizer, str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (doc_id, 0, 0, []) for doc_id, _ in rows
    ]


def test_stored_tokens_query_matches_reference_on_sample_data(spark, sample, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample.folder, "documents", "doc_id", "text")
    ):
        ids = [*plain_ids(text), 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample.folder), expected)
