"""Tests that byte-pair encoding matches tiktoken and that decoding round-trips exactly."""

from __future__ import annotations

import base64
import hashlib
import random
import subprocess
import sys

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    read_sample_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, evaluate
from venuescout.llm import queries
from venuescout.llm.bpe import (
    SPLIT_PATTERN,
    BytePairTokenizer,
    decoded,
    encode_texts,
    merge_bytes,
)
from venuescout.llm.fragments import FragmentCache, TokenIds, pack_ids
from venuescout.llm.perfect_hash import PerfectHash
from venuescout.llm.texts import Texts

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARS = [
    *"  \t\n\r\x0b\x1c\x00\x85\xa0\u2003\u3000\u200b\u0301'.,!#<|>_09²aAéİЖ中🎨"
]
EDGE_CASE_CHARS += ["'s", "'ll", " the", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer.from_rank_file(get_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, get_tokenizer_path(queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 256, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys = [b""] + [
        str(key).encode() for key in random.Random(size).sample(range(10**9), size - 1)
    ]
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 0 <= perfect_hash.slots([b"another"])[0] < size


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = SINGLE_BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 259}
    assert merge_bytes(b"abc", ranks) == [259]
    assert merge_bytes(b"aaaaa", ranks) == [258, 258, 97]
    assert merge_bytes(b"aab", ranks) == [97, 257]


def test_matches_whole_token_unreachable_by_merges():
    custom_tokenizer = BytePairTokenizer(SINGLE_BYTE_VOCAB | {b"xyz": 300})
    ids = TokenIds.unpack(
        Texts.of(custom_tokenizer.encode_fragments([b"xyz", b"xyzz"]))
    )
    assert ids.to_arrow().to_pylist() == [[300], [*b"xyzz"]]
    for unknown_id in (299, 301):
        with pytest.raises(IndexError):
            custom_tokenizer.decode(TokenIds(np.array([unknown_id]), np.array([0, 1])))


@settings(deadline=None, database=None, max_examples=500)
@given(texts=EDGE_CASE_TEXTS)
def test_fragment_encoding_matches_full_text_encoding(tokenizer, library, texts):
    utf8_texts = [text.encode() for text in texts]
    ids = FragmentCache(tokenizer.encode_fragments).encode(Texts.of(utf8_texts))
    assert ids.to_arrow().to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]
    assert list(tokenizer.decode(ids)) == utf8_texts


def test_worker_encodes_without_package_installed(tokenizer, library):
    worker_script = (
        "import pickle, sys; sys.modules['venuescout'] = None; "
        "sys.stdout.buffer.writelines(pickle.load(sys.stdin.buffer)([b'a few words']))"
    )
    pickled_encoder = cloudpickle.dumps(tokenizer.encode_fragments)
    packed_ids = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=pickled_encoder, timeout=120
    )
    assert packed_ids == pack_ids(library.encode_ordinary("a few words"))


def test_unicode_pretokenization_matches_tiktoken():
    # The vocabulary pairs a letter, a digit and a punctuation mark with every byte, so the IDs reveal the split boundaries.
    pairs = (bytes([first, second]) for first in b"a1!" for second in range(256))
    ranks = SINGLE_BYTE_VOCAB | {pair: rank for rank, pair in enumerate(pairs, 256)}
    reference = tiktoken.Encoding(
        "pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xF900, 0x40000))
    ]
    texts = [f"a{character}\n1{character}\n!{character}" for character in characters]
    actual = BytePairTokenizer(ranks).encode_fragments(
        [text.encode() for text in texts]
    )
    assert (
        sum(
            ids != pack_ids(reference.encode_ordinary(text))
            for text, ids in zip(texts, actual)
        )
        == 0
    )


def test_cache_respects_size_limit_and_retains_earliest_entries(tokenizer, library):
    cache_misses = []
    cache = FragmentCache(
        lambda batch: cache_misses.extend(batch) or tokenizer.encode_fragments(batch),
        most_bytes=3_000,
    )
    for start in range(0, 400, 10):
        text = "first " + " ".join(map(str, range(start, start + 30)))
        assert cache.encode(
            Texts.of([text.encode()])
        ).values.tolist() == library.encode_ordinary(text)
        assert cache.nbytes <= 3_000
    assert (
        cache_misses.count(b"first") == 1
        and len(set(cache_misses)) < len(cache_misses) < 700
    )


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer, library):
    encoded_df = encode_texts(create_edge_case_documents(spark), tokenizer)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", decoded(col("ids"), tokenizer)), expected
    )
    assert encode_texts(documents(spark, []), tokenizer).isEmpty()


def test_custom_split_pattern_applies_to_full_text(spark):
    custom_tokenizer = BytePairTokenizer(
        SINGLE_BYTE_VOCAB | {b"a ": 256}, pattern=r"(?s)(.)+"
    )
    assert_same_rows(
        encode_texts(documents(spark, [(1, "a a b")]), custom_tokenizer),
        [(1, [256, 256, 98])],
    )
    actual = evaluate(
        spark,
        "array<int>",
        [[256, None, 255], [], None],
        decoded(col("value"), custom_tokenizer),
    )
    assert actual == [b"a \xff", b"", b""]


def test_query_matches_tiktoken_on_sample_data(spark, sample, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_sample_rows(sample.folder, "documents", "doc_id", "text")
    encoded = [(doc_id, text, library.encode_ordinary(text)) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.byte_pair_tokens(spark, sample.folder), expected)
