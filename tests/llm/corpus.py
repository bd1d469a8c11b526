"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row row_id row_hash document kept twins place content copies fingerprint leader component size stream offset part
    block whole starts passage target taken score label quality statistics ids spans matches labels key host path rule
    spelled gram id vector batch rank _salt
""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "the",
        "an",
        "er",
        "ing",
        "ou",
        "st",
        "ble",
        "tion",
        "re",
        "é",
        "ñ",
        "on",
        "ha",
        "ly",
        "wh",
        "ed",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, full_rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "a"),
    (4, "One", "b"),
    (5, "one", "b"),
    (6, "ÉCOLE İstanbul\xa0no break \x00 nul 🎨 it's <|endoftext|> 中文 ", ""),
    (7, generate_text(1, 60_000), "a"),
    (8, "x" * 30_000, "c"),
    (9, generate_text(2, 80), "b"),
    (9, generate_text(2, 80), "b"),
    (9, generate_text(3, 80), "b"),
    (None, generate_text(2, 80), None),
    (None, generate_text(4, 40), "c"),
    (None, generate_text(4, 40), "c"),
    (None, None, None),
    (-(1 << 63), generate_text(5, 30), "c"),
    ((1 << 63) - 1, generate_text(5, 30), "c"),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and IDs, extreme IDs and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def read_sample_rows(
    data_dir: str | Path, table_name: str, *columns: str
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def folded(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(filename: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files.",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"], filename)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search("EvalPython|InPandas|InArrow", plan) is not None
