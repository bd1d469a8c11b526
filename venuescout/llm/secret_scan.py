"""Credential detection in text, using known regex patterns and randomness tests."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from venuescout.llm.randomness import (
    benjamini_hochberg,
    infer_encoding,
    structure_p_value,
)
from venuescout.llm.texts import Texts, doc_id, map_texts


class SecretPattern(NamedTuple):
    """A regex valid in both Python and RE2. A match is reported if `group` has at least `least_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
RANDOM = "random"

# Below 20 characters, no test can distinguish a random string from a word.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_RESULT_SCHEMA = "spans array<struct<kind: string, start: long, end: long, encoding: string, p_value: double>>"


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    encoding: str | None = None
    p_value: float | None = None


def _known_spans(form: SecretPattern, matches: Iterator[re.Match]) -> list[_Span]:
    return [
        _Span(form.kind, *match.span())
        for match in matches
        if len(match[form.group] or "") >= form.least_length
    ]


def _random_spans(
    false_discovery_rate: float, matches: Iterator[re.Match]
) -> list[_Span]:
    candidates = [
        _Span(
            RANDOM, *match.span(), encoding.name, structure_p_value(match[0], encoding)
        )
        for match in matches
        if (encoding := infer_encoding(match[0]))
    ]
    significance_mask = benjamini_hochberg(
        [span.p_value for span in candidates], false_discovery_rate
    )
    return [
        span
        for span, is_significant in zip(candidates, significance_mask)
        if is_significant
    ]


def scan_secrets(
    docs: DataFrame,
    *,
    forms: Sequence[SecretPattern] = KNOWN_PATTERNS,
    false_discovery_rate: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, each with `kind`, `start` and exclusive `end` in code points.

    Each pattern in `forms` yields the full spans of its leftmost non-overlapping matches. Spans of kind ``random``
    come from the randomness tests and also include `encoding` and `p_value`. Their false discovery rate is controlled
    per document, so results never depend on other rows. Spans of different kinds may overlap; they are sorted by
    start, with ties in `forms` order and ``random`` last. The secret values are not returned.

    Texts are never truncated, and null or empty texts have no spans. Rows with null ids and duplicate rows each get a
    result, extra columns are ignored, and empty input returns no rows.
    """
    detectors: list[tuple[str, Callable[[Iterator[re.Match]], list[_Span]]]] = [
        *((form.pattern, partial(_known_spans, form)) for form in forms),
        (_CANDIDATE_PATTERN, partial(_random_spans, false_discovery_rate)),
    ]

    def scan_batch(texts: Texts) -> list[list[list[_Span]]]:
        column = texts.to_arrow().view(pa.large_string())
        spans: list[list[_Span]] = [[] for _ in range(len(texts))]
        for pattern, find_spans in detectors:
            # Prefilter with RE2, which is much faster on most texts, so Python's engine only scans those that match.
            for index in np.flatnonzero(pc.match_substring_regex(column, pattern)):
                spans[index] += find_spans(
                    re.finditer(pattern, texts[index].decode(), re.ASCII)
                )
        return [[sorted(doc_spans, key=lambda span: span.start) for doc_spans in spans]]

    return map_texts(docs, text_column, [doc_id(id_column)], scan_batch, _RESULT_SCHEMA)
