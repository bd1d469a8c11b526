"""Detect license notices and SPDX tags in texts, and score how much they restrict reuse.

An Aho-Corasick automaton scans the words of all texts in a single pass. Matches are converted to license expressions:
one is parsed after each SPDX tag and its colon, and notices joined by "or" or "with" within a sentence are combined.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations, product
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from venuescout.llm.license_terms import (
    EXCEPTIONS,
    PRECEDENCE,
    RESTRICTIONS,
    UNKNOWN,
    MalformedExpression,
    normalize_spdx_id,
    evaluate_restriction,
)
from venuescout.llm.texts import Texts, Words, doc_id, map_texts, split_words

# Spelling variants of the Creative Commons attribution license and its extra terms, and the valid term combinations.
_CC_SPELLINGS = {
    "cc-by": (
        "cc by",
        "cc attribution",
        "creative commons attribution",
        "creative commons by",
    ),
    "nc": ("nc", "noncommercial", "non commercial"),
    "nd": (
        "nd",
        "noderivatives",
        "no derivatives",
        "noderivs",
        "no derivs",
        "no derivative works",
    ),
    "sa": ("sa", "sharealike", "share alike"),
}
_CC_TERMS = (("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa"))


def _generate_cc_notices() -> Iterator[tuple[str, str]]:
    for terms in _CC_TERMS:
        for order in permutations(terms):
            for words in product(*(_CC_SPELLINGS[part] for part in ("cc-by", *order))):
                yield " ".join(words), "-".join(["cc-by", *terms])


# Maps common notice phrases to their license or exception label.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache license 2": "apache-2",
    "apache license version 2": "apache-2",
    "boost software license": "bsl-1",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc by 3": "cc-by",
    "cc by 4": "cc-by",
    "creative commons attribution": "cc-by",
    **dict(_generate_cc_notices()),
    "cc0 1 0": "cc0",
    "classpath exception": "classpath-exception-2",
    "gcc runtime library exception": "gcc-exception-3.1",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "under the mit license": "mit",
    "mozilla public license version 2": "mpl-2",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPDX_TAG_SUFFIX = re.compile(rb"[a-z]+[ \t]*:", re.IGNORECASE)
_EXPRESSION_TOKEN = re.compile(
    rb"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.IGNORECASE
)

# The gap allowed between two notices joined by "or" or "with". "Or any later version" is not an alternative license.
_MAX_GAP_WORDS = 16
_JOINING_WORDS = frozenset(
    b"a alternatively an as at choice either international licence license licensed of option terms the under unported "
    b"version your".split()
)
_LATER_VERSIONS = re.compile(
    rb"\bor (?:at your option )?(?:any )?(?:later|newer|higher) "
)
_END_OF_SENTENCE = re.compile(rb"[.!?][^\w\s]{0,3}\s|\n[ \t\r]*\n")

_RESULT_SCHEMA = (
    "n_words long, matches array<struct<word: long, words: int, phrase: string, label: string>>, "
    "labels array<string>, expression string, restriction double"
)


class _Match(NamedTuple):
    word: int
    words: int
    phrase: str
    label: str | None


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    """Build an automaton over words delimited by single spaces. Each UTF-8 byte is treated as one character."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        words = split_words(Texts.of([phrase.encode()]), _SEPARATORS).spaced
        if not len(words):
            raise ValueError(f"The notice {phrase!r} has no words")
        automaton.add_word(
            " " + words.data.tobytes().decode("latin-1"), (len(words), phrase, label)
        )
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, words: Words
) -> dict[int, list[_Match]]:
    """Return the matches of each text that has any, sorted by start word and then by descending length."""
    by_text = defaultdict(list)
    for end, (length, phrase, label) in automaton.iter(
        " " + words.spaced.data.tobytes().decode("latin-1")
    ):
        end_word = words.spaced.offsets.searchsorted(end)
        text_index = int(words.first.searchsorted(end_word)) - 1
        if (start_word := int(end_word - length - words.first[text_index])) >= 0:
            by_text[text_index].append(_Match(start_word, length, phrase, label))
    return {
        index: sorted(matches, key=lambda match: (match.word, -match.words))
        for index, matches in by_text.items()
    }


def _read_expression(text: bytes, position: int) -> tuple[list[str], int]:
    """Return the tokens and end offset of the expression at `position`, stopping at a line end or unrelated text."""
    tokens: list[str] = []
    while match := _EXPRESSION_TOKEN.match(text, position):
        token = match[1].decode()
        can_follow_operand = token == ")" or token.upper() in PRECEDENCE
        if (
            tokens
            and tokens[-1] != "("
            and tokens[-1] not in PRECEDENCE
            and not can_follow_operand
        ):
            break
        tokens.append(token.upper() if can_follow_operand else normalize_spdx_id(token))
        position = match.end()
    return tokens, position


def _find_conjunction(gap_text: bytes, words: Texts) -> bytes | None:
    """Return the only non-filler word between two notices in the same sentence, or None."""
    gap_words = _LATER_VERSIONS.sub(b"", words.data.tobytes()).split()
    candidates = [
        word for word in gap_words if word not in _JOINING_WORDS and not word.isdigit()
    ]
    return (
        candidates[0]
        if len(candidates) == 1 and not _END_OF_SENTENCE.search(gap_text)
        else None
    )


def _extract_expressions(
    text: bytes, words: Texts, offsets: np.ndarray, matches: Sequence[_Match]
) -> Iterator[list[str]]:
    """Yield the tokens of each license expression in a text, skipping matches that start inside an earlier one."""
    expression: list[str] = []
    next_word = 0
    for match in matches:
        if match.word < next_word:
            continue
        conjunction = None
        if expression and match.word - next_word <= _MAX_GAP_WORDS:
            gap_text = text[offsets[next_word - 1] : offsets[match.word]]
            conjunction = _find_conjunction(
                gap_text, words.between(next_word, match.word)
            )
        next_word = match.word + match.words
        if match.phrase == SPDX_TAG:
            if colon := _SPDX_TAG_SUFFIX.match(text, offsets[next_word - 1]):
                tokens, end = _read_expression(text, colon.end())
                yield from filter(None, [expression, tokens or [UNKNOWN]])
                expression = []
                next_word = int(offsets.searchsorted(end))
        elif match.label in EXCEPTIONS:
            expression += (
                ["WITH", match.label]
                if conjunction == b"with" and expression[-1] not in EXCEPTIONS
                else []
            )
        elif conjunction == b"or":
            expression += ["OR", match.label]
        else:
            yield from filter(None, [expression])
            expression = [match.label]
    yield from filter(None, [expression])


def _evaluate_expressions(
    expressions: Iterator[list[str]], restrictions: Mapping[str, float]
) -> tuple[list[str], str | None, float]:
    """Combine all expressions with AND and return the labels, the combined expression and its restriction score."""
    scores = {}
    for tokens in expressions:
        try:
            scores[tuple(tokens)] = evaluate_restriction(tokens, restrictions)
        except MalformedExpression:
            scores[(UNKNOWN,)] = evaluate_restriction([UNKNOWN], restrictions)
    labels = {token for tokens in scores for token in tokens} - {*PRECEDENCE, "(", ")"}
    clauses = [
        ("(", *tokens, ")") if "OR" in tokens and len(scores) > 1 else tokens
        for tokens in scores
    ]
    combined = (
        " AND ".join(map(" ".join, clauses)).replace("( ", "(").replace(" )", ")")
    )
    return sorted(labels), combined or None, max(scores.values(), default=0.0)


def scan_licenses(
    docs: DataFrame,
    *,
    notices: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTIONS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_words`, all `matches`, sorted `labels`, their `expression` and its `restriction` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. `matches` lists every
    occurrence of a notice or tag, including overlapping ones, with the 0-based index of its first word. For labels,
    overlaps are resolved to the leftmost-longest match. A malformed tag produces the label ``unknown``.

    Texts are never truncated. A text that is null, empty or names no license gets no labels, a null expression and
    restriction 0. Null ids and duplicate rows are preserved, extra columns are ignored, and empty input returns an
    empty result.
    """
    automaton, restrictions = _build_automaton(notices), dict(restrictions)

    def scan_batch(texts: Texts) -> list[Sequence]:
        words = split_words(texts, _SEPARATORS)
        results = [([], [], None, 0.0)] * len(texts)
        for index, matches in _find_matches(automaton, words).items():
            start, stop = words.first[index : index + 2]
            doc_words = words.spaced.between(start, stop)
            offsets = words.origins[start:stop]
            results[index] = (
                matches,
                *_evaluate_expressions(
                    _extract_expressions(texts[index], doc_words, offsets, matches),
                    restrictions,
                ),
            )
        return [np.diff(words.first), *zip(*results)]

    return map_texts(docs, text_column, [doc_id(id_column)], scan_batch, _RESULT_SCHEMA)
