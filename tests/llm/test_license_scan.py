"""Tests for license notice detection, SPDX tags and license expressions."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    folded,
    create_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows
from venuescout.llm import queries
from venuescout.llm.license_scan import scan_licenses
from venuescout.llm.license_terms import (
    RESTRICTIONS,
    MalformedExpression,
    evaluate_restriction,
    to_postfix,
)

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _expected_base_findings(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))
    phrases = [
        (phrase.split(), label) for phrase, label in BASE_LICENSE_PHRASES.items()
    ]
    matches = [
        (i, label)
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]
    starts = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def _combine_expressions(parts: tuple) -> tuple[list[str], float, str]:
    """Combine two expressions with an operator, adding parentheses only where precedence requires them."""
    (left, left_score, left_op), operator, (right, right_score, right_op) = parts
    left, right = (
        ["(", *tokens, ")"] if (operator, child_op) == ("AND", "OR") else tokens
        for tokens, child_op in [(left, left_op), (right, right_op)]
    )
    return (
        [*left, operator, *right],
        (
            max(left_score, right_score)
            if operator == "AND"
            else min(left_score, right_score)
        ),
        operator,
    )


EXPRESSIONS = st.recursive(
    st.sampled_from([([label], value, "") for label, value in RESTRICTIONS.items()]),
    lambda children: st.tuples(children, st.sampled_from(["AND", "OR"]), children).map(
        _combine_expressions
    ),
)


@settings(deadline=None, database=None)
@given(EXPRESSIONS)
def test_restriction_matches_expression_tree_evaluation(expression):
    tokens, expected, _ = expression
    assert evaluate_restriction(tokens) == expected


def test_with_operator_has_highest_precedence():
    assert (
        to_postfix("a OR b AND c WITH d OR e".split())
        == "a b c d WITH AND OR e OR".split()
    )


@pytest.mark.parametrize(
    "text",
    ["", "a b", "a AND", "OR a", "( a", "a )", "( )", "( a OR b ) WITH c", "a ( b )"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpression):
        evaluate_restriction(text.split())


def test_detects_spdx_tags_and_notices(spark):
    mit_and_reserved = "mit AND all-rights-reserved"
    cases = {
        "// SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND MPL-2.0 */ x": (
            "(mit OR gpl-3) AND mpl-2",
            0.4,
        ),
        "é spdx-license-identifier: GPL-2.0+ with Classpath-exception-2.0.": (
            "gpl-2 WITH classpath-exception-2",
            0.4,
        ),
        "SPDX-License-Identifier: CC-BY-NC-4.0 OR CC0-1.0\nAND more": (
            "cc-by-nc OR cc0",
            0.0,
        ),
        "SPDX-License-Identifier: Apache-2.0 applies. All rights reserved": (
            "apache-2 AND all-rights-reserved",
            1.0,
        ),
        "SPDX-License-Identifier: LicenseRef-Own": ("licenseref-own", 0.9),
        "SPDX-License-Identifier: (MIT OR": ("unknown", 0.9),
        "SPDX-License-Identifier:": ("unknown", 0.9),
        "The SPDX-License-Identifier tag goes on line one.": (None, 0.0),
        "Under the MIT license. Do not copy or share the text. All rights reserved.": (
            mit_and_reserved,
            1.0,
        ),
        "Under the MIT license, do not copy or share, all rights reserved": (
            mit_and_reserved,
            1.0,
        ),
        "Photos: CC BY-NC. Questions or comments? Code under the MIT license.": (
            "cc-by-nc AND mit",
            0.8,
        ),
        "CC BY-NC 4.0. Or the MIT license": ("cc-by-nc AND mit", 0.8),
        "GNU General Public License version 3 or any later version, MIT license": (
            "gpl-3 AND mit",
            0.6,
        ),
        "Apache License, Version 2.0, or\n# under the terms of the MIT license": (
            "apache-2 OR mit",
            0.2,
        ),
        "Licensed under Creative Commons Attribution Non-Commercial 4.0": (
            "cc-by-nc",
            0.8,
        ),
        "Creative Commons Attribution Share Alike 3.0": ("cc-by-sa", 0.6),
        "Creative Commons Attribution-NoDerivs-NonCommercial": ("cc-by-nc-nd", 0.8),
        "Under the MIT License or, at your option, the Apache License, Version 2.0": (
            "mit OR apache-2",
            0.2,
        ),
        "GNU General Public License, version 2 with the Classpath exception": (
            "gpl-2 WITH classpath-exception-2",
            0.4,
        ),
        f"MIT license or CC BY-SA. {generate_text(1, 50)} or CC BY-NC-SA 4.0": (
            "(mit OR cc-by-sa) AND cc-by-nc-sa",
            0.8,
        ),
        "cc by nc " * 3_000: ("cc-by-nc", 0.8),
        "The classpath exception, a permit license, acc by nc and cc by nce": (
            None,
            0.0,
        ),
        "this one ends in cc by": (None, 0.0),
        "nc starts the next": (None, 0.0),
    }
    actual = collect_by_key(
        scan_licenses(documents(spark, enumerate(cases)).coalesce(1)),
        "doc_id",
        "expression",
        "restriction",
    )
    assert {text: actual[doc_id] for doc_id, text in enumerate(cases)} == cases


def test_supports_custom_notices_and_restrictions(spark):
    docs = documents(spark, [(1, "Tous droits réservés. TOUS DROITS")])
    notices = {"Tous droits réservés": "closed", "droits": "rights"}
    matches = [
        (0, 3, "Tous droits réservés", "closed"),
        (1, 1, "droits", "rights"),
        (4, 1, "droits", "rights"),
    ]
    actual_df = scan_licenses(
        docs, notices=notices, restrictions={"closed": 0.7, "rights": 0.1}
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 5, matches, ["closed", "rights"], "closed AND rights", 0.7)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = [
        (*_expected_base_findings(doc_id, text)[:2], [], [], None, 0.0)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(scan_licenses(create_edge_case_documents(spark)), expected)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_finds_all_base_notices(spark, sample, tmp_path):
    extra_texts = [
        "CC_BY\x00NC-ND cc by cc by nc",
        f"{generate_text(1, 50_000)} under\nthe (MIT) license",
        "cc\xa0by nc",
        None,
    ]
    rows = read_sample_rows(sample.folder, "documents", "doc_id", "text") + list(
        enumerate(extra_texts, -9)
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = queries.license_findings(spark, str(tmp_path))
    assert_same_rows(
        actual_df.select(actual_df.columns[:6]),
        [_expected_base_findings(*row) for row in rows],
    )
    labels = collect_sorted_rows(
        actual_df.where("labels != ''"), "base_labels", "labels", "score"
    )
    assert all(
        {*base.split(",")} <= {"", *all_labels.split(",")} and 0 <= score <= 1
        for base, all_labels, score in labels
    )
    assert {("", "gpl-3", 0.6), ("cc-by-nc", "cc-by-nc,cc-by-nc-nd", 0.8)} <= set(
        labels
    )
