"""Tests for URL rules and the two character n-gram models. All test URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    folded,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows, table
from venuescout.llm import queries
from venuescout.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    fit_platt_scaling,
)

PAGES_SCHEMA = "page_id long, url string"


def _normalize_url(url: str | None) -> str:
    return re.sub(r"[^a-z0-9#%&+\-./:=?@_~]", "*", folded(url))


def _log_likelihood(training_urls: list[str], url: str) -> float:
    """Return the per-character log-likelihood under an interpolated Witten-Bell character 4-gram model."""

    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        return [
            (f"^^^{text}"[i : i + 3], symbol) for i, symbol in enumerate(text + "$")
        ]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for start in range(4):
            counts_by_context[context[start:]][symbol] += 1
    total = 0.0
    for context, symbol in extract_ngrams(url):
        probability = 1 / 51
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in (3, 2, 1, 0))
        ):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(url) + 1)


def _generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    vocabularies = [
        ["library", "museum", "news", "school", "garden"],
        ["casino", "pills", "xxx", "free-bets", "win"],
    ]
    samples = [
        (rng.choices(vocabularies[i % 4 == 0], k=2), i % 4 == 0) for i in range(count)
    ]
    return [
        (f"https://{a}{rng.randrange(999)}.test/{b}/{rng.randrange(9999)}", is_bad)
        for (a, b), is_bad in samples
    ]


def test_parses_host_and_path_and_applies_rules(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/X?q#f": (
            "www.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/\nb#/fr/": ("com", "/de/\nb", "com/de/", "block"),
        "https://É.com/fr/a://b.org/": ("É.com", "/fr/a://b.org/", "com/fr/", "allow"),
        "https://example.org": ("example.org", "", None, None),
        "https://example.org?x=/es/": ("example.org", "", None, None),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "https://borg/": ("borg", "/", None, None),
        "example.org/es/": ("", "", None, None),
        "https://a.net/"
        + "long/" * 40_000: ("a.net", "/" + "long/" * 40_000, None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [
        *enumerate(cases),
        (1, "https://example.org/en/17"),
        (None, None),
        (None, None),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)), queries.URL_RULES
    )
    is_valid = col("verdict").isin("allow", "block") & col("block_probability").between(
        0, 1
    )
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    actual_df = classified_df.select(
        "page_id", "host", "path", "rule", rule_verdict, is_valid
    )
    assert_same_rows(actual_df, [(page_id, *cases[url], True) for page_id, url in rows])
    assert not uses_python_udf(classified_df)


def test_model_matches_reference_scores_and_classifies_unseen_urls(spark, at_any_size):
    examples = _generate_labelled_urls(1, 400)
    labelled_df = table(spark, "url string, bad boolean", examples + examples[:1] * 200)
    model = fit_url_model(labelled_df, col("url"), col("bad"))
    unseen = _generate_labelled_urls(2, 100)
    urls = [url for url, _ in unseen] + ["", "ü^$ Zz"]
    actual = collect_by_key(
        classify_urls(table(spark, PAGES_SCHEMA, enumerate(urls)), [], model),
        "page_id",
        "verdict",
        "score",
    )
    assert [actual[i][0] == "block" for i in range(100)] == [
        is_bad for _, is_bad in unseen
    ]

    def is_training_url(url: str) -> bool:
        return (
            int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 5 != 0
        )

    allowed, blocked = (
        [
            url
            for url, is_bad in set(examples)
            if is_bad == label and is_training_url(url)
        ]
        for label in (0, 1)
    )
    for i in [0, 1, 2, 100, 101]:
        expected = _log_likelihood(blocked, _normalize_url(urls[i])) - _log_likelihood(
            allowed, _normalize_url(urls[i])
        )
        assert actual[i][1] == pytest.approx(expected, abs=1e-5)


def test_platt_scaling_recovers_known_coefficients():
    scores = np.linspace(-2, 2, 41)
    blocked_counts = 10_000 / (1 + np.exp(-(3 * scores - 1)))
    assert fit_platt_scaling(
        scores, 10_000 - blocked_counts, blocked_counts
    ) == pytest.approx((3, -1), abs=0.01)
    assert fit_platt_scaling(*np.empty((3, 0))) == (1, 0)


def test_only_rules_block_when_training_data_has_one_class(spark):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        enumerate(
            ["http://a.bad/1", "http://a.bad/2", "http://a.bad/3", "http://a.bad2/1"]
        ),
    )
    classified_df = classify_urls(
        pages_df, [Rule("allow", "BAD"), Rule("block", "BAD")]
    )
    assert collect_by_key(classified_df, "page_id", "verdict") == {
        0: "block",
        1: "block",
        2: "block",
        3: "allow",
    }


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, PAGES_SCHEMA, []), queries.URL_RULES).isEmpty()


def test_query_generalizes_to_hosts_without_rules(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    rows = collect_sorted_rows(
        queries.url_verdicts(spark, str(sample_dir)),
        "page_id",
        "path",
        "rule",
        "verdict",
    )
    assert [row[:1] for row in rows] == sorted(
        read_sample_rows(sample_dir, "pages", "page_id")
    )

    def compute_block_rate(language: str) -> float:
        return np.mean(
            [
                verdict == "block"
                for _, path, rule, verdict in rows
                if not rule and path[1:3] == language
            ]
        )

    assert (
        compute_block_rate("de") > 0.6
        and compute_block_rate("es") > 0.6
        and compute_block_rate("fr") < 0.1
    )


def test_query_url_parsing_and_rule_selection_match_reference(spark, data_dir):
    sample_dir, expected = data_dir / "sf0.1", []
    for page_id, url in read_sample_rows(sample_dir, "pages", "page_id", "url"):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        matching_rules = [
            (len(rule_host + rule_path), rule_host + rule_path, verdict)
            for verdict, rule_host, rule_path in queries.URL_RULES
            if f".{folded(host)}".endswith(f".{rule_host}")
            and path.startswith(rule_path)
        ]
        expected.append(
            (
                page_id,
                folded(host),
                path,
                *max(matching_rules, default=(0, None, None))[1:],
            )
        )
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    classified_df = queries.url_verdicts(spark, str(sample_dir))
    assert len({row[3] for row in expected}) == len(queries.URL_RULES) + 1
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
