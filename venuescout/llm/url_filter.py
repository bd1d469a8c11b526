"""Classify URLs with explicit rules, falling back to two character n-gram models trained on the rules' verdicts.

One Markov model is trained on accepted URLs and one on rejected URLs. Each predicts a character from the longest
observed context, interpolated with all shorter ones (Witten and Bell, 1991). A URL's score is its per-character
log-likelihood ratio; Platt scaling on held-out URLs converts the score to a probability.

Counting and scoring use only DataFrame operations. The fixed alphabet bounds the model size for any number of URLs.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    translate,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from venuescout.llm.rows import join_lookup
from venuescout.operators.skew import skew_join
from venuescout.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# The model vocabulary, and special symbols for out-of-vocabulary characters and the start and end of a URL.
_ALPHABET = string.ascii_lowercase + string.digits + "#%&+-./:=?@_~"
_OTHER, _START, _END = "*", "^", "$"

_CLASSES = ("accepted", "rejected")
_HOLDOUT_MODULUS = 5
_SCORE_DECIMALS = 2


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Per-class next-character counts for each `context` of up to `order` characters, and Platt scaling parameters."""

    contexts: DataFrame
    order: int
    slope: float
    intercept: float


def _fold_case(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if it is missing."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _fold_case(host), path


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches. Block rules win ties."""
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {sorted(unknown_verdicts)}"
        )
    matches = [
        when(
            concat(lit("."), host).endswith(_fold_case(lit(f".{rule.host}")))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _normalize_url(url: Column) -> Column:
    return regexp_replace(
        _fold_case(coalesce(url, lit(""))), f"[^{re.escape(_ALPHABET)}]", _OTHER
    )


def _explode_ngrams(order: int) -> Column:
    """Explode `spelled` into one n-gram per character and end symbol, each with `order` characters of context."""
    padded = concat(lit(_START * order), "spelled", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?=(.{{{order + 1}}}))"), 1)).alias(
        "gram"
    )


def _expand_context_lengths(ngrams: DataFrame, order: int) -> DataFrame:
    """Expand each `gram` to one row per context `length`, adding the `context` and the next `symbol`."""
    ngram, length = col("gram"), col("length")
    expanded = ngrams.withColumn("length", explode(sequence(lit(0), lit(order))))
    return expanded.withColumns(
        {
            "context": ngram.substr(order + 1 - length, length),
            "symbol": ngram.substr(-1, 1),
        }
    )


def _count_contexts(examples: DataFrame, order: int) -> DataFrame:
    is_rejected = col("is_rejected")
    ngrams = examples.select(_explode_ngrams(order), "is_rejected").groupBy("gram")
    ngrams = ngrams.agg(
        count_if(~is_rejected).alias("accepted"),
        count_if(is_rejected).alias("rejected"),
    )
    counts = (
        _expand_context_lengths(ngrams, order)
        .groupBy("context", "symbol")
        .agg(*(F.sum(c).alias(c) for c in _CLASSES))
    )

    def collect_symbol_counts(label: str) -> Column:
        symbol_counts = map_from_entries(
            collect_list(when(col(label) > 0, struct("symbol", label)))
        )
        return struct(
            F.sum(label).alias("total"), symbol_counts.alias("followers")
        ).alias(label)

    return counts.groupBy("context").agg(*map(collect_symbol_counts, _CLASSES))


def _ngram_log_ratios(ngrams: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """Compute the rejected-to-accepted `log_ratio` of the last character's probability for each distinct `gram`."""

    def smoothing_terms(label: str) -> Column:
        """Return a context's probability contribution and the escape weight given to the next shorter context."""
        counts = col(label)
        num_symbols = size(col(label).followers)
        discounted = try_divide(
            try_element_at(counts.followers, col("symbol")), counts.total + num_symbols
        )
        escape = try_divide(num_symbols, counts.total + num_symbols)
        return struct(
            coalesce(discounted, lit(0.0)).alias("own"),
            coalesce(escape, lit(1.0)).alias("escape"),
        )

    def interpolate(label: str) -> Column:
        uniform = lit(1 / len(_ALPHABET + _OTHER + _END))
        return aggregate(
            "steps",
            uniform,
            lambda acc, step: step[label].own + step[label].escape * acc,
        )

    with_counts = skew_join(
        _expand_context_lengths(ngrams, order), contexts, ["context"], "left"
    )
    step = struct(
        "length", *(smoothing_terms(label).alias(label) for label in _CLASSES)
    )
    steps = with_counts.groupBy("gram").agg(
        sort_array(collect_list(step)).alias("steps")
    )
    return steps.select(
        "gram",
        log(interpolate("rejected") / interpolate("accepted")).alias("log_ratio"),
    )


def _with_scores(urls: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """Add a `score` for the normalized URL in `spelled`. Each distinct URL and n-gram is scored only once."""
    # Use a hash as the join key to avoid copying a long URL into each of its n-gram rows.
    join_key = unhex(sha1("spelled")).alias("key")
    ngrams = (
        urls.select("spelled")
        .distinct()
        .select(join_key, "spelled")
        .select("key", _explode_ngrams(order))
    )
    ratios = materialize(
        _ngram_log_ratios(ngrams.select("gram").distinct(), contexts, order)
    )
    # Integer sums are order-independent, so scores do not depend on partitioning.
    fixed_point_ratio = F.round(col("log_ratio") * 1e6).cast("long").alias("millionths")
    scored_ngrams = join_lookup(
        ngrams, ratios.select("gram", fixed_point_ratio), "gram"
    )
    scores = scored_ngrams.groupBy("key").agg(
        (F.sum("millionths") / count("*") / 1e6).alias("score")
    )
    return skew_join(urls.select("*", join_key), scores, ["key"]).drop("key")


def fit_platt_scaling(
    scores: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of the log-odds of rejection from the class counts at each score.

    The slope is weakly regularized towards 1, the raw likelihood ratio, which is also the result for empty input.
    """
    prior = np.array([1.0, 0.0])
    targets = rejected * (rejected.sum() + 1) / (rejected.sum() + 2) + accepted / (
        accepted.sum() + 2
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    trials = accepted + rejected

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - targets @ logits
            + (weights - prior) @ (weights - prior) / 2
        )

    weights, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-7:
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (trials * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (trials * probs - targets) + weights - prior
        )
        while step.any() and loss(weights - step) >= loss(weights):
            step /= 4
        weights = weights - step
    return float(weights[0]), float(weights[1])


def fit_url_model(
    examples: DataFrame, url: Column, is_rejected: Column, order: int = 3
) -> UrlModel:
    """Fit a model on the distinct URLs with a non-null `is_rejected` label, holding out 20% for calibration.

    If either class is missing from the training split, the model predicts a probability of 0.5 for every URL.
    """
    labelled = examples.select(
        _normalize_url(url).alias("spelled"), is_rejected.alias("is_rejected")
    )
    labelled = materialize(labelled.dropna().distinct())
    is_holdout = pmod(xxhash64("spelled"), lit(_HOLDOUT_MODULUS)) == 0
    contexts = materialize(_count_contexts(labelled.where(~is_holdout), order))
    if contexts.where(
        "context = '' AND accepted.total > 0 AND rejected.total > 0"
    ).isEmpty():
        return UrlModel(contexts, order, 0.0, 0.0)
    # Scores are mean log ratios of counts, so rounding leaves at most a few thousand distinct values to collect.
    by_score = _with_scores(labelled.where(is_holdout), contexts, order).groupBy(
        F.round("score", _SCORE_DECIMALS)
    )
    histogram = by_score.agg(
        count_if(~col("is_rejected")), count_if("is_rejected")
    ).collect()
    return UrlModel(
        contexts,
        order,
        *fit_platt_scaling(*np.array(sorted(histogram), float).reshape(-1, 3).T),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    *,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each URL, returning `page_id`, `host`, `path`, `rule`, `verdict`, `score` and `block_probability`.

    The longest matching rule sets the verdict. If none matches, a URL is blocked only if its probability is strictly
    greater than `threshold`. If no `model` is given, one is fitted on `pages` using the rule verdicts as labels.

    Null URLs are treated as empty, and long URLs are not truncated. Null ids and duplicate rows each get a result,
    but URLs are deduplicated for training. Extra columns are ignored, and empty input returns no rows.
    """
    url = col(url_column).cast("string")
    host, path = parse_host_and_path(url)
    parsed = pages.select(
        col(id_column).alias("page_id"),
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
    )
    parsed = parsed.withColumn(
        "rule", _match_longest_rule(col("host"), col("path"), rules)
    )
    if model is None:
        model = fit_url_model(parsed, col("url"), col("rule.verdict") == BLOCK)
    normalized = parsed.withColumn("spelled", _normalize_url(col("url"))).drop("url")
    probability = 1 / (1 + exp(-(model.slope * col("score") + model.intercept)))
    return _with_scores(normalized, model.contexts, model.order).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce(
            "rule.verdict", when(probability > threshold, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )
