"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones, so the best span has a lot of text and little markup. For each
feature, the fraction p of its tokens in the main content is estimated from labelled pages. A word then scores p and a
tag -(1 - p) / p: a negligible penalty for a paragraph tag, but hundreds of words' worth for an article's end tag.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, product
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, regexp_count, regexp_replace

from venuescout.llm import html_tokens
from venuescout.llm.html_tokens import (
    BODY,
    FURNITURE,
    INLINE,
    INSERT,
    LINK,
    STORY,
    WORDS,
    tokenize,
)
from venuescout.llm.texts import Texts, map_texts, text_bytes

Weights = Mapping[tuple[str, str], float]

_ZONES = (BODY, LINK, FURNITURE, INSERT)

# Prior probability that a token is main content, keyed by token kind with one value per zone.
_EXPECTED_SHARES = {
    frozenset({WORDS}): (0.9, 0.3, 0.01, 0.01),
    html_tokens.TEXT_BLOCKS | {INLINE}: (0.95, 0.7, 0.4, 0.999),
    html_tokens.LAYOUT_BLOCKS: (0.6, 0.4, 0.2, 0.999),
    html_tokens.MAIN_BLOCKS | {STORY}: (0.005, 0.005, 0.005, 0.999),
}

# Labelled pages cover only some layouts, so the priors keep a fixed weight regardless of training set size. They also
# smooth the observed counts as pseudocounts.
_KEPT_EXPECTATION = 0.25
_PSEUDO_TOKENS = 20


def weights_from_counts(counts: Mapping[tuple[str, str], tuple[int, int]]) -> Weights:
    """Compute the weight of every feature from its (main content, total) labelled token counts."""
    weights = {}
    for kinds, priors in _EXPECTED_SHARES.items():
        for kind, (zone, prior) in product(kinds, zip(_ZONES, priors)):
            content_count, total_count = counts.get((kind, zone), (0, 0))
            smoothed = (content_count + _PSEUDO_TOKENS * prior) / (
                total_count + _PSEUDO_TOKENS
            )
            probability = _KEPT_EXPECTATION * prior + (1 - _KEPT_EXPECTATION) * smoothed
            weights[kind, zone] = probability if kind == WORDS else 1 - 1 / probability
    return weights


def build_weak_labels(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Build training rows for `fit_weights` from pages that mark their main content with a single ``<article>``."""
    page = col("html")
    start_tag = r"(?is)<article[\s>]"
    end_tag = r"(?is)</article[\s>]"
    start, end = (
        length(regexp_replace(page, f"{tag}.*", "")) for tag in (start_tag, end_tag)
    )
    texts = pages.select(text_bytes(html_column).cast("string").alias("html"))
    articles = texts.where(
        (regexp_count(page, lit(start_tag)) == 1)
        & (regexp_count(page, lit(end_tag)) == 1)
    )
    return articles.select(
        page, (start + 1).alias("content_start"), end.alias("content_end")
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for pages, starts, ends in (batch.columns for batch in batches):
        for page, start, end in zip(pages, starts.to_pylist(), ends.to_pylist()):
            for token in tokenize(page.as_py()):
                total_counts[token.kind, token.zone] += token.count
                if start <= token.position < end and (
                    token.kind != WORDS or token.zone in (BODY, LINK)
                ):
                    content_counts[token.kind, token.zone] += token.count
    if total_counts:
        rows = [
            (*feature, content_counts[feature], total)
            for feature, total in total_counts.items()
        ]
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), ["kind", "zone", "inside", "seen"]
        )


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit feature weights on all rows of `html`, `content_start` and `content_end`.

    Main content is whatever starts in [content_start, content_end), measured in 0-based code points. Rows with a null
    or an empty range are skipped, and duplicate rows are counted each time. Empty input returns the prior weights.
    Only one pair of counts per feature (fewer than 200 features) is collected to the driver.
    """
    rows = labelled_pages.select(
        text_bytes("html").cast("string").alias("html"), "content_start", "content_end"
    )
    partial_counts = rows.where("content_start < content_end").mapInArrow(
        _count_features, "kind string, zone string, inside long, seen long"
    )
    totals = partial_counts.groupBy("kind", "zone").sum("inside", "seen").collect()
    return weights_from_counts(
        {
            (kind, zone): (content_count, total)
            for kind, zone, content_count, total in totals
        }
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first maximum-sum subarray, or (0, 0) if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = running_sum
    return best_span


def extract_page_text(page: str, weights: Weights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring span, excluding boilerplate."""
    tokens = tokenize(page)
    start, end = find_max_subarray(
        weights[token.kind, token.zone] * token.count for token in tokens
    )
    blocks = range(tokens[start].block, tokens[end - 1].block + 1) if end else ()
    content = (
        token
        for token in tokens
        if token.text and token.block in blocks and token.zone in (BODY, LINK)
    )
    lines = (
        "".join(token.text for token in group).split()
        for _, group in groupby(content, attrgetter("block"))
    )
    return "\n\n".join(" ".join(words) for words in lines if words)


def _extract_batch(weights: Weights, pages: Texts) -> tuple[list[str], list[int]]:
    texts = [extract_page_text(page.decode(), weights) for page in pages]
    return texts, list(map(len, texts))


def extract_main_text(
    pages: DataFrame,
    weights: Weights,
    *,
    passthrough: Iterable[str] = ("page_id", "url"),
    html_column: str = "html",
) -> DataFrame:
    """Return the `passthrough` columns, the main `text` and its code point count `n_chars` for each row of `pages`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated by
    a blank line. The whole page is parsed, however long or malformed. Score ties go to the earliest span. A null,
    empty or boilerplate-only page produces an empty string. Nulls and duplicates in the passthrough columns are
    preserved, extra columns are ignored, and empty input returns an empty result. Does not shuffle.
    """
    columns = list(map(col, passthrough))
    return map_texts(
        pages,
        html_column,
        columns,
        partial(_extract_batch, weights),
        "text string, n_chars long",
    )
