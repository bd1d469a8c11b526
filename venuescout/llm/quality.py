"""A document quality classifier using boosted trees, with text statistics as the only features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from venuescout.llm.boosting import BoostingParams, Forest, fit_forest
from venuescout.llm.text_statistics import statistics_matrix
from venuescout.llm.texts import (
    Texts,
    doc_id,
    map_texts,
    with_memory_release,
    text_bytes,
    text_chunks,
)
from venuescout.scratch import materialize


def _sample_labels(ids: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Sample up to `sample_rows` labelled `ids` by selecting those with the smallest hashes."""
    labelled_ids = labels.dropna().groupBy("doc_id").agg(avg("label").alias("label"))
    labelled_ids = materialize(labelled_ids.join(ids.distinct(), "doc_id", "left_semi"))
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so the input to the final global sort stays close to the sample size.
    candidates = labelled_ids.where(
        sample_key <= (2 * sample_rows + 100) / max(labelled_ids.count(), 1)
    )
    return candidates.orderBy(sample_key, "doc_id").limit(sample_rows)


def _compute_packed_features(texts: Texts) -> list[list[bytes]]:
    return [[row.tobytes() for row in statistics_matrix(texts)]]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 100_000,
    boosting: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Train a classifier on up to `sample_rows` labelled documents (1 for good, 0 for bad), sampled by id hash.

    `sample_rows` bounds both the broadcast ids and the training feature matrix. Labels with a null id or value, or
    with no matching document, are ignored. Duplicate ids are reduced to one example, using the mean label and one
    deterministically chosen text. If there are no valid labels, the model always predicts 0.5.
    """
    doc_labels = labels.select(
        doc_id(id_column), col(label_column).cast("double").alias("label")
    )
    texts = docs.select(doc_id(id_column), col(text_column).alias("text"))
    sample = texts.join(
        broadcast(_sample_labels(texts.select("doc_id"), doc_labels, sample_rows)),
        "doc_id",
    )
    features = map_texts(
        sample,
        "text",
        [col("doc_id"), col("label")],
        _compute_packed_features,
        "statistics binary",
    )
    examples = features.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    examples = examples.toArrow().sort_by("doc_id")
    feature_matrix = np.array(
        [np.frombuffer(row, np.float32) for row in examples["statistics"].to_pylist()]
    )
    return fit_forest(feature_matrix, examples["label"].to_numpy(), boosting)


def quality_score(model: Forest, text_column: str = "text") -> Column:
    """Return the probability that a text is high quality. Texts are never truncated, and null is scored as empty text."""

    def score_batch(batch: pa.Array) -> pa.Array:
        chunk_scores = [
            model.predict(statistics_matrix(texts)) for _, texts in text_chunks(batch)
        ]
        return pa.array(np.concatenate([np.empty(0), *chunk_scores]))

    def score_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_release(map(score_batch, batches))

    return arrow_udf(score_all, "double")(text_bytes(text_column))


def drop_low_quality(
    docs: DataFrame, model: Forest, *, threshold: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose `quality_score` is at least `threshold`, with all columns unchanged.

    Each row is scored on its text alone, so null ids and duplicate rows need no special handling, and no shuffle is
    required. Empty input produces no rows.
    """
    return docs.where(quality_score(model, text_column) >= threshold)
