"""Training corpus pipeline: quality filtering, exact and near deduplication, source mixing, and tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, including extra columns with arbitrary names. Every stage processes full texts,
treats null text as an empty string, accepts nulls in all other columns, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from venuescout.llm import queries
from venuescout.llm.exact_dedup import drop_duplicates
from venuescout.llm.quality import drop_low_quality
from venuescout.llm.simhash import drop_near_duplicates
from venuescout.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.5 on a classifier trained on the `documents` and `labels` tables in `sf_dir`.

    A score of exactly 0.5 passes, and all rows pass if there are no labels. Duplicate rows are kept or dropped together.
    """
    training_docs, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(
        docs, queries.fit_default_quality_model(training_docs, labels)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep the row with the largest ID (nulls last)."""
    return drop_duplicates(docs, **queries.EXACT_DEDUP_OPTIONS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the smallest ID (nulls last) in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, **queries.NEAR_DEDUP_OPTIONS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a row with the original ID each time a document is sampled.

    If only some blocks of a document are sampled, the row contains just those words and `n_chars` is their length.
    Texts with no words are dropped. Duplicate rows count as separate documents, and null is treated as its own source.
    Rows are written in shard and slot order, and the next stage preserves the order within each file.
    """
    mixed_df = queries.build_default_mix(docs).documents()
    return (
        mixed_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, digests of the token IDs and decoded text, and `ids` per row, including duplicates."""
    return queries.encode_with_default_bpe(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
