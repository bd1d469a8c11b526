"""Corpus operators with default parameters, each taking a Spark session and a directory of Parquet tables.

The directory contains `documents`, `labels`, `pages` and `embeddings`. Every query processes its entire table. Large
outputs such as token ids are reported as digests; the underlying operators return them in full, and their docstrings
describe how nulls, duplicates and other edge cases are handled.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from venuescout.llm.boosting import Forest
from venuescout.llm.bpe import BytePairTokenizer, encode_texts
from venuescout.llm.exact_dedup import find_duplicates
from venuescout.llm.hard_negatives import mine_hard_negatives
from venuescout.llm.license_scan import scan_licenses
from venuescout.llm.main_text import extract_main_text, fit_weights, build_weak_labels
from venuescout.llm.mixing import Mix, mix_sources, round_robin_weights
from venuescout.llm.neighbors import nearest_neighbors
from venuescout.llm.periodic_runs import find_periodic_runs
from venuescout.llm.quality import fit_quality_model, quality_score
from venuescout.llm.secret_scan import RANDOM, scan_secrets
from venuescout.llm.simhash import find_near_duplicates
from venuescout.llm.texts import BATCH_BYTES_SETTING, CHUNK_BYTES
from venuescout.llm.token_files import (
    LibraryTokenizer,
    read_token_files,
    write_token_files,
)
from venuescout.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from venuescout.scratch import scratch_folder

NEAR_DEDUP_OPTIONS = {"shingle_words": 4, "max_distance": 4}
EXACT_DEDUP_OPTIONS = {"keep": "largest", "fold_case": True}
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"

# DuckDB SQL equivalent of `exact_duplicates`, assuming unique document ids.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
WINDOW same AS (PARTITION BY folded)
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, applying session defaults suited to long texts unless they are already configured.

    Both settings limit executor off-heap memory. Arrow batches are sized to the chunk a worker processes at a time.
    Vectored Parquet reads are disabled because each thread keeps a native buffer as large as a row group's texts.
    """
    vectored_reads = spark.conf.get(f"spark.hadoop.{VECTORED_READS_SETTING}", "false")
    for key, value in {
        BATCH_BYTES_SETTING: str(CHUNK_BYTES),
        VECTORED_READS_SETTING: vectored_reads,
    }.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _tokenizer_file(filename: str, tokenizer_dir: str | None) -> Path:
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR to it."
        )
    return Path(directory, filename)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_default_quality_model(docs: DataFrame, labels: DataFrame) -> Forest:
    """Fit the quality classifier, holding out a third of the labels for evaluation."""
    return fit_quality_model(docs, labels.where(~_is_held_out()))


def build_default_mix(docs: DataFrame) -> Mix:
    """Build a mix targeting the corpus word count, with source weights 5, 2, 1, 5, ... and at most three epochs."""
    return mix_sources(docs, round_robin_weights(5, 2, 1), share=1.0, max_epochs=3)


def encode_with_default_bpe(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and return the `byte_pair_tokens` columns followed by the token `ids`."""
    tokenizer = BytePairTokenizer.from_rank_file(
        _tokenizer_file(RANK_FILE, tokenizer_dir)
    )
    return encode_texts(docs, tokenizer, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def mine_default_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """For every 50th id and its top five positives, mine three negatives scoring 50-95% of the positive score."""
    is_anchor = col("vec_id") % 50 == 0
    return mine_hard_negatives(
        embeddings,
        is_anchor,
        positives=5,
        negatives=3,
        window_percents=(50, 95),
        scale=256,
    )


def build_default_run_report(docs: DataFrame) -> DataFrame:
    """Summarize periodic runs of 12+ words per document: count, longest run, and digests of runs and collapsed text."""
    ranked_runs = transform(
        "runs", lambda run: struct((-run.length).alias("order"), run.alias("run"))
    )
    lines = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    return (
        find_periodic_runs(docs, 12)
        .withColumn("longest", array_min(ranked_runs).run)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and its component's minimum id (Hamming distance <= 4)."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), **NEAR_DEDUP_OPTIONS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id is marked as kept."""
    groups = find_duplicates(
        read_table(spark, data_dir, "documents"), **EXACT_DEDUP_OPTIONS
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to models trained on those rules."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `build_default_mix` takes from each document, with its source's size and target."""
    return build_default_mix(read_table(spark, data_dir, "documents")).usage()


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `BASE_NOTICES` match positions, license labels and reuse restriction `score`."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = col("base")

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.phrase.isin(*BASE_NOTICES))
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.word).alias("first_word"),
        array_max(base_matches.word).alias("last_word"),
        format_labels(base_matches.label).alias("base_labels"),
        format_labels(concat(base_matches.label, "labels")).alias("labels"),
        col("restriction").alias("score"),
        "expression",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all detected spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(
        fit_default_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbors by inner product for every 20th id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(embeddings, embeddings.where(col("vec_id") % 20 == 0), 20)


def byte_pair_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    return encode_with_default_bpe(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in a scratch directory, then read them back and summarize each document."""
    tokenizer = LibraryTokenizer(
        _tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir), by_word=True
    )
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        output_dir,
        end_id=END_OF_DOCUMENT,
    )
    tokens = read_token_files(spark, output_dir, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on weak labels from all pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights(build_weak_labels(pages)))
