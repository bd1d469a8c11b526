"""Exact text similarity join using the Jaccard similarity of trigram sets.

With trigrams sorted by ascending frequency, two similar sets must share several trigrams in their prefixes (prefix
filtering; Wang et al., "Local Similarity Search for Unstructured Text", 2016). The join keys are combinations of
three prefix trigrams, which remain selective on much larger datasets than single trigrams do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from venuescout.functions.arrays import evaluate_once
from venuescout.functions.spelling import bitmap, differing_bits, ngrams
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import repartition_by_keys
from venuescout.scratch import materialize

_SIGNATURE_WIDTH = 3

# Longer texts produce too many combinations, so they are joined on single trigrams.
_MAX_COMBINED_LENGTH = 64

# Count trigrams by hash bucket to bound the size of the broadcast frequency table.
_FREQUENCY_BUCKETS = 1 << 18

# Prevents floating-point error from shifting a bound that should be an exact integer.
_EPSILON = 1e-9


def _sort_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    grams = texts.withColumn("gram", explode(ngrams(col("text"), 3)))
    grams = grams.withColumn("bucket", pmod(F.hash("gram"), lit(_FREQUENCY_BUCKETS)))
    with_counts = grams.join(broadcast(grams.groupBy("bucket").count()), "bucket")
    sorted_grams = sort_array(collect_list(struct("count", "gram"))).gram
    return (
        with_counts.groupBy(*texts.columns)
        .agg(sorted_grams.alias("grams"))
        .withColumn("bits", bitmap(col("grams")))
    )


def _prefix_signatures(
    texts: DataFrame, width: int, threshold: float, output_col: str
) -> DataFrame:
    """Hash each combination of `width` trigrams that could be the first ones a text shares with a match."""
    size = F.size("grams")
    max_unmatched = size - ceil(size * threshold - _EPSILON).cast("int")
    previous_index, selected_grams = lit(-1), []
    for slot in range(width):
        last_index = least(max_unmatched, size - width) + slot
        texts = texts.withColumn(
            f"slot_{slot}", explode(sequence(previous_index + 1, last_index))
        )
        previous_index = col(f"slot_{slot}")
        selected_grams.append(col("grams")[previous_index])
    return texts.select(
        xxhash64(*selected_grams).alias("signature"),
        struct("text", "bits", size.alias("n")).alias(output_col),
    )


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs of non-identical texts (`left`, `right`) with a `similarity` of at least `threshold`.

    Both inputs must have a `text` column. Texts shorter than three code points are ignored.
    """
    all_texts = left.select("text", lit(True).alias("is_left")).union(
        right.select("text", lit(False))
    )
    texts = materialize(
        _sort_trigrams_by_frequency(
            repartition_by_keys(all_texts.where(length("text") >= 3).distinct(), "text")
        )
    )
    size = F.size("grams")
    left_texts = texts.where("is_left")
    right_texts = texts.where("NOT is_left")

    # The left text determines the signature width, so right texts emit every width a potential match could use.
    min_size = _SIGNATURE_WIDTH / threshold
    max_size = _MAX_COMBINED_LENGTH
    use_combinations = size.between(min_size, max_size)
    combinations_only = size.between(min_size / threshold + 1, max_size * threshold - 1)
    left_signatures = _prefix_signatures(
        left_texts.where(use_combinations), _SIGNATURE_WIDTH, threshold, "a"
    )
    left_signatures = left_signatures.union(
        _prefix_signatures(left_texts.where(~use_combinations), 1, threshold, "a")
    )
    right_signatures = _prefix_signatures(
        right_texts.where(size.between(_SIGNATURE_WIDTH, max_size / threshold + 1)),
        _SIGNATURE_WIDTH,
        threshold,
        "b",
    )
    right_signatures = right_signatures.union(
        _prefix_signatures(right_texts.where(~combinations_only), 1, threshold, "b")
    )

    max_hamming_distance = (col("a.n") + col("b.n")) * (
        (1 - threshold) / (1 + threshold)
    ) + _EPSILON
    is_candidate = differing_bits(col("a.bits"), col("b.bits")) <= max_hamming_distance
    pairs = skew_join(
        right_signatures,
        left_signatures,
        ["signature"],
        where=is_candidate & (col("a.text") != col("b.text")),
    )
    pairs = pairs.select(
        col("a.text").alias("left"), col("b.text").alias("right")
    ).distinct()
    left_grams = ngrams(col("left"), 3)
    right_grams = ngrams(col("right"), 3)
    similarity = F.size(array_intersect(left_grams, right_grams)) / F.size(
        array_union(left_grams, right_grams)
    )
    return pairs.withColumn("similarity", evaluate_once(similarity)).where(
        col("similarity") >= threshold
    )
