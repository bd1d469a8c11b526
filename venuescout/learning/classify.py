"""Impute missing fit tiers, industry sectors and architectural styles with multinomial naive Bayes.

Each `*_examples` function returns rows with `tokens`, a `label` (null if unknown) and a `subset`.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exp,
    explode,
    get,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    pmod,
    sha1,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from venuescout.functions.arrays import evaluate_once, total
from venuescout.functions.dates import parse_year
from venuescout.functions.text import (
    NOT_DETERMINED,
    ZERO,
    has_alphanumeric,
    populated_or_null,
    is_populated,
    words,
)
from venuescout.learning import holdout
from venuescout.operators.skew import skew_join
from venuescout.plans.businesses import MAP_SOURCE, fit_category
from venuescout.scratch import materialize
from venuescout.settings import BROADCAST_LABELS

NO_FIT = "none"

# Fixed-point scale: logarithms are summed as integers so the result does not depend on summation order.
_UNIT = 1e9


class NaiveBayes(NamedTuple):
    """A naive Bayes model stored as two tables, so there is no limit on vocabulary size.

    `counts` holds the `count` per `token` and `label`; a null label marks the total across labels. `labels` holds each
    label's number of `examples` and its `mass`, the smoothing denominator (token count plus vocabulary size).
    """

    counts: DataFrame
    labels: DataFrame


def _example_columns(label: Column, key: str, tokens: Column) -> list[Column]:
    return [
        holdout.subset(label, col(key)).alias("subset"),
        label.alias("label"),
        tokens.alias("tokens"),
    ]


def build_fit_examples(businesses: DataFrame) -> DataFrame:
    """Build examples from business names. Only OSM places are labeled, as fit tiers are defined on their categories."""
    tier = coalesce(fit_category(col("subcategory")), lit(NO_FIT))
    named_df = businesses.where(has_alphanumeric(col("name"))).withColumn(
        "tier", when(col("source") == MAP_SOURCE, tier)
    )
    id_cols = ["source", "source_id", "name"]
    distinct_df = named_df.select(*id_cols, "tier").distinct()
    return distinct_df.select(
        *id_cols, *_example_columns(col("tier"), "source_id", words(col("name")))
    )


def build_sector_examples(certified_df: DataFrame) -> DataFrame:
    """Build examples from the full descriptions of certified businesses, labeled by NAICS sector."""
    description = col("business_description")
    example_cols = _example_columns(
        populated_or_null(col("naics_sector")), "account_number", words(description)
    )
    return certified_df.where(has_alphanumeric(description)).select(
        "account_number", *example_cols
    )


def build_style_examples(landmarks: DataFrame) -> DataFrame:
    """Build examples from landmark age, material, use and type, labeled by architectural style.

    The year is encoded as two overlapping decade buckets, which together give five-year resolution.
    """
    feature_cols = ["material_primary", "use_original", "building_type"]
    year = parse_year(trim("date_low"))
    features = {name: lower(trim(name)) for name in feature_cols}
    features |= {
        "decade": substring("date_low", 1, 3),
        "nearest_decade": F.round(year, -1),
    }
    tokens = array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )
    style = trim("style_primary")
    label = when(is_populated(lower(style), ZERO, NOT_DETERMINED.lower()), style)
    return landmarks.select(
        "bin", "date_low", *feature_cols, *_example_columns(label, "bin", tokens)
    )


def load(spark: SparkSession, model_dir: str) -> NaiveBayes:
    return NaiveBayes(
        *(spark.read.parquet(f"{model_dir}/{name}") for name in NaiveBayes._fields)
    )


def fit(train_df: DataFrame, model_dir: str) -> NaiveBayes:
    """Fit a model of `label` given `tokens` with Laplace smoothing, and save it to a new directory."""
    spark = train_df.sparkSession
    occurrences = train_df.select(explode("tokens").alias("token"), "label")
    token_counts = occurrences.groupingSets(
        [["token", "label"], ["token"]], "token", "label"
    ).count()
    token_counts.write.parquet(f"{model_dir}/counts")
    saved_counts = spark.read.schema(token_counts.schema).parquet(f"{model_dir}/counts")
    vocab_size = saved_counts.where(col("label").isNull()).count()
    tokens_per_label = saved_counts.groupBy("label").agg(F.sum("count").alias("tokens"))
    label_stats = (
        train_df.groupBy("label")
        .agg(count("*").alias("examples"))
        .join(tokens_per_label, "label", "left")
    )
    smoothed_total = coalesce("tokens", lit(0)) + max(vocab_size, 1)
    label_stats.select("label", "examples", smoothed_total.alias("mass")).write.parquet(
        f"{model_dir}/labels"
    )
    return load(spark, model_dir)


def _update_best_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Score a batch of `labels` and update `best`, whose `odds` sum the probabilities seen so far relative to its own."""

    def score_label(stats: Column) -> Column:
        log_count_sum = coalesce(try_element_at("support", stats.label), lit(0)) / _UNIT
        neg_log_score = (
            coalesce("known_tokens", lit(0)) * log(stats.mass)
            - log_count_sum
            - log(stats.examples)
        )
        return struct(
            neg_log_score.alias("surprise"),
            stats.label.alias("label"),
            lit(1.0).alias("odds"),
        )

    candidates = array_compact(
        array_append(transform("labels", score_label), col("best"))
    )
    with_labels_df = df.withColumn(
        "labels", labels.agg(collect_list(struct("*"))).scalar()
    )
    scored_df = with_labels_df.withColumn(
        "scores", evaluate_once(sort_array(candidates))
    )
    best = get("scores", 0)
    odds = total(
        col("scores"),
        lambda candidate: candidate.odds * exp(best.surprise - candidate.surprise),
    )
    return scored_df.withColumn("best", best.withField("odds", odds)).drop(
        "labels", "scores"
    )


def predict(model: NaiveBayes, examples: DataFrame) -> DataFrame:
    """Replace `tokens` with the `predicted` label and its `confidence`, both null if the model has no labels.

    Out-of-vocabulary tokens are ignored, and ties go to the label that sorts first. Each distinct token list is
    joined to the counts once. Labels are counted, then broadcast in batches of about `BROADCAST_LABELS`.
    """
    label = col("label")
    keyed_df = examples.withColumn("bag", unhex(sha1(to_json("tokens"))))
    occurrences = (
        keyed_df.select("bag", "tokens")
        .distinct()
        .select("bag", explode("tokens").alias("token"))
    )
    weight = when(label.isNull(), 1).otherwise(
        F.round(log1p("count") * _UNIT).cast("long")
    )
    weight_sums = (
        skew_join(occurrences, model.counts, ["token"])
        .groupBy("bag", label)
        .agg(F.sum(weight).alias("amount"))
    )
    bag_stats = weight_sums.groupBy("bag").agg(
        F.max(when(label.isNull(), col("amount"))).alias("known_tokens"),
        map_from_entries(
            collect_list(when(label.isNotNull(), struct(label, "amount")))
        ).alias("support"),
    )

    null_score = lit(None).cast("struct<surprise double, label string, odds double>")
    df = skew_join(keyed_df, bag_stats, ["bag"], "left").withColumn("best", null_score)
    num_batches = math.ceil(
        model.labels.count() / BROADCAST_LABELS.get(examples.sparkSession)
    )
    for batch_index in range(num_batches):
        labels = model.labels.where(
            pmod(xxhash64(label), lit(num_batches)) == batch_index
        )
        df = _update_best_label(materialize(df) if batch_index else df, labels)
    passthrough_cols = examples.drop("tokens").columns
    best = col("best")
    return df.select(
        *passthrough_cols,
        best.label.alias("predicted"),
        (1 / best.odds).alias("confidence"),
    )


def learn(examples: DataFrame, model_dir: str) -> holdout.Predictions:
    """Fit on the training set, save the model to a new directory, score all rows and report test accuracy."""
    examples = materialize(examples)
    model = fit(holdout.get_training_rows(examples), model_dir)
    return holdout.evaluate(
        predict(model, examples), "accuracy", col("predicted") == col("label")
    )


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Score examples, such as a later snapshot, with a model saved by `learn`."""
    return predict(load(examples.sparkSession, model_dir), materialize(examples))
