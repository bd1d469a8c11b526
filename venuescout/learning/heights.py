"""Impute missing roof heights from building type, neighborhood, age and size.

The model is additive in log height and fitted by median polish: each factor's effect is the median residual
left by the preceding factors. Medians minimize absolute error and are robust to outliers. The model is
stored as a table, so there is no limit on the number of neighborhoods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    floor,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    rint,
    signum,
    substring,
    to_json,
    when,
)

from venuescout.functions.dates import parse_year
from venuescout.learning import holdout
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import union_all
from venuescout.scratch import materialize

_NEIGHBORHOOD_DEGREES = 0.02
_SIZE_CLASSES_PER_DOUBLING = 4

# The effect of a level with n rows is scaled by n / (n + smoothing rows), which shrinks rare levels toward zero.
_SMOOTHING_ROWS = {
    "overall": 0,
    "kind": 0,
    "neighborhood": 10,
    "decade": 10,
    "size": 10,
}

# Log estimates are clamped to this magnitude so that exp() returns a finite, positive double.
_MAX_LOG_HEIGHT = 700.0


def _factor_levels() -> dict[str, Column]:
    """Return the level expression for each factor. Missing values are treated as a separate level."""
    first_vertex = col("geometry")[0][0][0]
    factor_cols = {
        "overall": [lit(0)],
        "kind": [col("feature_code"), substring("base_bbl", 1, 1)],
        "neighborhood": [
            rint(first_vertex[axis] / _NEIGHBORHOOD_DEGREES) for axis in "xy"
        ],
        "decade": [floor(parse_year(col("construction_year")) / 10)],
        "size": [floor(log2("shape_area") * _SIZE_CLASSES_PER_DOUBLING)],
    }
    return {factor: to_json(array(*cols)) for factor, cols in factor_cols.items()}


def build_height_examples(footprints: DataFrame) -> DataFrame:
    """Build one example per footprint, with its `subset`, height and factor levels."""
    height = col("height_roof")
    subset = holdout.subset(when(height > 0, height), col("objectid")).alias("subset")
    return footprints.withColumns(_factor_levels()).select(
        "objectid", subset, height, *_SMOOTHING_ROWS
    )


def _add_effect(df: DataFrame, model: DataFrame, factor: str) -> DataFrame:
    effects = model.where(col("factor") == factor).select(
        col("level").alias(factor), "effect"
    )
    effect = col("effect")
    estimate = (
        effect if factor == "overall" else col("estimate") + coalesce(effect, lit(0.0))
    )
    return (
        skew_join(df, effects, [factor], "left")
        .withColumn("estimate", estimate)
        .drop("effect")
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model and return it as (`factor`, `level`, `effect`) rows."""
    df = train_df.withColumn("estimate", lit(0.0))
    effect_dfs = []
    median_residual = percentile_approx(log("height_roof") - col("estimate"), 0.5)
    for factor, smoothing_rows in _SMOOTHING_ROWS.items():
        effect = median_residual * count("*") / (count("*") + smoothing_rows)
        by_level = df.groupBy(lit(factor).alias("factor"), col(factor).alias("level"))
        effect_dfs.append(materialize(by_level.agg(effect.alias("effect"))))
        df = _add_effect(df, effect_dfs[-1], factor)
    return union_all(effect_dfs)


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each footprint's `predicted_height` and `filled_height` (the known height, or else the prediction)."""
    for factor in _SMOOTHING_ROWS:
        examples = _add_effect(examples, model, factor)
    estimate = col("estimate")
    predicted = exp(signum(estimate) * least(F.abs(estimate), lit(_MAX_LOG_HEIGHT)))
    imputed = when(col("subset") == holdout.SCORE, predicted).otherwise(
        col("height_roof")
    )
    return examples.select(
        "objectid",
        "subset",
        "height_roof",
        predicted.alias("predicted_height"),
        imputed.alias("filled_height"),
    )


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Score examples, such as a later snapshot, with a model saved by `learn`."""
    return predict(examples.sparkSession.read.parquet(model_dir), examples)


def learn(examples: DataFrame, model_dir: str) -> holdout.Predictions:
    """Fit on the training set, save the model as Parquet in a new directory, score all rows and report test MAE."""
    examples = materialize(examples)
    fit(holdout.get_training_rows(examples)).write.parquet(model_dir)
    absolute_error = F.abs(col("predicted_height") - col("height_roof"))
    return holdout.evaluate(
        score(examples, model_dir), "mean absolute error", absolute_error
    )
