"""Split rows into training, test and scoring sets."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, substring, when

from venuescout.scratch import materialize

logger = logging.getLogger(__name__)

TRAIN, TEST, SCORE = "train", "test", "score"

# Rows whose ID ends in one of these digits are held out, giving a 20% test split that is stable across snapshots.
_TEST_ID_SUFFIXES = ("0", "5")


class Predictions(NamedTuple):
    """Predictions for all rows, plus the test metric (None if the test set is empty)."""

    rows: DataFrame
    test_measure: float | None


def subset(label: Column, key: Column) -> Column:
    """Assign unlabeled rows to SCORE, and labeled rows to TEST or TRAIN by ID suffix."""
    return (
        when(label.isNull(), SCORE)
        .when(substring(key, -1, 1).isin(*_TEST_ID_SUFFIXES), TEST)
        .otherwise(TRAIN)
    )


def get_training_rows(examples: DataFrame) -> DataFrame:
    return examples.where(col("subset") == TRAIN)


def evaluate(
    predictions: DataFrame, metric_name: str, row_metric: Column
) -> Predictions:
    """Average `row_metric` over the test set, log it as `metric_name` and return it with the predictions."""
    df = materialize(predictions)
    count, mean = (
        df.where(col("subset") == TEST)
        .agg(F.count("*"), avg(row_metric.cast("double")))
        .first()
    )
    logger.info("%s on %d test rows: %s", metric_name, count, mean)
    return Predictions(df, mean)
