"""Train/test splitting and model evaluation on held-out data."""

import logging
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, lit, pmod, try_divide

log = logging.getLogger(__name__)

_NUM_FOLDS = 5
_AUC_BINS = 100_000


class EvaluationResult(NamedTuple):
    """A model's predictions, the metric name (``measure``) and its held-out ``score``, or None if unavailable."""

    predictions: DataFrame
    measure: str
    score: float | None


def report(
    predictions: DataFrame, metric_name: str, score: float | None
) -> EvaluationResult:
    """Log a held-out score and return it with the predictions."""
    log.info("Held-out %s: %s", metric_name, score)
    return EvaluationResult(predictions, metric_name, score)


def is_held_out(*id_cols: str) -> Column:
    """Flag rows in the 20% test split. Uses the sum of the ids, so both directions of a route share a split."""
    num_folds = lit(_NUM_FOLDS)
    return (
        pmod(reduce(add, (pmod(name, num_folds) for name in id_cols)), num_folds) == 0
    )


def held_out_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    """Compute accuracy over the held-out rows with a non-null label."""
    test_df = predictions.filter(col("held_out") & col(label_col).isNotNull())
    return test_df.agg(
        avg(col(label_col).eqNullSafe(col(prediction_col)).cast("int"))
    ).first()[0]


def held_out_auc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Compute ROC AUC over the held-out rows. Probabilities equal to five decimals are ties and get half credit."""
    bins = predictions.filter("held_out").groupBy(
        floor(col(probability_col) * _AUC_BINS).alias("step")
    )
    bins = bins.agg(
        count_if(label_col).cast("double").alias("yes"),
        count_if(~col(label_col)).alias("no"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("step")) - col("no") / 2
    concordant_pairs = bins.withColumn("wins", col("yes") * negatives_below)
    return concordant_pairs.agg(
        try_divide(F.sum("wins"), F.sum("yes") * F.sum("no"))
    ).first()[0]
