"""Predict the probability that a route is a codeshare, for tables that no longer include the flag.

The model is naive Bayes over the airline and the number of airlines serving the airport pair, stored as a table of
log-odds weights per feature value. Training takes a single aggregation regardless of the number of airlines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    floor,
    lit,
    log,
    log2,
)

from routeloom.core.frames import create_literal_df, explode_variants
from routeloom.core.joins import lookup_join
from routeloom.core.storage import Workspace, write_table
from routeloom.models.evaluation import (
    EvaluationResult,
    held_out_auc,
    is_held_out,
    report,
)
from routeloom.schemas import ROUTE_ENDPOINT_COLUMNS, ROUTE_KEY

_FEATURES = ("airline", "crowding")
_MODEL_SCHEMA = "feature string, value string, weight double"
# Smoothing pseudo-count: shrinks the codeshare rate of rare feature values towards the overall rate.
_PRIOR_ROWS = 20


def with_features(routes: DataFrame) -> DataFrame:
    """Add ``crowding``: the number of airlines serving the route's airport pair, bucketed on a log scale."""
    crowding = (
        floor(log2(count_distinct("airline")) * 2).cast("string").alias("crowding")
    )
    pair_features = routes.groupBy(*ROUTE_ENDPOINT_COLUMNS).agg(crowding)
    return lookup_join(routes, pair_features, ROUTE_ENDPOINT_COLUMNS).select(
        *routes.columns, "crowding"
    )


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def fit(examples: DataFrame) -> DataFrame:
    """Fit the ``baseline`` and a ``weight`` per ``feature`` and ``value`` from rows labelled with ``is_codeshare``."""
    row_count = count("*")
    codeshare_count = count_if("is_codeshare")
    prior = (codeshare_count + 1) / (row_count + 2)
    base_rate, baseline = examples.agg(prior, _log_odds(prior)).first()
    feature_values = examples.select(
        explode_variants(
            *({"feature": lit(name), "value": name} for name in _FEATURES)
        ),
        "is_codeshare",
    )
    weight = (
        _log_odds(
            (codeshare_count + _PRIOR_ROWS * base_rate) / (row_count + _PRIOR_ROWS)
        )
        - baseline
    )
    baseline_df = create_literal_df(
        examples.sparkSession, [("baseline", None, baseline)], _MODEL_SCHEMA
    )
    return baseline_df.union(feature_values.groupBy("feature", "value").agg(weight))


def predict(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the codeshare ``probability``. Feature values not seen in training get zero weight."""
    log_odds = lit(model.filter(col("feature") == "baseline").first().weight)
    weighted_df = features_df
    for name in _FEATURES:
        weights = (
            model.filter(col("feature") == name)
            .select("value", "weight")
            .toDF(name, f"{name}_weight")
        )
        weighted_df = lookup_join(
            weighted_df, weights, name, "left", skewed_like=features_df
        )
        log_odds += coalesce(f"{name}_weight", lit(0.0))
    return weighted_df.select(
        *features_df.columns, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def predict_codeshare(labelled_routes: DataFrame, model_path: str) -> EvaluationResult:
    """Train on an 80% split of the labelled routes, save the model, and score every route."""
    dataset = labelled_routes.select(
        *ROUTE_KEY,
        "is_codeshare",
        is_held_out(*ROUTE_ENDPOINT_COLUMNS).alias("held_out"),
    )
    features_df = Workspace(labelled_routes.sparkSession, "codeshare").save(
        with_features(dataset)
    )
    model = write_table(fit(features_df.filter(~col("held_out"))), model_path)
    predictions = predict(features_df, model).drop("crowding")
    return report(
        predictions,
        "area under the curve of codeshares",
        held_out_auc(predictions, "is_codeshare", "probability"),
    )
