"""Predict a route's primary aircraft type from its airline and distance, for routes with no equipment listed.

The model is a lookup table of the most frequent type per airline and distance band, falling back to the band alone
and then to the whole network. It is trained with a single aggregation and scales with the number of airlines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, get, lit, log2

from routeloom.core.joins import lookup_join
from routeloom.core.storage import write_table
from routeloom.functions.aggregates import most_frequent
from routeloom.functions.parsing import aircraft_types
from routeloom.models.evaluation import (
    EvaluationResult,
    held_out_accuracy,
    is_held_out,
    report,
)
from routeloom.schemas import ROUTE_ENDPOINT_COLUMNS, ROUTE_KEY

_BANDS_PER_DOUBLING = 2


def _with_distance_band(routes: DataFrame) -> DataFrame:
    return routes.withColumn(
        "band", floor(log2(col("distance_km") + 1) * _BANDS_PER_DOUBLING)
    )


def fit(examples: DataFrame) -> DataFrame:
    """Build the lookup table from ``airline``, ``distance_km`` and ``actual_type``. A null key is a wildcard."""
    counts = (
        _with_distance_band(examples).groupBy("band", "airline", "actual_type").count()
    )
    grouping_sets = [
        ["band", "airline", "actual_type"],
        ["band", "actual_type"],
        ["actual_type"],
    ]
    votes = counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("count").alias("votes")
    )
    return votes.groupBy("band", "airline").agg(
        most_frequent("actual_type", "votes").alias("aircraft_type")
    )


def predict(routes: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to routes with an ``airline`` and ``distance_km``."""
    is_any_airline = col("airline").isNull()
    global_fallback = model.filter(col("band").isNull()).first()
    by_airline = model.filter(~is_any_airline).withColumnRenamed(
        "aircraft_type", "by_airline"
    )
    # Safe to broadcast: half the earth's circumference spans fewer than 30 bands.
    by_band = broadcast(
        model.filter(is_any_airline).select(
            "band", col("aircraft_type").alias("by_band")
        )
    )
    joined = lookup_join(
        _with_distance_band(routes), by_airline, ["band", "airline"], "left"
    ).join(by_band, "band", "left")
    predicted_type = coalesce(
        "by_airline",
        "by_band",
        lit(global_fallback.aircraft_type if global_fallback else None),
    )
    return joined.select(*routes.columns, predicted_type.alias("predicted_type"))


def predict_equipment(routes: DataFrame, model_path: str) -> EvaluationResult:
    """Train on an 80% split of the merged routes, save the model, and predict every route's aircraft type."""
    primary_type = get(aircraft_types(col("equipment")), 0).alias("actual_type")
    dataset = routes.select(
        *ROUTE_KEY,
        primary_type,
        is_held_out(*ROUTE_ENDPOINT_COLUMNS).alias("held_out"),
        "distance_km"
    )
    model = write_table(
        fit(dataset.filter(~col("held_out") & col("actual_type").isNotNull())),
        model_path,
    )
    predictions = predict(dataset, model).drop("distance_km")
    return report(
        predictions,
        "accuracy of aircraft types",
        held_out_accuracy(predictions, "actual_type", "predicted_type"),
    )
