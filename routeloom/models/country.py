"""Impute an airport's country from its coordinates, since missing countries exclude routes from the country ranking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routeloom.functions.aggregates import most_frequent
from routeloom.models.evaluation import (
    EvaluationResult,
    held_out_accuracy,
    is_held_out,
    report,
)
from routeloom.operators.spatial import join_nearest


def predict(airports: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``predicted_country`` from the nearest example, by majority vote if several share its coordinates."""
    votes = (
        examples.filter(col("country").isNotNull())
        .groupBy("latitude", "longitude", "country")
        .count()
    )
    locations = votes.groupBy("latitude", "longitude").agg(
        most_frequent("country", "count").alias("predicted_country")
    )
    return join_nearest(airports, locations, "predicted_country").drop("distance_m")


def fill_missing_country(airports: DataFrame) -> EvaluationResult:
    """Train on an 80% split of the airports and predict the country of every row."""
    held_out = is_held_out("airport_id").alias("held_out")
    dataset = airports.select(
        "airport_id", "latitude", "longitude", "country", held_out
    )
    predictions = predict(dataset, dataset.filter(~col("held_out")))
    return report(
        predictions,
        "accuracy of countries",
        held_out_accuracy(predictions, "country", "predicted_country"),
    )
