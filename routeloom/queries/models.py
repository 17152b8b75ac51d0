"""Queries that train a model, save it, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.graph.links import links
from routeloom.models import (
    codeshare,
    country,
    equipment,
    gravity,
    regions,
    suggestions,
)
from routeloom.operators.markets import clean_routes_with_codeshare_flag
from routeloom.queries import inputs
from routeloom.schemas import ROUTE_KEY


def airport_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into 20 geographic regions."""
    return regions.airport_regions(
        inputs.airports(spark, data_dir), inputs.new_output_path(spark, "centres")
    )


def predict_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary aircraft type for each joined route."""
    routes_df = inputs.materialize_route_distances(
        spark, data_dir, [*ROUTE_KEY, "equipment"]
    )
    return equipment.predict_equipment(
        routes_df, inputs.new_output_path(spark, "equipment_model")
    ).predictions


def predict_codeshare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each cleaned route is a codeshare."""
    labeled_df = clean_routes_with_codeshare_flag(inputs.raw_routes(spark, data_dir))
    return codeshare.predict_codeshare(
        labeled_df, inputs.new_output_path(spark, "codeshare_model")
    ).predictions


def fill_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country of each airport."""
    return country.fill_missing_country(inputs.airports(spark, data_dir)).predictions


def gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country pair's route count with a gravity model prediction based on size and distance."""
    routes_df = inputs.measured(spark, data_dir, "country")
    return gravity.gravity_model(
        routes_df, inputs.new_output_path(spark, "gravity_model")
    )


def suggest_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new connections per airport, evaluating the model on held-out links."""
    return suggestions.suggest_new_routes(
        links(*inputs.staged(spark, data_dir))
    ).predictions
