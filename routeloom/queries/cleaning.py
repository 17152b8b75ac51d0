"""Queries that clean the raw feeds: individual rules, full rule sets and staging jobs."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import cleaning
from routeloom.plans import transform
from routeloom.queries import inputs


def _normalized_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_nulls(inputs.raw_airports(spark, data_dir))


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens in the raw routes with null."""
    return cleaning.normalize_nulls(inputs.raw_routes(spark, data_dir))


def require_airport_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw airports with a missing ID or name."""
    return cleaning.require_airport_identity(_normalized_airports(spark, data_dir))


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports that have an ID and a name, with the ID cast to an integer."""
    return cleaning.cast_ids(require_airport_identity(spark, data_dir), ["airport_id"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw airports' coordinates and altitude to numeric values."""
    return cleaning.coerce_numeric(
        _normalized_airports(spark, data_dir), ["latitude", "longitude", "altitude"]
    )


def require_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop airports whose latitude or longitude is null after numeric coercion."""
    return cleaning.require_coordinates(coerce_numeric(spark, data_dir))


def project_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine airport output columns."""
    return cleaning.project_airports(inputs.raw_airports(spark, data_dir))


def require_route_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw routes with a missing source or destination airport ID."""
    return cleaning.drop_routes_missing_airport_ids(normalize_nulls(spark, data_dir))


def drop_non_numeric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast both airport IDs to integers and drop raw routes where either cast fails."""
    return cleaning.drop_non_numeric_ids(inputs.raw_routes(spark, data_dir))


def default_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw routes' stop counts, defaulting to 0."""
    return cleaning.default_stops(inputs.raw_routes(spark, data_dir))


def default_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing airlines in the raw routes with ``Unknown``."""
    return cleaning.default_airline(normalize_nulls(spark, data_dir))


def project_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six route output columns."""
    return cleaning.project_routes(inputs.raw_routes(spark, data_dir))


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to the raw airports."""
    return cleaning.clean_airports(inputs.raw_airports(spark, data_dir))


def clean_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to the raw routes."""
    return cleaning.clean_routes(inputs.raw_routes(spark, data_dir))


def transform_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage the airports, and read the staged CSV back."""
    staged_path = inputs.new_output_path(spark, "airports")
    return transform.transform_airports(
        spark, inputs.raw_airports(spark, data_dir), staged_path
    ).rows


def transform_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage the routes, and read the staged CSV back."""
    staged_path = inputs.new_output_path(spark, "routes")
    return transform.transform_routes(
        spark, inputs.raw_routes(spark, data_dir), staged_path
    ).rows
