"""Geospatial queries on airport locations."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import corridors, places
from routeloom.plans import consolidate
from routeloom.queries import inputs


def misplaced_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports with invalid or implausible coordinates."""
    return places.find_misplaced_airports(*inputs.staged(spark, data_dir))


def twin_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate airports: pairs of ids located within one kilometre of each other."""
    return places.find_near_duplicate_airports(inputs.airports(spark, data_dir))


def nearest_served_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each airport without departures to the nearest airport with departures."""
    return places.find_nearest_served_airport(*inputs.staged(spark, data_dir))


def consolidate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated master airports and remapped routes, and return each airport id with its master record."""
    output_dir = inputs.new_output_path(spark, "places")
    return consolidate.consolidate_airports(
        *inputs.staged(spark, data_dir), output_dir
    ).overview()


def route_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total route kilometres per one-degree grid cell."""
    return corridors.route_density_map(*inputs.staged(spark, data_dir))
