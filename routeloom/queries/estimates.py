"""Queries that compute approximate metrics using sketches."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import sketches
from routeloom.plans import exports
from routeloom.queries import inputs
from routeloom.sources.tables import read_table


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of airlines, airports and airport pairs, per country and overall."""
    return sketches.approx_distinct_counts(inputs.merged(spark, data_dir, "country"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate route distance quantiles, per airline and overall."""
    return sketches.approx_distance_quantiles(inputs.measured(spark, data_dir))


def approx_heavy_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: source airports that account for a large share of all routes."""
    return sketches.find_heavy_hitter_airports(inputs.routes(spark, data_dir))


def weekly_route_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sketches per airline and roll them up into weekly estimates."""
    df = read_table(spark, data_dir, "route_snapshots")
    return sketches.compute_weekly_estimates(
        exports.upsert_daily_sketches(df, inputs.new_output_path(spark, "sketches"))
    )
