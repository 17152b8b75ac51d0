"""Data-quality queries on the rows dropped during cleaning and merging."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.errors import CleaningError
from routeloom.operators import quality
from routeloom.operators.cleaning import clean_airports, clean_routes
from routeloom.operators.merging import merge_routes
from routeloom.plans import exports
from routeloom.queries import inputs


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned routes, raising ``CleaningError`` if no rows remain."""
    return quality.require_non_empty(
        clean_routes(inputs.raw_routes(spark, data_dir)), "clean routes", CleaningError
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, retained and dropped rows for each cleaning rule."""
    return quality.compute_cleaning_funnel(
        inputs.raw_airports(spark, data_dir), inputs.raw_routes(spark, data_dir)
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate from raw feed to merged routes, along with coverage metrics."""
    raw_routes = inputs.raw_routes(spark, data_dir)
    merged_routes = merge_routes(
        clean_routes(raw_routes), clean_airports(inputs.raw_airports(spark, data_dir))
    )
    return quality.compute_quality_metrics(raw_routes, merged_routes)


def rejected_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the airport rows rejected during cleaning."""
    return exports.quarantine_airports(
        inputs.raw_airports(spark, data_dir),
        inputs.new_output_path(spark, "quarantine"),
    )


def rejected_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the route rows excluded from the served table."""
    raw_feeds = inputs.raw_routes(spark, data_dir), inputs.raw_airports(spark, data_dir)
    return exports.quarantine_routes(
        *raw_feeds, inputs.new_output_path(spark, "quarantine")
    )


def recover_route_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropped routes, with missing or invalid airport ids looked up by airport code."""
    airports = clean_airports(inputs.raw_airports(spark, data_dir), strict=False)
    return quality.recover_route_ids(inputs.raw_routes(spark, data_dir), airports)


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes with an unmatched source or destination airport."""
    return quality.count_orphan_routes(*inputs.staged(spark, data_dir))


def missing_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport ids referenced by routes but missing from the airports table."""
    return quality.find_missing_airports(*inputs.staged(spark, data_dir))


def duplicate_airport_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate airport ids and the fan-out they cause when joined to routes."""
    return quality.find_duplicate_airport_ids(*inputs.staged(spark, data_dir))
