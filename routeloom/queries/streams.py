"""Queries that stream a table until all available data is processed, then return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.queries import inputs
from routeloom.sources.tables import stream_table
from routeloom.streaming import figures, ingest


def _read_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "route_snapshots")


def stream_route_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming feed lines into cleaned routes."""
    job = ingest.RouteFeedStream(spark, inputs.new_output_path(spark, "route_feed"))
    return job.catch_up(stream_table(spark, data_dir, "feed_lines"))


def stream_merge_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the incoming route records, and enrich them with both airports and the distance."""
    job = ingest.MergeRoutesStream(
        inputs.airports(spark, data_dir), inputs.new_output_path(spark, "merged")
    )
    return job.catch_up(_read_snapshot_stream(spark, data_dir))


def stream_daily_airline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily route counts per airline."""
    return figures.DailyAirlineCounts(
        spark, inputs.new_output_path(spark, "counts")
    ).catch_up(_read_snapshot_stream(spark, data_dir))


def stream_busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 busiest airports for each day."""
    job = figures.BusiestAirports(
        inputs.airports(spark, data_dir), inputs.new_output_path(spark, "busiest")
    )
    return job.catch_up(_read_snapshot_stream(spark, data_dir))


def stream_route_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each route with its first-seen and last-seen timestamps."""
    return figures.RouteRegistry(
        spark, inputs.new_output_path(spark, "registry")
    ).catch_up(_read_snapshot_stream(spark, data_dir))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics on deliveries, duplicates and late records per arrival hour."""
    return figures.LateArrivals(
        spark, inputs.new_output_path(spark, "arrivals")
    ).catch_up(_read_snapshot_stream(spark, data_dir))
