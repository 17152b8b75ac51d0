"""Queries that read and audit the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.queries import inputs
from routeloom.sources import feed_audit, feeds
from routeloom.sources.tables import read_table


def audit_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day's feeds and check that both exist and meet the minimum size."""
    return feed_audit.audit_landed_feeds(inputs.land_feeds(spark, data_dir))


def read_airport_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read airport records from all well-formed daily feed files."""
    return inputs.land_feeds(spark, data_dir).read("airports")


def read_route_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read route records from all well-formed daily feed files."""
    return inputs.land_feeds(spark, data_dir).read("routes")


def scan_raw_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw airports from an exported feed file."""
    return feeds.scan_raw_airports(
        spark, inputs.exported_feed(spark, data_dir, "airports")
    )


def scan_raw_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw routes from an exported feed file."""
    return feeds.scan_raw_routes(spark, inputs.exported_feed(spark, data_dir, "routes"))


def malformed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloaded lines with fatal or recoverable format errors."""
    return feed_audit.find_malformed_feed_lines(
        read_table(spark, data_dir, "feed_lines")
    )


def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and distinct values for each column of both feeds."""
    raw_dfs = {
        "airports": inputs.raw_airports(spark, data_dir),
        "routes": inputs.raw_routes(spark, data_dir),
    }
    return feed_audit.profile_raw_feeds(raw_dfs)
