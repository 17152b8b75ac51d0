"""Queries that join routes to airports, write the result and read it back."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routeloom.core.frames import create_literal_df
from routeloom.core.storage import Workspace
from routeloom.operators import merging, quality
from routeloom.plans import load, report
from routeloom.queries import inputs
from routeloom.schemas import AIRPORTS, ROUTE_ENDPOINT_COLUMNS, ROUTES
from routeloom.session import run_concurrently
from routeloom.sources import catalog, database, staging
from routeloom.sources.catalog import SERVED_TABLE
from routeloom.sources.database import DatabaseConfig

LOAD_METRICS = (
    "routes_read airports_read missing_source missing_dest removed_rows database_rows database_columns"
).split()
_AIRPORT_TABLE = "served_airports"


def as_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports with their columns renamed for a route's source endpoint."""
    return merging.as_endpoint(inputs.airports(spark, data_dir), "source")


def join_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join routes to their source airports."""
    return merging.join_source(*inputs.staged(spark, data_dir))


def join_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join routes to their destination airports."""
    return merging.join_destination(*inputs.staged(spark, data_dir))


def complete_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined routes that matched both a source and a destination airport."""
    return merging.filter_complete_routes(
        merging.join_endpoints(*inputs.staged(spark, data_dir))
    )


def merge_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contents of the served table without writing it."""
    return merging.merge_routes(*inputs.staged(spark, data_dir))


def _stage_as_csv(df: DataFrame, compression: str | None = None) -> str:
    path = inputs.new_output_path(df.sparkSession, "staged")
    staging.write_staged_csv(df, path, compression)
    return path


def write_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the routes as CSV, and read them back."""
    return staging.scan_staged_csv(
        spark, _stage_as_csv(inputs.routes(spark, data_dir)), ROUTES
    )


def scan_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the airports as CSV, and read them back."""
    return staging.scan_staged_csv(
        spark, _stage_as_csv(inputs.airports(spark, data_dir)), AIRPORTS
    )


def merge_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the served table from staged CSV, and read it back."""
    stage_gzip_csv = partial(_stage_as_csv, compression="gzip")
    routes_path, airports_path = run_concurrently(
        spark, stage_gzip_csv, inputs.staged(spark, data_dir)
    )
    load.merge_and_load(
        spark,
        routes_path,
        airports_path,
        SERVED_TABLE,
        inputs.new_output_path(spark, "served"),
    )
    return catalog.scan_table(spark, SERVED_TABLE)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the airports as a catalog table, and read it back."""
    catalog.replace_table(
        inputs.airports(spark, data_dir),
        _AIRPORT_TABLE,
        inputs.new_output_path(spark, "airports"),
    )
    return catalog.scan_table(spark, _AIRPORT_TABLE)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the served table, and read it through the catalog."""
    return catalog.scan_table(spark, inputs.publish_served_table(spark, data_dir))


def table_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the served table, and check whether it exists in the catalog."""
    table = inputs.publish_served_table(spark, data_dir)
    return create_literal_df(
        spark,
        [(table, catalog.table_exists(spark, table))],
        "table_name string, is_listed boolean",
    )


def table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of the served table in schema order."""
    return catalog.table_columns(spark, inputs.publish_served_table(spark, data_dir))


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged routes, and reconcile the table's row and non-null counts against the source data."""
    routes, airports = inputs.staged(spark, data_dir)
    route_flags = quality.to_non_null_flags(routes, *ROUTE_ENDPOINT_COLUMNS)
    expected = merging.merge_routes(
        route_flags.groupBy(*route_flags.columns).count(),
        quality.to_non_null_flags(airports, "airport_id"),
    )
    return load.verify_load(
        spark, expected, inputs.publish_served_table(spark, data_dir), copies="count"
    )


def _run_database_round_trip(
    spark: SparkSession, load_and_read: Callable[[DatabaseConfig], DataFrame]
) -> DataFrame:
    """Run ``load_and_read`` against the database configured in the session.

    If none is configured, use a temporary embedded database and materialize the result before it is dropped.
    """
    db_config = DatabaseConfig.from_session(spark)
    if db_config:
        return load_and_read(db_config)
    with database.embedded_database(spark) as embedded_config:
        return Workspace(spark, "database").save(load_and_read(embedded_config))


def write_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airports to a database table, and read it back."""

    def write_and_read(db_config: DatabaseConfig) -> DataFrame:
        airports = inputs.airports(spark, data_dir)
        database.write_jdbc(
            airports,
            db_config.url,
            _AIRPORT_TABLE,
            connections=db_config.max_connections,
            **db_config.options
        )
        return catalog.scan_table(spark, _AIRPORT_TABLE, db_config)

    return _run_database_round_trip(spark, write_and_read)


def load_database_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merged routes into a database, verify them, and read them back."""
    merged_routes = inputs.served_rows(spark, data_dir)
    return _run_database_round_trip(
        spark, lambda db_config: load.load_database_table(merged_routes, db_config)
    )


def database_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join and load staged CSV into a database, report from that table only, and return report items and load metrics."""
    staged_paths = run_concurrently(
        spark, _stage_as_csv, inputs.staged(spark, data_dir)
    )
    report_dir = inputs.new_output_path(spark, "reports")

    def load_and_report(db_config: DatabaseConfig) -> DataFrame:
        metrics = load.merge_into_database(
            spark, *staged_paths, db_config, SERVED_TABLE
        )
        items = report.report_items(
            report.write_reports(spark, SERVED_TABLE, report_dir, db_config)
        )
        metric_rows = [
            ("load", position, name, float(metrics[name]))
            for position, name in enumerate(LOAD_METRICS, 1)
        ]
        return items.union(create_literal_df(spark, metric_rows, items.schema))

    return _run_database_round_trip(spark, load_and_report)
