"""Command-line interface for the batch jobs and predefined queries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from routeloom.errors import DataCheckError
from routeloom.operators.summary import format_summary_lines
from routeloom.plans import load, transform
from routeloom.plans.daily import refresh_daily
from routeloom.plans.refresh import RefreshOptions, refresh
from routeloom.plans.report import write_reports
from routeloom.queries import all_queries
from routeloom.session import get_cluster_session, get_local_session
from routeloom.sources.catalog import SERVED_TABLE, attach_table
from routeloom.sources.database import DatabaseConfig
from routeloom.sources.feeds import LandingZone

log = logging.getLogger("routeloom")

_QUIET_LOG_CONF = {"spark.log.level": "ERROR"}


def _options(spark: SparkSession, args: argparse.Namespace) -> RefreshOptions:
    return RefreshOptions(args.location, DatabaseConfig.from_session(spark))


def _print_summary(reports: dict) -> None:
    for line in format_summary_lines(
        reports["summary"], reports["airlines"], reports["countries"]
    ).collect():
        print(f"{line.section:<10} {line.label:<40} {line.shown:>10}")


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, clean and merge both feeds, overwrite the served table and write its reports."""
    feed_paths = args.airports_feed, args.routes_feed
    _print_summary(
        refresh(
            spark,
            *feed_paths,
            args.table,
            args.report_dir,
            _options(spark, args),
            args.run_dir,
        )
    )


def _run_daily_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a refresh for each date in the landing zone that is not yet in the run log."""
    landing_zone = LandingZone(spark, args.landing_dir)
    runs = refresh_daily(
        landing_zone, args.table, args.log_dir, args.report_dir, _options(spark, args)
    )
    runs.orderBy("run_date", ascending=False).show()


def _transform_airports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean an airport feed and stage it as CSV."""
    transform.transform_airports(spark, args.feed, args.staged)


def _transform_routes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a route feed and stage it as CSV."""
    transform.transform_routes(spark, args.feed, args.staged)


def _merge_and_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the staged routes and airports and overwrite the served table, in the database if one is configured."""
    staged_paths = args.staged_routes, args.staged_airports
    if database := DatabaseConfig.from_session(spark):
        load.merge_into_database(spark, *staged_paths, database, args.table)
    else:
        load.merge_and_load(spark, *staged_paths, args.table, args.location)


def _write_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the reports for the served table, reading it from the database if one is configured."""
    database = DatabaseConfig.from_session(spark)
    if not database:
        attach_table(spark, args.table, args.location)
    _print_summary(write_reports(spark, args.table, args.report_dir, database))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory, and show the first rows or write the full result as Parquet."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


_COMMANDS = {
    "refresh": (
        _run_refresh,
        "airports_feed routes_feed report_dir --table --location --run-dir",
    ),
    "daily": (_run_daily_refresh, "landing_dir log_dir report_dir --table --location"),
    "transform-airports": (_transform_airports, "feed staged"),
    "transform-routes": (_transform_routes, "feed staged"),
    "merge-and-load": (
        _merge_and_load,
        "staged_routes staged_airports --table --location",
    ),
    "report": (_write_reports, "report_dir --table --location"),
    "query": (_run_query, "name data_dir --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    argument_options = {
        "--table": {
            "default": SERVED_TABLE,
            "help": "the served table (default: %(default)s)",
        },
        "--location": {
            "help": "the folder for the table's files (default: in its database's folder)"
        },
        "--run-dir": {
            "help": "where to record finished stages, so that an interrupted run can resume"
        },
        "--output": {"help": "a new folder for the result"},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
    }
    parser = argparse.ArgumentParser(prog="routeloom", description=__doc__)
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine instead of spark-submit's master",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **argument_options.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 if data validation fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(
            spark
            or (
                get_local_session(settings=_QUIET_LOG_CONF)
                if args.local
                else get_cluster_session()
            ),
            args,
        )
    except DataCheckError as error:
        log.error("%s: %s", error.status, error)
        return 1
    return 0
