"""Queries that run the end-to-end refresh, from feed files to the served table and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routeloom.plans import refresh as job
from routeloom.plans.daily import refresh_daily
from routeloom.plans.report import report_items
from routeloom.queries import inputs
from routeloom.session import run_concurrently
from routeloom.sources.catalog import SERVED_TABLE, scan_table


def _feed_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return run_concurrently(
        spark, partial(inputs.exported_feed, spark, data_dir), ["airports", "routes"]
    )


def _options(spark: SparkSession) -> job.RefreshOptions:
    return job.RefreshOptions(location=inputs.new_output_path(spark, "served"))


def _run_refresh(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    report_dir = inputs.new_output_path(spark, "reports")
    return job.refresh(
        spark, *_feed_paths(spark, data_dir), SERVED_TABLE, report_dir, _options(spark)
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the two raw feeds, and return the served table."""
    _run_refresh(spark, data_dir)
    return scan_table(spark, SERVED_TABLE)


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the two raw feeds, and return the report items."""
    return report_items(_run_refresh(spark, data_dir))


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after staging both feeds, resume it in a second attempt, and return the stage log."""
    run_dir = inputs.new_output_path(spark, "run")
    create_run = partial(
        job.RefreshRun,
        spark,
        *_feed_paths(spark, data_dir),
        SERVED_TABLE,
        _options(spark),
        run_dir
    )
    create_run().stage_feeds()
    resumed_run = create_run()
    resumed_run.load()
    resumed_run.report(inputs.new_output_path(spark, "reports"))
    return resumed_run.record.as_table()


def daily_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from each daily download in order, and return the status of each run."""
    log_dir = inputs.new_output_path(spark, "runs")
    report_dir = inputs.new_output_path(spark, "reports")
    landing_zone = inputs.land_feeds(spark, data_dir)
    return refresh_daily(
        landing_zone, SERVED_TABLE, log_dir, report_dir, _options(spark)
    ).drop("error")
