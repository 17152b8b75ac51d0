"""Daily refresh of downloaded feeds, with a run log that records each outcome."""

import json
import logging
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from routeloom.core import storage
from routeloom.core.frames import create_literal_df
from routeloom.errors import DataCheckError
from routeloom.plans.refresh import RefreshOptions, RefreshRun, transform_stage_name
from routeloom.plans.report import write_reports
from routeloom.plans.transform import AIRPORTS, ROUTES
from routeloom.session import run_concurrently
from routeloom.sources.catalog import attach_table
from routeloom.sources.feeds import LandingZone

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = (
    "run_date date, status string, clean_airports long, clean_routes long, "
    "served_run_date date, served_rows long, error string"
)
_MAX_CONCURRENT_STAGING_DAYS = 8


def refresh_daily(
    landing_zone: LandingZone,
    table: str,
    log_dir: str,
    report_dir: str | None = None,
    options: RefreshOptions = RefreshOptions(),
) -> DataFrame:
    """Run the refresh for each landing zone date not yet in the run log, and return the log.

    A run that fails a data check is logged, leaves the served table unchanged and does not block later dates.
    Late-arriving data older than the served date is validated and cleaned, then logged as ``superseded``. Backlog
    dates are staged concurrently in batches but loaded in date order. Reports are written once, at the end.
    """
    spark = landing_zone.spark
    log_files, served_state = set(storage.list_dir(spark, log_dir)), _get_served_state(
        spark, log_dir
    )
    backlog = [
        run_date
        for run_date in landing_zone.run_dates()
        if f"{run_date.isoformat()}.json" not in log_files
    ]

    for batch_dates in batched(backlog, _MAX_CONCURRENT_STAGING_DAYS):
        feed_paths = (
            (
                landing_zone.path(run_date, AIRPORTS.name),
                landing_zone.path(run_date, ROUTES.name),
            )
            for run_date in batch_dates
        )
        runs = [RefreshRun(spark, *paths, table, options) for paths in feed_paths]
        try:
            for run_date, run, error in zip(
                batch_dates, runs, run_concurrently(spark, _stage_feeds, runs)
            ):
                outcome = (
                    _failure_log_fields(run_date, error)
                    if error
                    else _load_day(run_date, run, served_state["served_run_date"])
                )
                entry = {"run_date": run_date.isoformat(), **served_state, **outcome}
                served_state = {name: entry[name] for name in served_state}
                storage.write_text_atomic(
                    spark, f"{log_dir}/{run_date.isoformat()}.json", json.dumps(entry)
                )
        finally:
            for run in runs:
                run.unstage()
    if (
        served_state["served_rows"]
        and attach_table(spark, table, options.location)
        and report_dir
    ):
        write_reports(spark, table, report_dir)
    return read_run_log(spark, log_dir)


def read_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return one row per run with its status, clean row counts, resulting served state and ``error`` if it failed."""
    return (
        spark.read.json(log_dir, _RUN_LOG_SCHEMA)
        if storage.exists(spark, log_dir)
        else create_literal_df(spark, [], _RUN_LOG_SCHEMA)
    )


def _get_served_state(spark: SparkSession, log_dir: str) -> dict:
    served_states = read_run_log(spark, log_dir).select(
        col("served_run_date").cast("string"), "served_rows"
    )
    latest_row = served_states.orderBy(desc_nulls_last("served_run_date")).first()
    return latest_row.asDict() if latest_row else dict.fromkeys(served_states.columns)


def _stage_feeds(run: RefreshRun) -> DataCheckError | None:
    try:
        run.stage_feeds()
    except DataCheckError as error:
        return error
    return None


def _load_day(run_date: date, run: RefreshRun, served_run_date: str | None) -> dict:
    finished_stages = run.record.finished
    clean_counts = {
        f"clean_{feed.name}": finished_stages[transform_stage_name(feed)].output_rows
        for feed in (AIRPORTS, ROUTES)
    }
    if served_run_date and run_date.isoformat() < served_run_date:
        return {**clean_counts, "status": "superseded"}
    try:
        return {
            **clean_counts,
            "served_rows": run.load(),
            "served_run_date": run_date.isoformat(),
            "status": "ok",
        }
    except DataCheckError as error:
        return {**clean_counts, **_failure_log_fields(run_date, error)}


def _failure_log_fields(run_date: date, error: DataCheckError) -> dict:
    log.warning("The refresh of %s failed: %s", run_date, error)
    return {"status": error.status, "error": str(error)}
