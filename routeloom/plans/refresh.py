"""Full refresh pipeline: build the serving table and its reports from the airport and route feeds."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from routeloom.core import storage
from routeloom.errors import (
    CleaningError,
    DataCheckError,
    MalformedFeedError,
    UnusableFeedError,
)
from routeloom.plans.load import load_routes
from routeloom.plans.report import REPORTS, write_reports
from routeloom.plans.run_record import RunRecord
from routeloom.plans.transform import AIRPORTS, ROUTES, FeedSpec, check_and_stage
from routeloom.session import run_concurrently
from routeloom.sources.catalog import attach_table
from routeloom.sources.database import DatabaseConfig
from routeloom.sources.feed_audit import MIN_CHARS, MIN_LINES

log = logging.getLogger(__name__)

T = TypeVar("T")

LOAD_STAGE = "merge_and_load"
REPORT_STAGE = "analysis"
# Listed in validation order. If both feeds fail, the error from the earlier check is raised.
_FEED_CHECK_ERRORS = (UnusableFeedError, MalformedFeedError, CleaningError)


@dataclass(frozen=True)
class RefreshOptions:
    """Refresh settings that rarely change between runs.

    ``location`` is the serving table's storage path, and ``database`` is an optional additional load target.
    A failed stage is retried up to ``retries`` times, unless it failed a data check.
    """

    location: str | None = None
    database: DatabaseConfig | None = None
    min_chars: int = MIN_CHARS
    min_lines: int = MIN_LINES
    retries: int = 2
    retry_delay_seconds: float = 5.0


def refresh(
    spark: SparkSession,
    airports_path: str,
    routes_path: str,
    table: str,
    report_dir: str,
    options: RefreshOptions = RefreshOptions(),
    run_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Validate, clean and join both feeds, replace and verify the serving table, and write its reports.

    Returns the reports keyed by name. A failed check raises a ``DataCheckError`` and leaves the table unchanged.
    If ``run_dir`` is set, calling this again resumes an interrupted run after its last completed stage.
    """
    run = RefreshRun(spark, airports_path, routes_path, table, options, run_dir)
    run.load()
    return run.report(report_dir)


def transform_stage_name(feed: FeedSpec) -> str:
    """Return the name of a feed's transform stage in the run record."""
    return f"transform_{feed.name}"


class RefreshRun:
    """A single refresh attempt. Each step skips work already recorded as complete in ``run_dir``.

    Staged feeds are deleted after a successful load or a failure. They are retained only if the run is interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        airports_path: str,
        routes_path: str,
        table: str,
        options: RefreshOptions = RefreshOptions(),
        run_dir: str | None = None,
    ):
        self._spark = spark
        self._feed_paths = {AIRPORTS.name: airports_path, ROUTES.name: routes_path}
        self._table = table
        self._options = options
        self.record = RunRecord(spark, run_dir)
        self._staging = storage.Workspace(spark, "staging", self.record.run_id)

    def stage_feeds(self) -> None:
        """Validate, clean and stage both feeds concurrently."""
        with self._unstaged_on_failure():
            pending = [feed for feed in (AIRPORTS, ROUTES) if not self._is_staged(feed)]
            failures = [
                error
                for error in run_concurrently(self._spark, self._stage_feed, pending)
                if error
            ]
            if failures:
                raise min(
                    failures, key=lambda error: _FEED_CHECK_ERRORS.index(type(error))
                )

    def load(self) -> int:
        """Stage the feeds if needed, replace and verify the serving table, and return its row count."""
        if LOAD_STAGE not in self.record.finished or not attach_table(
            self._spark, self._table, self._options.location
        ):
            self.stage_feeds()
            with self._unstaged_on_failure():
                self.record.finish(
                    LOAD_STAGE, self._retrying(LOAD_STAGE, self._load_staged)
                )
        self.unstage()
        return self.record.finished[LOAD_STAGE].output_rows

    def report(self, report_dir: str) -> dict[str, DataFrame]:
        """Write the reports for the serving table and return them keyed by name."""
        if REPORT_STAGE in self.record.finished:
            return {
                name: self._spark.read.parquet(f"{report_dir}/{name}")
                for name in REPORTS
            }
        reports = self._retrying(
            REPORT_STAGE, lambda: write_reports(self._spark, self._table, report_dir)
        )
        self.record.finish(REPORT_STAGE, reports["summary"].first().total_routes)
        return reports

    def unstage(self) -> None:
        """Delete this run's staged feeds."""
        self._staging.clear()

    def _is_staged(self, feed: FeedSpec) -> bool:
        return storage.exists(self._spark, self._staging.path(f"{feed.name}.checked"))

    def _stage_feed(self, feed: FeedSpec) -> DataCheckError | None:
        stage = transform_stage_name(feed)
        paths = self._feed_paths[feed.name], self._staging.path(feed.name)
        thresholds = self._options.min_chars, self._options.min_lines
        try:
            staged = self._retrying(
                stage, lambda: check_and_stage(self._spark, feed, *paths, *thresholds)
            )
        except _FEED_CHECK_ERRORS as error:
            return error
        self.record.finish(stage, staged.counts["rows_kept"])
        storage.write_text_atomic(
            self._spark, self._staging.path(f"{feed.name}.checked")
        )
        return None

    def _read_staged(self, feed: FeedSpec) -> DataFrame:
        return self._spark.read.schema(feed.schema).parquet(
            self._staging.path(feed.name)
        )

    def _load_staged(self) -> int:
        staged_dfs = self._read_staged(ROUTES), self._read_staged(AIRPORTS)
        return load_routes(
            *staged_dfs, self._table, self._options.location, self._options.database
        )["complete_rows"]

    def _retrying(self, stage: str, func: Callable[[], T]) -> T:
        for _ in range(self._options.retries):
            try:
                return func()
            except DataCheckError:
                raise
            except Exception:
                log.exception("The stage %s failed and will be tried again", stage)
                time.sleep(self._options.retry_delay_seconds)
        return func()

    @contextmanager
    def _unstaged_on_failure(self) -> Iterator[None]:
        try:
            yield
        except Exception:
            self.unstage()
            raise
