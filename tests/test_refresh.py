"""The batch jobs under failure, interruption and repetition. The damaged feeds are made up for the tests."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from routeloom import errors
from routeloom.core.frames import create_literal_df
from routeloom.plans import refresh, transform
from routeloom.plans.daily import refresh_daily
from routeloom.plans.refresh import RefreshOptions, RefreshRun
from routeloom.schemas import AIRPORTS, ROUTES
from routeloom.sources.database import embedded_database
from routeloom.sources.feed_audit import audit_feeds, audit_landed_feeds
from routeloom.sources.feeds import LandingZone
from tests.odd_data import AIRPORT_LINES, ROUTE_LINES
from tests.support import collect_by_key, stages_run, write_lines

OPTIONS = RefreshOptions(min_chars=10, min_lines=2, retry_delay_seconds=0)
ORPHAN_ROUTE_LINES = ["ZA,1,A,101,B,102,,0,320"] * 3
ROUNDED_COLUMNS = "section", "position", "label", "round(value, 6)"


@pytest.fixture
def feeds(tmp_path) -> tuple[str, str]:
    return write_lines(tmp_path / "airports.csv", AIRPORT_LINES), write_lines(
        tmp_path / "routes.csv", ROUTE_LINES
    )


def list_staging_folders(shared_dir) -> list:
    return list(shared_dir.glob("routeloom-staging-*"))


def land_and_refresh_day(
    spark, table: str, folder, day: int, routes: list[str]
) -> dict:
    zone = LandingZone(spark, str(folder / "landing"))
    lines_by_feed = {"airports": AIRPORT_LINES, "routes": routes}
    rows = [
        (date(2024, 3, day), feed, line)
        for feed, lines in lines_by_feed.items()
        for line in lines
    ]
    zone.land(create_literal_df(spark, rows, "run_date date, feed string, line string"))
    return collect_by_key(
        refresh_daily(zone, table, str(folder / "log"), options=OPTIONS).drop("error")
    )


def test_late_arriving_day_is_logged_and_only_overwrites_older_data(
    spark, table, tmp_path
):
    for day, routes in (
        (2, ROUTE_LINES),
        (4, ORPHAN_ROUTE_LINES),
        (3, ROUTE_LINES[:2]),
        (1, ROUTE_LINES),
    ):
        runs = land_and_refresh_day(spark, table, tmp_path, day, routes)
    assert runs[date(2024, 3, 3)] == ("ok", 4, 2, date(2024, 3, 3), 2)
    assert runs[date(2024, 3, 1)] == ("superseded", 4, 8, date(2024, 3, 3), 2)
    assert spark.table(table).count() == 2


def test_daily_refresh_resumes_from_run_log(spark, table, tmp_path, shared_dir):
    land_and_refresh = partial(land_and_refresh_day, spark, table, tmp_path)
    land_and_refresh(1, ROUTE_LINES)
    land_and_refresh(2, ROUTE_LINES[:2])
    spark.sql(f"DROP TABLE {table}")
    assert land_and_refresh(3, ORPHAN_ROUTE_LINES) == {
        date(2024, 3, 1): ("ok", 4, 8, date(2024, 3, 1), 5),
        date(2024, 3, 2): ("ok", 4, 2, date(2024, 3, 2), 2),
        date(2024, 3, 3): ("merge_failed", 4, 3, date(2024, 3, 2), 2),
    }
    assert spark.table(table).count() == 2
    assert not list_staging_folders(shared_dir)


def test_transform_parses_once_and_preserves_staged_table_on_failure(
    spark, feeds, tmp_path
):
    with stages_run(spark) as stages:
        staged = transform.transform_routes(spark, feeds[1], str(tmp_path / "staged"))
    assert [rows_read for rows_read, _ in stages].count(len(ROUTE_LINES)) == 1
    malformed_feed = write_lines(tmp_path / "bad.csv", [*ROUTE_LINES, '"open'])
    with pytest.raises(errors.MalformedFeedError):
        transform.transform_routes(spark, malformed_feed, str(tmp_path / "staged"))
    assert staged.rows.count() == 8


def test_audit_counts_byte_order_marks_and_carriage_returns(spark, tmp_path):
    lines = ["\ufeffé,1\r", "\ufeffb,2"]
    zone = LandingZone(spark, str(tmp_path / "landing"))
    text = "".join(f"{line}\n" for line in lines)
    expected = {
        "routes": (2, len(text), len(text.encode()), "too_small"),
        "airports": (0, 0, 0, "missing"),
    }
    rows = [(date(2024, 3, 1), "routes", line) for line in lines]
    zone.land(create_literal_df(spark, rows, "run_date date, feed string, line string"))
    assert collect_by_key(audit_landed_feeds(zone).drop("run_date")) == expected
    paths = {
        "routes": write_lines(tmp_path / "routes.csv", lines),
        "airports": str(tmp_path / "absent.csv"),
    }
    assert collect_by_key(audit_feeds(spark, paths)) == expected
