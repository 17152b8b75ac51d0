"""Tests for staged CSV, catalog and database tables, batch tables and workspaces."""

from datetime import date

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from routeloom.core import storage
from routeloom.core.frames import create_literal_df
from routeloom.errors import VerificationError
from routeloom.sources.database import DatabaseConfig, embedded_database
from routeloom.sources.feeds import LandingZone
from tests import support
from tests.support import bag, collect_by_key, write_lines

ID_TEXT_SCHEMA = "id long, text string"
edge_case_text = st.none() | st.text('a ,"\\#\tN🛫\x00\x85\u2028\ufeff', max_size=6)


@pytest.mark.parametrize("write", [storage.write_table])
def test_write_refuses_to_overwrite_non_table_path(spark, tmp_path, write):
    notes_path = write_lines(tmp_path / "notes.txt", ["keep me"])
    for path in str(tmp_path), notes_path:
        with pytest.raises(FileExistsError):
            write(spark.range(1), path)
    assert (tmp_path / "notes.txt").exists()


def test_landing_overwrites_only_matching_date_and_feed_partition(spark, tmp_path):
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    zone = LandingZone(spark, str(tmp_path))
    schema = "run_date date, feed string, line string"
    zone.land(
        create_literal_df(
            spark,
            [
                (first_day, "routes", "a"),
                (second_day, "routes", "b"),
                (second_day, "airports", ""),
            ],
            schema,
        )
    )
    zone.land(create_literal_df(spark, [(second_day, "routes", "c")], schema))
    assert zone.run_dates() == [first_day, second_day]
    assert collect_by_key(zone.lines()) == {
        "a": (first_day, "routes"),
        "": (second_day, "airports"),
        "c": (second_day, "routes"),
    }


def test_database_load_preserves_table_on_failure_or_row_count_mismatch(spark):
    with embedded_database(spark) as database:
        database.replace(spark.range(2), "numbers")
        with pytest.raises(VerificationError):
            database.replace(spark.range(5), "numbers", rows=4)
        with pytest.raises(Exception, match="made up for the test"):
            database.replace(
                spark.range(5).filter(
                    "assert_true(id < 4, 'made up for the test') IS NULL"
                ),
                "numbers",
                5,
            )
        assert bag(database.read(spark, "numbers")) == {(0,): 1, (1,): 1}


def test_database_config_loads_from_session_and_hides_credentials_in_repr(spark):
    assert DatabaseConfig.from_session(spark) is None
    # The URL and password are dummy values.
    jdbc_conf = {
        "spark.routeloom.jdbc.url": "jdbc:example:routes",
        "spark.routeloom.jdbc.password": "made-up",
    }
    with support.settings(
        spark, {**jdbc_conf, "spark.routeloom.jdbc.maxConnections": "64"}
    ):
        database = DatabaseConfig.from_session(spark)
    assert (database.url, database.options) == (
        "jdbc:example:routes",
        {"password": "made-up"},
    )
    assert database.max_connections == 64
    assert "made-up" not in repr(database)


def test_workspace_uses_shared_dir_and_deletes_only_its_own_tables(spark, shared_dir):
    external_df = storage.write_table(spark.range(2), str(shared_dir / "foreign"))
    workspace = storage.Workspace(spark, "test")
    first_df, row_count = workspace.save_counted(spark.range(5))
    second_df = workspace.save(first_df)
    workspace.discard(external_df)
    workspace.keep_only(second_df)
    assert (
        row_count,
        second_df.count(),
        len(list(shared_dir.glob("routeloom-test-*/*"))),
    ) == (5, 5, 1)
    workspace.clear()
    assert [entry.name for entry in shared_dir.iterdir()] == ["foreign"]
