"""Tests that streaming results match batch results despite out-of-order records, duplicates and restarts."""

import pytest

from routeloom.queries import inputs, streams, streams_sql
from routeloom.sources.tables import stream_table
from routeloom.streaming import figures
from tests import odd_data
from tests.support import assert_matches_sql, open_duckdb, make_route, settings

RECORDS = odd_data.ROUTE_SNAPSHOTS
# Newer records arrive first, and some are redelivered two batches later.
RECORD_BATCHES = [RECORDS[8:], RECORDS[1:5], RECORDS[5:10] + RECORDS[:1]]
LINES = odd_data.TABLES["feed_lines"]


class FileStreamSource:
    """A test data directory that simulates a stream by appending files to one table."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.name = name
        self.data_dir = str(folder)
        self._files = folder / f"{name}.parquet"
        self._files.mkdir(parents=True)
        for table_name, rows in odd_data.TABLES.items():
            if table_name != name:
                odd_data.write_rows(folder / f"{table_name}.parquet", table_name, rows)

    def deliver(self, rows):
        odd_data.write_rows(
            self._files / f"{len(list(self._files.iterdir()))}.parquet", self.name, rows
        )

    def stream(self):
        return stream_table(
            self.spark, self.data_dir, self.name, maxFilesPerTrigger="1"
        )

    def airports(self):
        return inputs.airports(self.spark, self.data_dir)


def test_counts_late_records_and_deduplicates_regardless_of_delay(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "route_snapshots")
    job = figures.DailyAirlineCounts(spark, str(tmp_path / "job"))
    for days in [2, 28], [27], [1, 2, 28]:
        source.deliver(
            [
                (day, odd_data.at(day), odd_data.at(28), *make_route(1, 2))
                for day in days
            ]
        )
        result_df = job.catch_up(source.stream())
    assert {row.snapshot_date.day: row.route_count for row in result_df.collect()} == {
        1: 1,
        2: 1,
        27: 1,
        28: 1,
    }


def test_backlog_exceeding_one_task_wave_is_committed_in_multiple_micro_batches(
    spark, tmp_path, shared_dir
):
    source = FileStreamSource(spark, tmp_path / "in", "route_snapshots")
    for rows in RECORD_BATCHES:
        source.deliver(rows)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                4000 // spark.sparkContext.defaultParallelism
            )
        },
    ):
        result_df = streams.stream_daily_airline_counts(spark, source.data_dir)
    assert len(list(shared_dir.glob("*/counts/counts/_commits/0*"))) == len(
        RECORD_BATCHES
    )
    assert_matches_sql(
        result_df, open_duckdb(source.data_dir), streams_sql.STREAM_DAILY_AIRLINE_COUNTS
    )
