"""Idempotent jobs that each write one derived table and return it as read back from storage."""

from pyspark.sql import DataFrame

from routeloom.core.storage import merge_partitions, write_table
from routeloom.operators import history, quality, sketches, snapshots
from routeloom.operators.cleaning import clean_airports


def quarantine_airports(raw_airports: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with the airport rows rejected during cleaning."""
    return write_table(quality.find_rejected_airports(raw_airports), path)


def quarantine_routes(
    raw_routes: DataFrame, raw_airports: DataFrame, path: str
) -> DataFrame:
    """Overwrite the quarantine table with the route rows excluded from the served table."""
    return write_table(
        quality.find_rejected_routes(
            raw_routes, clean_airports(raw_airports, strict=False)
        ),
        path,
    )


def write_route_changes(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the table of added, removed and changed routes, partitioned by snapshot date."""
    return write_table(
        snapshots.diff_snapshots(records), path, partition_by="snapshot_date"
    )


def write_airport_history(updates: DataFrame, path: str) -> DataFrame:
    """Overwrite the airport version history table."""
    return write_table(history.airport_history(updates), path)


def upsert_daily_sketches(records: DataFrame, path: str) -> DataFrame:
    """Merge sketches of ``records`` into the stored sketches. Handles late, out-of-order and duplicate records."""
    return merge_partitions(
        sketches.build_daily_route_sketches(records),
        path,
        "snapshot_date",
        sketches.united_sketches,
    )
