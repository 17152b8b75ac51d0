"""Change detection over daily full snapshots of the route network.

A route is keyed by airline, source and destination. A snapshot date is a UTC date with at least one record, so a
missing snapshot does not mark any route as removed.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, row_number, when

from routeloom.core.frames import create_literal_df
from routeloom.functions.dates import utc_date
from routeloom.schemas import ROUTE_ATTRIBUTES, ROUTE_KEY


def with_snapshot_date(records: DataFrame) -> DataFrame:
    """Add ``snapshot_date``, the UTC date on which each record was fetched."""
    return records.withColumn("snapshot_date", utc_date("fetched_at"))


def _collect_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. With at most one per day, they are safe to collect and broadcast."""
    return sorted(
        row.snapshot_date
        for row in snapshots.select("snapshot_date").distinct().collect()
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the routes added, removed or changed between consecutive snapshots.

    A route is changed if its set of attribute values differs. Each record joins to two comparisons, once as the
    current snapshot and once as the previous one, so all diffs are computed in the same aggregation.
    """
    snapshots = with_snapshot_date(records)
    comparison_rows = [
        (day, current, previous)
        for previous, current in pairwise(_collect_snapshot_dates(snapshots))
        for day in (previous, current)
    ]
    comparisons = create_literal_df(
        records.sparkSession,
        comparison_rows,
        "day date, snapshot_date date, previous_date date",
    )
    joined_df = snapshots.withColumnRenamed("snapshot_date", "day").join(
        broadcast(comparisons), "day"
    )

    group_columns = ["snapshot_date", "previous_date", *ROUTE_KEY]
    is_current = col("day") == col("snapshot_date")
    variants = joined_df.groupBy(*group_columns, *ROUTE_ATTRIBUTES).agg(
        bool_or(is_current).alias("now"), bool_or(~is_current).alias("before")
    )
    change_type = (
        when(~bool_or("before"), "added")
        .when(~bool_or("now"), "removed")
        .when(bool_or(col("now") != col("before")), "changed")
    )
    return (
        variants.groupBy(*group_columns)
        .agg(change_type.alias("change_type"))
        .filter(col("change_type").isNotNull())
    )


def compute_route_lifetimes(records: DataFrame) -> DataFrame:
    """Return each route's intervals of consecutive snapshots, flagging those that include the latest as open."""
    snapshots = with_snapshot_date(records)
    snapshot_dates = _collect_snapshot_dates(snapshots)
    calendar_rows = [
        (day, index, day == snapshot_dates[-1])
        for index, day in enumerate(snapshot_dates)
    ]
    calendar = create_literal_df(
        records.sparkSession,
        calendar_rows,
        "snapshot_date date, number int, is_latest boolean",
    )
    route_dates = (
        snapshots.select(*ROUTE_KEY, "snapshot_date")
        .distinct()
        .join(broadcast(calendar), "snapshot_date")
    )

    # Gaps and islands: each window partition has one row per date, so the running count of missed snapshots
    # is constant within an interval.
    missed_count = col("number") - row_number().over(
        Window.partitionBy(*ROUTE_KEY).orderBy("number")
    )
    return (
        route_dates.withColumn("missed", missed_count)
        .groupBy(*ROUTE_KEY, "missed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshot_days"),
            bool_or("is_latest").alias("is_open"),
        )
        .drop("missed")
    )
