"""Shared input helpers for the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routeloom.core.sizing import fits_broadcast, repartition_small_scan
from routeloom.core.storage import Workspace
from routeloom.operators.distances import with_distance
from routeloom.operators.merging import filter_between_known_airports, merge_routes
from routeloom.sources.catalog import SERVED_TABLE, replace_table
from routeloom.sources.feeds import LandingZone, write_feed
from routeloom.sources.tables import read_table


def land_feeds(spark: SparkSession, data_dir: str) -> LandingZone:
    """Write the downloaded lines to a landing zone as text, partitioned by day and feed."""
    landing_zone = LandingZone(spark, new_output_path(spark, "landing"))
    landing_zone.land(read_table(spark, data_dir, "feed_lines"))
    return landing_zone


def exported_feed(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Export a raw table unchanged in its original headerless CSV format and return the path."""
    path = new_output_path(spark, feed)
    write_feed(read_table(spark, data_dir, f"raw_{feed}"), path)
    return path


def raw_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw airports table."""
    return read_table(spark, data_dir, "raw_airports")


def raw_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw routes table."""
    return read_table(spark, data_dir, "raw_routes")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged airports table."""
    return read_table(spark, data_dir, "staged_airports")


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged routes table."""
    return read_table(spark, data_dir, "staged_routes")


def staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read both staged tables as ``(routes, airports)``."""
    return routes(spark, data_dir), airports(spark, data_dir)


def merged(
    spark: SparkSession, data_dir: str, *attributes: str, by_source: bool = False
) -> DataFrame:
    """Join the staged routes to the given attributes of their source and destination airports.

    Only the selected airport columns count toward the broadcast threshold.
    """
    return merge_routes(
        routes(spark, data_dir),
        airports(spark, data_dir).select("airport_id", *attributes),
        by_source,
    )


def measured(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Join the staged routes to both airports' coordinates and given attributes, and add the route distance."""
    return with_distance(merged(spark, data_dir, *attributes, "latitude", "longitude"))


def materialize_route_distances(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` and the distance from the joined routes, materializing them if the join needs a shuffle."""
    distances_df = measured(spark, data_dir, *attributes).select(
        *columns, "distance_km"
    )
    can_broadcast = fits_broadcast(
        airports(spark, data_dir).select(
            "airport_id", *attributes, "latitude", "longitude"
        )
    )
    return (
        distances_df if can_broadcast else Workspace(spark, "merged").save(distances_df)
    )


def served_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined routes with all columns, in enough partitions to use every core when writing."""
    return merge_routes(
        repartition_small_scan(routes(spark, data_dir)), airports(spark, data_dir)
    )


def flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged routes that connect two distinct, known airports."""
    return filter_between_known_airports(*staged(spark, data_dir))


def publish_served_table(spark: SparkSession, data_dir: str) -> str:
    """Publish the joined routes as the serving table and return its name."""
    replace_table(
        served_rows(spark, data_dir), SERVED_TABLE, new_output_path(spark, "served")
    )
    return SERVED_TABLE


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a new path for query output in the shared directory."""
    return Workspace(spark, "output").path(name)
