"""Airport location analysis: suspect coordinates, near-duplicates and the nearest served airport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from routeloom.core.frames import explode_variants, union_all
from routeloom.core.storage import Workspace
from routeloom.functions.geo import is_in_range, is_zero_position, position
from routeloom.operators.distances import with_distance
from routeloom.operators.merging import filter_between_known_airports, merge_routes
from routeloom.operators.spatial import find_pairs_within_distance, join_nearest
from routeloom.schemas import ROUTE_ENDPOINT_COLUMNS

DUPLICATE_RADIUS_METRES = 1000


def positions(airports: DataFrame) -> DataFrame:
    """Return one position per ``airport_id``, choosing the row with the smallest latitude, then longitude."""
    min_position = F.min(struct("latitude", "longitude")).alias("position")
    return (
        airports.groupBy("airport_id")
        .agg(min_position)
        .select("airport_id", "position.*")
    )


def get_valid_positions(airports: DataFrame) -> DataFrame:
    """Return one position per ``airport_id``, ignoring out-of-range and (0, 0) coordinates."""
    return positions(
        airports.filter(is_in_range(position()) & ~is_zero_position(position()))
    )


def find_misplaced_airports(
    routes: DataFrame, airports: DataFrame, threshold_km: float = 3000
) -> DataFrame:
    """Find suspect airport positions that would distort the distance statistics, each with a ``reason``.

    A position is flagged if it is out of range or (0, 0), or if the airport shares routes with at least two
    domestic airports and is over ``threshold_km`` from all of them. This catches swapped or sign-flipped coordinates.
    """
    location_columns = ["airport_id", "country", "latitude", "longitude"]
    locations = airports.select(*location_columns).distinct()
    pairs = (
        routes.select(least(*ROUTE_ENDPOINT_COLUMNS), greatest(*ROUTE_ENDPOINT_COLUMNS))
        .toDF(*ROUTE_ENDPOINT_COLUMNS)
        .distinct()
    )
    merged = merge_routes(
        pairs.filter(col("source_airport_id") != col("dest_airport_id")), locations
    )
    domestic_routes = with_distance(
        merged.filter(col("source_country") == col("dest_country"))
    )
    endpoint_variants = (
        {
            **{name: f"{role}_{name}" for name in location_columns},
            "partner": f"{partner_role}_airport_id",
        }
        for role, partner_role in (("source", "dest"), ("dest", "source"))
    )
    partners = domestic_routes.select(
        explode_variants(*endpoint_variants), "distance_km"
    )

    nearest_km = F.min("distance_km")
    reason = (
        when(~is_in_range(position()), "out_of_range")
        .when(is_zero_position(position()), "zero_position")
        .when(
            (F.min("partner") != F.max("partner")) & (nearest_km > threshold_km),
            "far_from_partners",
        )
    )
    by_location = union_all([locations, partners]).groupBy(*location_columns)
    return by_location.agg(
        reason.alias("reason"), nearest_km.alias("nearest_partner_km")
    ).filter(isnotnull("reason"))


def find_near_duplicate_airports(
    airports: DataFrame, max_metres: int = DUPLICATE_RADIUS_METRES
) -> DataFrame:
    """Find candidate duplicate airport pairs within ``max_metres``, and flag whether they share a name."""
    pair_columns = ["airport_a", "airport_b", "distance_m"]
    pairs = find_pairs_within_distance(
        get_valid_positions(airports), "airport_id", max_metres
    ).toDF(*pair_columns)
    names = airports.select("airport_id", "name").distinct()
    other_names = names.toDF("airport_b", "name").withColumn("same", lit(True))
    joined = pairs.join(names.toDF("airport_a", "name"), "airport_a").join(
        other_names, ["airport_b", "name"], "left"
    )
    return joined.groupBy(*pair_columns).agg((count("same") > 0).alias("same_name"))


def find_nearest_served_airport(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """For each airport without departures, find the nearest airport with departures."""
    valid_routes = filter_between_known_airports(
        routes.select(*ROUTE_ENDPOINT_COLUMNS).distinct(), airports
    )
    departure_counts = valid_routes.groupBy(
        col("source_airport_id").alias("airport_id")
    ).count()
    positions_with_counts = get_valid_positions(airports).join(
        departure_counts, "airport_id", "left"
    )
    positions_with_counts = Workspace(airports.sparkSession, "served").save(
        positions_with_counts
    )
    served_airports = positions_with_counts.filter(
        isnotnull("count")
    ).withColumnRenamed("airport_id", "nearest_airport_id")
    nearest = join_nearest(
        positions_with_counts.filter(isnull("count")),
        served_airports,
        "nearest_airport_id",
    )
    return nearest.select("airport_id", "nearest_airport_id", "distance_m")
