"""Complete breakdowns of merged routes by airline, country, airport and aircraft type.

Distinct counts shuffle on both the grouping key and the counted value, so a dominant airline or country does not
cause partition skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    when,
)

from routeloom.core.frames import with_columns_evaluated_once, explode_variants
from routeloom.core.medians import describe_groups
from routeloom.functions.aggregates import percent, total
from routeloom.functions.parsing import aircraft_types
from routeloom.operators.cleaning import require_columns
from routeloom.operators.distances import DISTANCE_BOUNDS
from routeloom.operators.summary import is_direct
from routeloom.schemas import ROUTE_ENDPOINT_COLUMNS


def _explode_endpoints(routes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each route into one row per endpoint ``airport_id``, with ``outgoing`` true for the source."""
    endpoints = explode_variants(
        {"airport_id": "source_airport_id", "outgoing": lit(True)},
        {"airport_id": "dest_airport_id", "outgoing": lit(False)},
    )
    return routes.select(*passthrough_cols, endpoints)


def routes_by_airline(routes: DataFrame) -> DataFrame:
    """Compute each airline's route count, direct route count, airports served, and mean and exact median distance."""
    airline_airports = _explode_endpoints(routes, "airline", "stops").groupBy(
        "airline", "airport_id"
    )
    airline_airports = airline_airports.agg(
        count_if(col("outgoing") & is_direct()).alias("direct")
    )
    coverage = airline_airports.groupBy("airline").agg(
        F.sum("direct").alias("direct_routes"), count("*").alias("airports")
    )
    distances = describe_groups(routes, ["airline"], "distance_km", DISTANCE_BOUNDS)
    distances = distances.withColumnsRenamed(
        {"rows": "route_count", "mean": "mean_km", "median": "median_km"}
    )
    airline_stats = distances.join(coverage, "airline")
    return airline_stats.select(
        "airline", "route_count", "direct_routes", "airports", "mean_km", "median_km"
    )


def routes_by_country(routes: DataFrame) -> DataFrame:
    """Aggregate outgoing routes per country. Routes to an unknown country are neither domestic nor international."""
    is_domestic = col("dest_country") == col("source_country")
    return (
        require_columns(routes, ["source_country"])
        .groupBy("source_country")
        .agg(
            count("*").alias("route_count"),
            count_if(is_domestic).alias("domestic_routes"),
            count_if(~is_domestic).alias("international_routes"),
            count_distinct("source_airport_id").alias("source_airports"),
            count_distinct("airline").alias("airlines"),
        )
    )


def routes_by_airport(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Count outgoing routes, incoming routes and destinations per airport id, including airports with no routes."""
    is_outgoing = col("outgoing")
    traffic = (
        _explode_endpoints(routes.groupBy(*ROUTE_ENDPOINT_COLUMNS).count(), "count")
        .groupBy("airport_id")
        .agg(
            total(when(is_outgoing, col("count"))).alias("outgoing_routes"),
            total(when(~is_outgoing, col("count"))).alias("incoming_routes"),
            count_if(is_outgoing).alias("destinations"),
        )
    )
    airport_names = airports.groupBy("airport_id").agg(F.min("name").alias("name"))
    return airport_names.join(traffic, "airport_id", "left").fillna(
        0, traffic.columns[1:]
    )


def country_pair_flows(routes: DataFrame) -> DataFrame:
    """Compute route and airline counts, mean distance and share of the source's routes per ordered country pair."""
    country_cols = ["source_country", "dest_country"]
    flows = (
        require_columns(routes, country_cols)
        .groupBy(*country_cols)
        .agg(
            count("*").alias("route_count"),
            count_distinct("airline").alias("airlines"),
            avg("distance_km").alias("mean_km"),
        )
    )
    # Window partitions stay small: one row per destination country.
    outgoing_total = F.sum("route_count").over(Window.partitionBy("source_country"))
    return flows.withColumn("share_pct", percent(col("route_count"), outgoing_total))


def equipment_usage(routes: DataFrame) -> DataFrame:
    """Compute route counts, airline count, and mean and maximum distance per aircraft type."""
    routes_with_types = with_columns_evaluated_once(
        routes, types=aircraft_types(col("equipment"))
    )
    return (
        routes_with_types.withColumns(
            {"listed": size("types"), "aircraft_type": explode("types")}
        )
        .groupBy("aircraft_type")
        .agg(
            count("*").alias("route_count"),
            count_if(col("listed") == 1).alias("sole_type_routes"),
            count_distinct("airline").alias("airlines"),
            avg("distance_km").alias("mean_km"),
            F.max("distance_km").alias("max_km"),
        )
    )
