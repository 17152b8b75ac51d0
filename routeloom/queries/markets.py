"""Queries for market competition and route breakdowns by airline, country, airport and aircraft type."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import breakdowns, markets, rankings
from routeloom.queries import inputs
from routeloom.schemas import ROUTE_KEY


def routes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route counts, airport counts, and mean and median distance per airline."""
    return breakdowns.routes_by_airline(
        inputs.materialize_route_distances(spark, data_dir, [*ROUTE_KEY, "stops"])
    )


def routes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domestic and international routes per source country."""
    return breakdowns.routes_by_country(
        inputs.merged(spark, data_dir, "country", by_source=True)
    )


def routes_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outgoing and incoming routes per airport ID."""
    return breakdowns.routes_by_airport(
        inputs.merged(spark, data_dir), inputs.airports(spark, data_dir)
    )


def country_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate routes by source and destination country."""
    return breakdowns.country_pair_flows(inputs.measured(spark, data_dir, "country"))


def equipment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route, airline and distance metrics per aircraft type."""
    return breakdowns.equipment_usage(inputs.measured(spark, data_dir))


def top_airlines_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five airlines by route count for each source country."""
    return rankings.get_top_airlines_per_country(
        inputs.merged(spark, data_dir, "country", by_source=True)
    )


def airport_carrier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute carrier concentration (Herfindahl-Hirschman index) and the top airline's share per airport."""
    return markets.compute_carrier_concentration(inputs.flown(spark, data_dir))


def market_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize airline competition for each airport pair."""
    return markets.compute_market_competition(inputs.flown(spark, data_dir))


def airline_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network overlap (Jaccard similarity) for each pair of airlines that share a market."""
    return markets.compute_airline_overlap(inputs.flown(spark, data_dir))


def one_way_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with no return route on the same airline."""
    return markets.find_one_way_routes(inputs.flown(spark, data_dir))


def codeshare_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each airline's routes that are codeshares."""
    return markets.compute_codeshare_share(
        markets.clean_routes_with_codeshare_flag(inputs.raw_routes(spark, data_dir))
    )
