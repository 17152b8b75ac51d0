"""Queries that report on the merged routes: rankings, distances and the summary."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import distances, rankings, summary
from routeloom.plans import report
from routeloom.queries import inputs
from routeloom.schemas import AIRPORT_ATTRIBUTES, ROUTE_KEY


def _load_summary_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.materialize_route_distances(
        spark, data_dir, [*ROUTE_KEY, "source_country", "stops"], ["country"]
    )


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged routes, write all reports from the served table, and return the report items."""
    table = inputs.publish_served_table(spark, data_dir)
    return report.report_items(
        report.write_reports(spark, table, inputs.new_output_path(spark, "reports"))
    )


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 airlines by route count."""
    return rankings.get_top_airlines(inputs.merged(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by outgoing route count."""
    return rankings.get_top_countries(inputs.merged(spark, data_dir, "country"))


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 airport names by outgoing route count."""
    return rankings.get_busiest_airports(inputs.merged(spark, data_dir, "name"))


def with_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five airlines by route count, ranked as in the printed summary."""
    return rankings.top_k(
        rankings.count_routes(inputs.merged(spark, data_dir), "airline"), ["airline"], 5
    )


def with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing route count and chart label for each airport name."""
    counts = rankings.count_routes(
        inputs.merged(spark, data_dir, "name"), "source_airport_name"
    )
    return rankings.with_label(
        counts, "source_airport_name", rankings.AIRPORT_LABEL_WIDTH
    )


def with_display_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route count per airline, formatted for display."""
    counts = rankings.count_routes(inputs.merged(spark, data_dir), "airline")
    return summary.with_display_values(counts, {"route_count": 0}, min_width=5)


def hub_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports with their city, country and mean route distance."""
    return rankings.compute_hub_profile(
        inputs.measured(spark, data_dir, "name", "city", "country")
    )


def hub_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined count and share of routes departing from the 15 busiest airports."""
    return rankings.compute_hub_concentration(inputs.merged(spark, data_dir, "name"))


def leader_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top country's percentage lead in route count over the runner-up."""
    return rankings.compute_leader_margin(inputs.merged(spark, data_dir, "country"))


def preview_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three merged routes as a spot check."""
    return rankings.preview_routes(inputs.merged(spark, data_dir, "name", "city"))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three airports as a spot check."""
    return rankings.sample_rows(
        inputs.airports(spark, data_dir), columns=["name", "city", "country"]
    )


def with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all merged route columns plus the route distance."""
    return distances.with_distance(inputs.merged(spark, data_dir, *AIRPORT_ATTRIBUTES))


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, endpoint coordinates and distance of each merged route."""
    coordinate_columns = (
        "source_latitude",
        "source_longitude",
        "dest_latitude",
        "dest_longitude",
    )
    return inputs.measured(spark, data_dir).select(
        *ROUTE_KEY, *coordinate_columns, "distance_km"
    )


def positive_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ``route_distances`` to routes with a positive distance."""
    return distances.filter_positive_distances(route_distances(spark, data_dir))


def distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum route distance."""
    return distances.compute_distance_stats(inputs.measured(spark, data_dir))


def distance_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median route distance."""
    return distances.compute_distance_median(
        inputs.materialize_route_distances(spark, data_dir)
    )


def distance_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram markers: the mean and exact median of the positive distances."""
    return distances.compute_histogram_markers(
        inputs.materialize_route_distances(spark, data_dir)
    )


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the positive distances with 50 equal-width bins."""
    return distances.compute_distance_histogram(
        inputs.materialize_route_distances(spark, data_dir)
    )


def distance_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of short-haul and medium-haul routes."""
    return distances.compute_distance_band_share(inputs.measured(spark, data_dir))


def longest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest route by distance."""
    return distances.get_longest_route(
        inputs.measured(spark, data_dir, "name", "city", "country")
    )


def direct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged routes with zero stops."""
    return summary.direct_routes(inputs.routes(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merged routes."""
    return summary.row_count(inputs.merged(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct airlines, airports and countries in the merged routes."""
    return summary.compute_distinct_counts(inputs.merged(spark, data_dir, "country"))


def direct_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of merged routes with zero stops."""
    return summary.compute_direct_share(inputs.merged(spark, data_dir))


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the route network."""
    return summary.compute_network_summary(_load_summary_input(spark, data_dir))


def summary_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary and the top five airlines and countries, formatted for display."""
    return summary.build_summary_display(_load_summary_input(spark, data_dir))
