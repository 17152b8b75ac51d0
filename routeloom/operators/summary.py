"""Summary metrics for the served route network, and their display formatting."""

from collections.abc import Mapping
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lit,
    when,
)

from routeloom.core.frames import create_literal_df, explode_variants, union_all
from routeloom.core.storage import Workspace
from routeloom.functions.aggregates import percent, total
from routeloom.functions.display import fixed_width, grouped_digits
from routeloom.operators.distances import DistanceProfile, profile_distances
from routeloom.operators.rankings import top_k
from routeloom.session import run_concurrently

# Layout of the printed rankings.
_PRINTED_RANKS = 5
_PRINTED_NAME_WIDTH = 40
_PRINTED_COUNT_WIDTH = 5

COVERAGE_COLUMNS = {
    "airlines": "airline",
    "source_airports": "source_airport_id",
    "dest_airports": "dest_airport_id",
    "source_countries": "source_country",
}


def is_direct() -> Column:
    """Return a predicate that is true for routes with no stops."""
    return col("stops") == 0


def direct_routes(routes: DataFrame) -> DataFrame:
    """Filter to routes with no stops."""
    return routes.filter(is_direct())


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with the row count as ``total_rows``."""
    return df.agg(count("*").alias("total_rows"))


def distinct_count_aggs(columns: Mapping[str, str]) -> list[Column]:
    """Build exact distinct count aggregates, ignoring nulls, from a mapping of metric name to column."""
    return [count_distinct(column).alias(name) for name, column in columns.items()]


def direct_route_aggs() -> list[Column]:
    """Build aggregates for the count and percentage of direct routes."""
    direct_count = count_if(is_direct())
    return [
        direct_count.alias("direct_routes"),
        percent(direct_count, count("*")).alias("direct_pct"),
    ]


def compute_distinct_counts(
    df: DataFrame, columns: Mapping[str, str] = COVERAGE_COLUMNS
) -> DataFrame:
    """Return one row of exact distinct counts, by default of airlines, source/destination airports and countries."""
    return df.agg(*distinct_count_aggs(columns))


def compute_direct_share(routes: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of direct routes."""
    return routes.agg(*direct_route_aggs())


def _count_routes_by_dimension(routes: DataFrame) -> DataFrame:
    """Count total and direct routes per airline, source airport, destination airport and country in a single pass."""
    groups = routes.groupingSets(
        [[column] for column in COVERAGE_COLUMNS.values()], *COVERAGE_COLUMNS.values()
    )
    is_airline = (grouping("airline") == 0).alias("is_airline")
    return groups.agg(
        count("*").alias("route_count"),
        count_if(is_direct()).alias("direct"),
        is_airline,
    )


def _counts(tallies: DataFrame) -> DataFrame:
    """Eagerly aggregate the per-dimension counts into a single summary row."""
    route_count, direct_count = (
        total(when(col("is_airline"), col(name))) for name in ("route_count", "direct")
    )
    coverage_aggs = (
        count(column).alias(name) for name, column in COVERAGE_COLUMNS.items()
    )
    direct_aggs = direct_count.alias("direct_routes"), percent(
        direct_count, route_count
    ).alias("direct_pct")
    counts = tallies.agg(
        route_count.alias("total_routes"), *coverage_aggs, *direct_aggs
    )
    return create_literal_df(tallies.sparkSession, counts.collect(), counts.schema)


def _with_distance_stats(counts: DataFrame, profile: DistanceProfile) -> DataFrame:
    stats = profile.all
    metrics = {
        "mean_km": stats.mean,
        "median_km": stats.median,
        "min_km": stats.min,
        "max_km": stats.max,
    }
    return counts.withColumns(
        {
            name: lit(value if stats.max else None).cast("double")
            for name, value in metrics.items()
        }
    )


def summarize(
    routes: DataFrame, num_bins: int = 0
) -> tuple[DataFrame, DistanceProfile]:
    """Return the :func:`compute_network_summary` result and its distance profile, with ``num_bins`` histogram bins."""
    jobs = partial(_counts, _count_routes_by_dimension(routes)), partial(
        profile_distances, routes, num_bins
    )
    counts, profile = run_concurrently(routes.sparkSession, call, jobs)
    return _with_distance_stats(counts, profile), profile


def compute_network_summary(routes: DataFrame) -> DataFrame:
    """Summarize merged routes with distances in one row: route count, coverage, direct share and distance statistics.

    The statistics include zero distances, and are null unless at least one distance is positive.
    """
    return summarize(routes)[0]


def with_display_values(
    df: DataFrame, decimals: Mapping[str, int], min_width: int = 0
) -> DataFrame:
    """Format numeric columns as display strings, given the number of decimal places for each."""
    return df.withColumns(
        {name: grouped_digits(col(name), d, min_width) for name, d in decimals.items()}
    )


def unpivot_columns(df: DataFrame, value_name: str) -> DataFrame:
    """Unpivot to one row per column, with its 1-based ``position``, its name as ``label``, and its value."""
    items = (
        {"position": lit(position).cast("long"), "label": lit(name), value_name: name}
        for position, name in enumerate(df.columns, 1)
    )
    return df.select(explode_variants(*items))


def union_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a ``section`` column that identifies each input."""
    return union_all(
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    )


def format_summary_lines(
    summary: DataFrame, airlines: DataFrame, countries: DataFrame
) -> DataFrame:
    """Format the network summary and the top five airlines and countries as display lines."""

    def format_ranking_lines(ranking: DataFrame, key: str) -> DataFrame:
        return ranking.filter(col("rank") <= _PRINTED_RANKS).select(
            col("rank").alias("position"),
            fixed_width(col(key), _PRINTED_NAME_WIDTH).alias("label"),
            grouped_digits(col("route_count"), min_width=_PRINTED_COUNT_WIDTH).alias(
                "shown"
            ),
        )

    formatted_df = with_display_values(
        summary, {name: int(name == "direct_pct") for name in summary.columns}
    )
    return union_sections(
        {
            "summary": unpivot_columns(formatted_df, "shown").filter(
                col("shown").isNotNull()
            ),
            "airlines": format_ranking_lines(airlines, "airline"),
            "countries": format_ranking_lines(countries, "source_country"),
        }
    )


def build_summary_display(routes: DataFrame) -> DataFrame:
    """Build the formatted summary of merged routes with distances."""
    save_counts = partial(
        Workspace(routes.sparkSession, "tallies").save,
        _count_routes_by_dimension(routes),
    )
    dimension_counts, profile = run_concurrently(
        routes.sparkSession, call, [save_counts, partial(profile_distances, routes, 0)]
    )
    rankings = (
        top_k(dimension_counts.filter(isnotnull(key)), [key], _PRINTED_RANKS)
        for key in ("airline", "source_country")
    )
    return format_summary_lines(
        _with_distance_stats(_counts(dimension_counts), profile), *rankings
    )
