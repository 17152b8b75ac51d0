"""Rankings of merged routes. Ties are broken by ascending key, so results do not depend on row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    lead,
    row_number,
    substring,
)

from routeloom.core.frames import combine_single_rows
from routeloom.functions.aggregates import percent, total
from routeloom.operators.cleaning import require_columns

CHART_ROWS = 15
# Maximum bar chart label lengths, in code points.
NAME_LABEL_WIDTH = 25
AIRPORT_LABEL_WIDTH = 30


def count_routes(merged_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``route_count`` per key, excluding routes with a null key."""
    return (
        require_columns(merged_df, keys)
        .groupBy(*keys)
        .agg(count("*").alias("route_count"))
    )


def _route_count_ordering(keys: Sequence[str]) -> list[Column]:
    return [desc("route_count"), *(asc_nulls_last(key) for key in keys)]


def with_rank(top_df: DataFrame, *keys: str) -> DataFrame:
    """Add a 1-based ``rank`` to a small DataFrame, ordered by descending ``route_count`` and then by ``keys``."""
    return top_df.select(
        row_number()
        .over(Window.orderBy(*_route_count_ordering(keys)))
        .cast("long")
        .alias("rank"),
        "*",
    )


def top_k(counts: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows by route count, ranked. Each task retains only its local top ``k``."""
    return with_rank(counts.orderBy(*_route_count_ordering(keys)).limit(k), *keys)


def top_k_per_group(
    counts: DataFrame, group_column: str, key: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows by route count per group. Spark also applies the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(group_column).orderBy(*_route_count_ordering([key]))
    )
    top_df = counts.withColumn("rank", rank).filter(col("rank") <= k)
    return top_df.select(group_column, col("rank").cast("long"), key, "route_count")


def with_label(df: DataFrame, key: str, width: int) -> DataFrame:
    """Add ``label``: ``key`` truncated to ``width`` code points. Truncating after aggregation keeps groups distinct."""
    return df.withColumn("label", substring(key, 1, width))


def _build_ranking(
    merged_df: DataFrame, key: str, k: int, label_width: int
) -> DataFrame:
    top_df = top_k(count_routes(merged_df, key), [key], k)
    return with_label(top_df, key, label_width).select(
        "rank", key, "label", "route_count"
    )


def get_top_airlines(merged_df: DataFrame, k: int = CHART_ROWS) -> DataFrame:
    """Return the airline codes with the most routes."""
    return _build_ranking(merged_df, "airline", k, NAME_LABEL_WIDTH)


def get_top_countries(merged_df: DataFrame, k: int = CHART_ROWS) -> DataFrame:
    """Return the countries with the most outgoing routes."""
    return _build_ranking(merged_df, "source_country", k, NAME_LABEL_WIDTH)


def get_busiest_airports(
    merged_df: DataFrame, k: int = CHART_ROWS, key: str = "source_airport_name"
) -> DataFrame:
    """Return the airports with the most outgoing routes. Same-name airports are combined unless ``key`` is the id."""
    return _build_ranking(merged_df, key, k, AIRPORT_LABEL_WIDTH)


def compute_hub_profile(routes: DataFrame, k: int = 10) -> DataFrame:
    """Return the busiest airports, grouped by name, city and country, with their mean route distance."""
    group_columns = ["source_airport_name", "source_city", "source_country"]
    aggs = count("*").alias("route_count"), avg("distance_km").alias("mean_km")
    return top_k(routes.groupBy(*group_columns).agg(*aggs), group_columns, k)


def compute_hub_concentration(merged_df: DataFrame, k: int = CHART_ROWS) -> DataFrame:
    """Return one row with the combined count and share of routes departing the ``k`` busiest airports by name."""
    counts = count_routes(merged_df, "source_airport_name")
    hubs = counts.orderBy(desc("route_count")).limit(k)
    metrics = combine_single_rows(
        hubs.agg(
            count("*").alias("hub_count"), total("route_count").alias("hub_routes")
        ),
        counts.agg(total("route_count").alias("total_routes")),
    )
    return metrics.withColumn(
        "share_pct", percent(col("hub_routes"), col("total_routes"))
    )


def compute_leader_margin(merged_df: DataFrame) -> DataFrame:
    """Compute the percentage by which the top country's outgoing route count exceeds the runner-up's."""
    rank_window = Window.orderBy("rank")
    pairs = get_top_countries(merged_df, 2).select(
        "rank",
        col("source_country").alias("leader"),
        col("route_count").alias("leader_routes"),
        lead("source_country").over(rank_window).alias("runner_up"),
        lead("route_count").over(rank_window).alias("runner_up_routes"),
    )
    lead_pct = percent(
        col("leader_routes") - col("runner_up_routes"), col("runner_up_routes")
    )
    return pairs.filter(col("rank") == 1).drop("rank").withColumn("lead_pct", lead_pct)


def get_top_airlines_per_country(merged_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` airlines per country, with their share of its outgoing routes."""
    counts = count_routes(merged_df, "source_country", "airline")
    totals = counts.groupBy("source_country").agg(
        F.sum("route_count").alias("country_routes")
    )
    top_airlines = top_k_per_group(counts, "source_country", "airline", k).join(
        totals, "source_country"
    )
    share_pct = percent(col("route_count"), col("country_routes"))
    return top_airlines.withColumn("share_pct", share_pct).drop("country_routes")


def sample_rows(
    df: DataFrame,
    n: int = 3,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return a deterministic preview: the first ``n`` rows by ``order_by`` or all selected columns, nulls last."""
    selected_columns = columns or df.columns
    return (
        df.orderBy(*(asc_nulls_last(name) for name in order_by or selected_columns))
        .select(*selected_columns)
        .limit(n)
    )


def preview_routes(merged_df: DataFrame, n: int = 3) -> DataFrame:
    """Return ``n`` served routes with the name and city of both airports, as a spot check after a load."""
    preview_columns = [
        "airline",
        "source_airport_name",
        "source_city",
        "dest_airport_name",
        "dest_city",
    ]
    return sample_rows(merged_df, n, preview_columns)
