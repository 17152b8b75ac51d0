"""Airline competition metrics. A market is an unordered pair of airports.

Except for :func:`compute_codeshare_share`, the metrics expect routes between two different, known airports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from routeloom.core.joins import aggregate_in_bounded_tasks, lookup_join
from routeloom.core.sizing import estimate_task_count
from routeloom.core.storage import Workspace
from routeloom.functions.aggregates import most_frequent, percent, total
from routeloom.operators.cleaning import clean_routes
from routeloom.operators.summary import is_direct
from routeloom.schemas import ROUTE_ENDPOINT_COLUMNS, ROUTE_KEY

MARKET_KEY = ["airport_a", "airport_b"]
_AIRLINE_BLOCK_SIZE = 256


def with_market_key(routes: DataFrame) -> DataFrame:
    """Add ``airport_a`` (the smaller id), ``airport_b`` (the larger id) and the direction flag ``a_to_b``."""
    a_to_b = col("source_airport_id") < col("dest_airport_id")
    key_columns = {
        "airport_a": least(*ROUTE_ENDPOINT_COLUMNS),
        "airport_b": greatest(*ROUTE_ENDPOINT_COLUMNS),
    }
    return routes.withColumns({**key_columns, "a_to_b": a_to_b})


def _aggregate_market_airlines(routes: DataFrame) -> DataFrame:
    """Return one row per market and airline, with route counts by direction and whether any route is direct."""
    return aggregate_in_bounded_tasks(
        with_market_key(routes),
        MARKET_KEY,
        ["airline"],
        count_if("a_to_b").alias("rows_out"),
        count_if(~col("a_to_b")).alias("rows_back"),
        bool_or(is_direct()).alias("direct"),
    )


def compute_market_competition(routes: DataFrame) -> DataFrame:
    """Count the airlines serving each market, and identify the airline in single-carrier markets."""
    airline_count = count("*")
    return (
        _aggregate_market_airlines(routes)
        .groupBy(*MARKET_KEY)
        .agg(
            F.sum(col("rows_out") + col("rows_back")).alias("route_count"),
            airline_count.alias("airlines"),
            when(airline_count == 1, F.min("airline")).alias("sole_airline"),
            ((F.max("rows_out") > 0) & (F.max("rows_back") > 0)).alias("both_ways"),
            bool_or("direct").alias("has_direct"),
        )
    )


def find_one_way_routes(routes: DataFrame) -> DataFrame:
    """Find routes an airline offers in only one direction, and count the other airlines offering the return."""
    market_airlines = _aggregate_market_airlines(routes).drop("direct")
    has_outbound = col("rows_out") > 0
    has_inbound = col("rows_back") > 0
    # Each window partition has one row per airline.
    market_window = Window.partitionBy(*MARKET_KEY)
    counts = {
        "airlines_out": count_if(has_outbound).over(market_window),
        "airlines_back": count_if(has_inbound).over(market_window),
    }

    def select_by_direction(outbound_column: str, inbound_column: str, name: str):
        return (
            when(has_outbound, col(outbound_column))
            .otherwise(col(inbound_column))
            .alias(name)
        )

    return (
        market_airlines.withColumns(counts)
        .filter(has_outbound != has_inbound)
        .select(
            "airline",
            select_by_direction("airport_a", "airport_b", "source_airport_id"),
            select_by_direction("airport_b", "airport_a", "dest_airport_id"),
            select_by_direction("rows_out", "rows_back", "route_count"),
            select_by_direction("airlines_back", "airlines_out", "return_airlines"),
        )
    )


def compute_carrier_concentration(routes: DataFrame) -> DataFrame:
    """Compute the top airline's share of offers and the Herfindahl index for each airport.

    An offer is a distinct (airline, destination) pair, so duplicate routes count once.
    """
    group_keys = ["source_airport_id", "airline"]
    offer_counts = (
        aggregate_in_bounded_tasks(routes, group_keys, ["dest_airport_id"])
        .groupBy(*group_keys)
        .count()
    )
    total_offers = F.sum("count")
    return offer_counts.groupBy(col("source_airport_id").alias("airport_id")).agg(
        total_offers.alias("offers"),
        count("*").alias("airlines"),
        most_frequent("airline", "count").alias("top_airline"),
        (F.max("count") / total_offers).alias("top_share"),
        (F.sum(F.pow("count", 2)) / F.pow(total_offers, 2)).alias("concentration"),
    )


def compute_airline_overlap(
    routes: DataFrame, lineup_size: int = _AIRLINE_BLOCK_SIZE
) -> DataFrame:
    """Compute the shared market count and Jaccard index for each pair of airlines with a market in common.

    Pairs are generated only within markets, so every pair contributes to an output row. Markets with the same
    set of airlines are pre-aggregated and expanded into pairs once. A market with more than ``lineup_size``
    airlines is hashed into blocks, and each pair of blocks is processed independently.
    """
    workspace = Workspace(routes.sparkSession, "overlap")
    market_airlines = workspace.save(
        aggregate_in_bounded_tasks(with_market_key(routes), MARKET_KEY, ["airline"])
    )
    num_partitions = estimate_task_count(market_airlines)
    by_market = market_airlines.repartition(num_partitions, *MARKET_KEY).groupBy(
        *MARKET_KEY
    )
    block_counts = by_market.agg(ceil(count("*") / lineup_size).alias("blocks"))
    blocked = lookup_join(
        market_airlines,
        workspace.save(block_counts.filter(col("blocks") > 1)),
        MARKET_KEY,
        "left",
    )
    blocked = blocked.fillna({"blocks": 1}).withColumn(
        "block", pmod(xxhash64("airline"), "blocks")
    )
    blocked = blocked.repartition(num_partitions, *MARKET_KEY, "block")
    airline_blocks = blocked.groupBy(*MARKET_KEY, "blocks", "block").agg(
        sort_array(collect_list("airline")).alias("lineup")
    )
    pair_counts = _count_pairs_within_blocks(airline_blocks).unionByName(
        _count_pairs_across_blocks(airline_blocks.filter(col("blocks") > 1))
    )
    shared_counts = pair_counts.groupBy(
        least("airline", "rival").alias("airline_a"),
        greatest("airline", "rival").alias("airline_b"),
    ).agg(F.sum("count").alias("shared_markets"))

    market_counts = market_airlines.groupBy("airline").count()
    for join_key, count_column in ("airline_a", "markets_a"), (
        "airline_b",
        "markets_b",
    ):
        skew_reference = market_airlines.withColumnRenamed("airline", join_key)
        shared_counts = lookup_join(
            shared_counts,
            market_counts.toDF(join_key, count_column),
            join_key,
            skewed_like=skew_reference,
        )
    union_size = col("markets_a") + col("markets_b") - col("shared_markets")
    jaccard_index = (col("shared_markets") / union_size).alias("overlap")
    return shared_counts.select(
        "airline_a",
        "airline_b",
        "markets_a",
        "markets_b",
        "shared_markets",
        jaccard_index,
    )


def _count_pairs_within_blocks(airline_blocks: DataFrame) -> DataFrame:
    """Return partial market counts for (``airline``, ``rival``) pairs in the same block."""
    distinct_blocks = (
        airline_blocks.filter(size("lineup") > 1).groupBy("lineup").count()
    )
    exploded = distinct_blocks.select(
        "*", posexplode("lineup").alias("place", "airline")
    )
    return exploded.select(
        "airline", explode(F.slice("lineup", 1, col("place"))).alias("rival"), "count"
    )


def _count_pairs_across_blocks(airline_blocks: DataFrame) -> DataFrame:
    """Return partial market counts for (``airline``, ``rival``) pairs in different blocks of a large market."""
    replicated = airline_blocks.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    lower = replicated.filter(col("block") < col("other")).select(
        *MARKET_KEY, "block", "other", "lineup"
    )
    upper = replicated.filter(col("block") > col("other")).select(
        *MARKET_KEY, "other", "block", "lineup"
    )
    join_keys = [*MARKET_KEY, "block", "other"]
    distinct_block_pairs = (
        lower.join(upper.toDF(*join_keys, "rivals"), join_keys)
        .groupBy("lineup", "rivals")
        .count()
    )
    exploded = distinct_block_pairs.select(
        explode("lineup").alias("airline"), "rivals", "count"
    )
    return exploded.select("airline", explode("rivals").alias("rival"), "count")


def clean_routes_with_codeshare_flag(raw_routes: DataFrame) -> DataFrame:
    """Clean routes and add ``is_codeshare`` (operated by another airline), true only for an exact ``Y``."""
    flagged_routes = raw_routes.withColumn(
        "is_codeshare", col("codeshare").eqNullSafe("Y")
    )
    return clean_routes(flagged_routes, keep=["is_codeshare"])


def compute_codeshare_share(flagged_routes: DataFrame) -> DataFrame:
    """Compute each airline's codeshare count and percentage, and count those with no listed operating carrier."""
    route_counts = flagged_routes.groupBy(*ROUTE_KEY).agg(
        count("*").alias("routes"), count_if("is_codeshare").alias("codeshares")
    )
    airport_pairs = route_counts.groupBy(*ROUTE_ENDPOINT_COLUMNS).agg(
        bool_and(col("routes") == col("codeshares")).alias("unflown")
    )
    return (
        route_counts.join(
            airport_pairs.filter("unflown"), list(ROUTE_ENDPOINT_COLUMNS), "left"
        )
        .groupBy("airline")
        .agg(
            F.sum("routes").alias("route_count"),
            F.sum("codeshares").alias("codeshare_routes"),
            percent(F.sum("codeshares"), F.sum("routes")).alias("codeshare_pct"),
            total(when(col("unflown"), col("codeshares"))).alias("without_operator"),
        )
    )
