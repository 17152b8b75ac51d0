"""Approximate aggregations using fixed-size sketches: cheap, single-pass alternatives to the exact metrics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    weekday,
    when,
    xxhash64,
)

from routeloom.core.frames import explode_variants, union_all
from routeloom.functions.aggregates import total
from routeloom.functions.dates import week_start
from routeloom.operators.snapshots import with_snapshot_date
from routeloom.schemas import ROUTE_ENDPOINT_COLUMNS

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
_HLL_PRECISION = 14
_MERGE_SHARDS = 256
_QUANTILES = {"p25_km": 0.25, "p50_km": 0.5, "p75_km": 0.75, "p95_km": 0.95}


def _shard_id() -> Column:
    """Return the shard id for a two-stage merge, so no single task reads a sketch from every input partition."""
    return spark_partition_id() % _MERGE_SHARDS


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch. Hashing first supports composite keys and counts empty strings, which HLL would skip."""
    return hll_sketch_agg(xxhash64(*columns), _HLL_PRECISION)


def _hll_union_estimate(name: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(name)).alias(name)


def approx_distinct_counts(merged_df: DataFrame) -> DataFrame:
    """Estimate distinct counts of airlines, airports and airport pairs, per source country and overall."""
    metric_columns = {
        "airlines": ["airline"],
        "source_airports": ["source_airport_id"],
        "dest_airports": ["dest_airport_id"],
        "airport_pairs": ROUTE_ENDPOINT_COLUMNS,
    }
    sketches = (
        _distinct_sketch(*columns).alias(name)
        for name, columns in metric_columns.items()
    )
    shards = merged_df.withColumn("shard", _shard_id()).groupBy(
        col("source_country").alias("country"), "shard"
    )
    country_sketches = shards.agg(count("*").alias("routes"), *sketches)

    global_scope = {"scope": lit("all"), "source_country": lit(None).cast("string")}
    scoped_df = country_sketches.select(
        "*",
        explode_variants(
            {"scope": lit("country"), "source_country": "country"}, global_scope
        ),
    )
    filtered_df = scoped_df.filter(
        col("source_country").isNotNull() | (col("scope") == "all")
    )
    global_placeholder_df = merged_df.sparkSession.range(0, 1, numPartitions=1).select(
        explode_variants(global_scope)
    )
    by_scope = union_all([filtered_df, global_placeholder_df]).groupBy(
        "scope", "source_country"
    )
    return by_scope.agg(
        total("routes").alias("route_count"), *map(_hll_union_estimate, metric_columns)
    )


def approx_distance_quantiles(
    routes: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate distance quantiles per airline and overall, each within ``rank_error`` with 99% confidence."""
    sketch_size = lit(min(max(math.ceil(3 / rank_error), 8), 2**16 - 1))
    scope = when(grouping("airline") == 1, "all").otherwise("airline").alias("scope")
    shards = routes.withColumn("shard", _shard_id()).groupingSets(
        [["shard", "airline"], ["shard"]], "shard", "airline"
    )
    sketch = kll_sketch_agg_double("distance_km", sketch_size).alias("sketch")
    shards = shards.agg(scope, count("*").alias("routes"), sketch)
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", sketch_size), lit([*_QUANTILES.values()])
    )
    aggregated_df = shards.groupBy("scope", "airline").agg(
        F.sum("routes").alias("route_count"), quantiles.alias("km")
    )
    quantile_columns = (
        col("km")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return aggregated_df.select("scope", "airline", "route_count", *quantile_columns)


def find_heavy_hitter_airports(
    routes: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all source airports with at least ``min_share`` of routes, and none with less than half that share.

    A frequent-items sketch bounds each count's error to one eighth of that share, regardless of row order.
    """
    num_candidates = lit(int(2 / min_share))
    max_items_tracked = lit(int(21 / min_share))
    sketch = call_function(
        "approx_top_k_accumulate", col("source_airport_id"), max_items_tracked
    ).alias("sketch")
    shards = (
        routes.withColumn("shard", _shard_id())
        .groupBy("shard")
        .agg(sketch, count("*").alias("routes"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    ).alias("sketch")
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    global_df = shards.groupBy(lit("all")).agg(
        merged_sketch, F.sum("routes").alias("total_routes")
    )
    frequent_items = call_function(
        "approx_top_k_estimate", col("sketch"), num_candidates
    )
    candidates = global_df.select(
        inline(frequent_items).alias("source_airport_id", "estimated_routes"),
        "total_routes",
    )
    return candidates.filter(
        col("estimated_routes") >= col("total_routes") * (0.75 * min_share)
    )


def build_daily_route_sketches(records: DataFrame) -> DataFrame:
    """Build bounded-size HLL sketches per snapshot date and airline. Duplicate records do not affect the result."""
    airports_sketch = hll_union(
        *(_distinct_sketch(column) for column in ROUTE_ENDPOINT_COLUMNS)
    )
    daily_groups = with_snapshot_date(records).groupBy("snapshot_date", "airline")
    return daily_groups.agg(
        _distinct_sketch(*ROUTE_ENDPOINT_COLUMNS).alias("airport_pairs"),
        airports_sketch.alias("airports"),
    )


def united_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge sketches into one row per snapshot date and airline, equivalent to sketching the combined records."""
    union_aggs = (
        hll_union_agg(name).alias(name) for name in ("airport_pairs", "airports")
    )
    return daily_sketches.groupBy("snapshot_date", "airline").agg(*union_aggs)


def compute_weekly_estimates(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into active days and estimated airport pair and airport counts per week and airline.

    Duplicate sketches do not affect the result.
    """
    weekday_bitmask = bit_or(
        call_function("shiftleft", lit(1), weekday("snapshot_date"))
    )
    active_days = bit_count(weekday_bitmask).cast("long").alias("active_days")
    weekly_groups = daily_sketches.groupBy(
        week_start("snapshot_date").alias("week_start"), "airline"
    )
    return weekly_groups.agg(
        active_days,
        _hll_union_estimate("airport_pairs"),
        _hll_union_estimate("airports"),
    )
