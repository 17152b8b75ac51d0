"""Test the helpers that mitigate data skew: hot-key joins and exact medians."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from routeloom.core.frames import create_literal_df
from routeloom.core.joins import RepeatedJoin, lookup_join
from routeloom.queries import reports
from tests.support import bag, collect_by_key, get_physical_plan, settings

NUM_ROWS = 90_000


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: a third of the rows have key 7, and another third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(0, NUM_ROWS, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    return create_literal_df(
        spark,
        [(key, "a") for key in range(900)] + [(7, "b"), (None, "c")],
        "key long, tag string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, no_broadcast, how):
    salted_df = lookup_join(facts, dimension, "key", how)
    expected_df = facts.join(dimension, "key", how)
    assert "_slice" in get_physical_plan(salted_df)
    assert bag(salted_df.groupBy(*expected_df.columns).count()) == bag(
        expected_df.groupBy(*expected_df.columns).count()
    )
    assert salted_df.columns == expected_df.columns


def test_salted_join_supports_different_key_types(facts, dimension, no_broadcast):
    int_key_df = dimension.withColumn("key", col("key").cast("int"))
    assert (
        lookup_join(facts, int_key_df, "key").count()
        == facts.join(dimension, "key").count()
    )


def test_hot_key_is_spread_across_partitions_without_adaptive_execution(
    spark, facts, dimension, no_broadcast
):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = lookup_join(facts, dimension.filter("tag = 'a'"), "key", "left")
        partition_sizes = collect_by_key(
            joined_df.select(spark_partition_id().alias("task"), "tag")
            .groupBy("task")
            .count()
        )
    assert max(partition_sizes.values()) < NUM_ROWS / 6


def test_dimension_is_broadcast_only_within_threshold(spark, facts, dimension):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts, dimension, "key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts, dimension, "key")
        )


def test_repeated_join_reuses_cached_partitioning(facts, dimension, no_broadcast):
    with RepeatedJoin(facts, "key") as repeated_join:
        for lookup_df in dimension, dimension.filter("key < 10"):
            joined_df, expected_df = repeated_join.join(lookup_df), facts.join(
                lookup_df, "key"
            )
            assert bag(joined_df.groupBy("key", "tag").count()) == bag(
                expected_df.groupBy("key", "tag").count()
            )
            plan_above_cache, cache_scan, _ = get_physical_plan(joined_df).partition(
                "InMemoryTableScan"
            )
            assert cache_scan and "Exchange" not in plan_above_cache


def test_ranking_prunes_columns_and_avoids_global_sort(spark, data_dir):
    plan = get_physical_plan(reports.top_airlines(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert (
        "struct<airline:string,source_airport_id:bigint,dest_airport_id:bigint>" in plan
    )
    assert "struct<airport_id:bigint>" in plan
    assert "Outer" not in plan
