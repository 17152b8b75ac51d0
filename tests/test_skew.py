"""Tests for queries on data skewed towards one hub and one market, with broadcast joins disabled."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from routeloom.graph.links import links
from routeloom.operators import markets, merging
from routeloom.queries import inputs, markets_sql
from routeloom.queries import reports, serving
from tests import odd_data
from tests.support import (
    make_airport,
    assert_matches_sql,
    collect_by_key,
    open_duckdb,
    get_physical_plan,
    make_route,
    settings,
    stages_run,
)

HUB, AIRPORTS, ROUTES = 1, 1500, 30_000


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    rng = random.Random(3)

    def random_airport_id() -> int:
        return rng.choice([HUB, HUB, 2, *rng.sample(range(AIRPORTS + 20), 3)])

    def random_airport(airport_id: int) -> tuple:
        return make_airport(airport_id, rng.uniform(-60, 60), rng.uniform(-180, 180))

    routes = [
        make_route(
            random_airport_id(),
            random_airport_id(),
            f"A{int(rng.paretovariate(0.7)) % 40}",
        )
        for _ in range(ROUTES)
    ]
    fetch_times = [odd_data.at(2), odd_data.at(3)]
    updates = [
        odd_data.make_update(
            n,
            odd_data.at(1, n / 50),
            odd_data.at(9),
            random_airport(random_airport_id()),
        )
        for n in range(3000)
    ]
    return odd_data.write_folder(
        tmp_path_factory.mktemp("skewed"),
        staged_airports=[
            random_airport(airport_id) for airport_id in [*range(AIRPORTS), HUB]
        ],
        staged_routes=routes,
        route_snapshots=[
            (n, rng.choice(fetch_times), odd_data.at(9), *row)
            for n, row in enumerate(routes)
        ],
        airport_updates=updates,
    )


def test_source_and_dest_joins_are_salted(spark, skewed_dir, no_broadcast):
    joins = [
        line
        for line in get_physical_plan(
            serving.merge_routes(spark, skewed_dir)
        ).splitlines()
        if "Join" in line
    ]
    assert ["_slice" in join for join in joins] == [True, True]


def test_detects_source_and_dest_hot_keys_in_one_scan(spark, skewed_dir, no_broadcast):
    with stages_run(spark) as stages:
        reports.top_airlines(spark, skewed_dir).collect()
    assert [rows_read for rows_read, _ in stages].count(ROUTES) == 2


def test_hot_key_detection_does_not_repeat_shuffle(spark, skewed_dir, no_broadcast):
    with stages_run(spark) as stages:
        links(*inputs.staged(spark, skewed_dir)).collect()
    assert (
        sum(
            rows_read == ROUTES and rows_shuffled > 1000
            for rows_read, rows_shuffled in stages
        )
        == 1
    )


def test_filter_on_merged_routes_is_pushed_down(spark, skewed_dir, no_broadcast):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(airline,A1)" in get_physical_plan(
            serving.merge_routes(spark, skewed_dir).filter("airline = 'A1'")
        )


def test_hot_key_is_split_when_its_rows_share_one_input_partition(
    spark, skewed_dir, no_broadcast
):
    routes_df, airports_df = inputs.staged(spark, skewed_dir)
    routes_df = routes_df.filter("dest_airport_id > 2").repartition(
        20, "source_airport_id"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "200"},
    ):
        joined_df = merging.join_source(
            routes_df, airports_df.dropDuplicates(["airport_id"]), "inner"
        )
        partition_sizes = collect_by_key(
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    assert (
        max(partition_sizes.values())
        < routes_df.filter(f"source_airport_id = {HUB}").count() * 0.7
    )


def test_airline_overlap_matches_sql_when_large_market_is_split_into_blocks(
    spark, skewed_dir, no_broadcast
):
    overlap_df = markets.compute_airline_overlap(
        inputs.flown(spark, skewed_dir), lineup_size=4
    )
    assert_matches_sql(overlap_df, open_duckdb(skewed_dir), markets_sql.AIRLINE_OVERLAP)
