"""Tests for shuffle volume and per-task load when the airports table is too large to broadcast."""

import random
from itertools import pairwise
from pathlib import Path

import pytest

from routeloom.core.frames import create_literal_df
from routeloom.core.storage import Workspace
from routeloom.graph import communities, components
from routeloom.models import suggestions
from routeloom.operators import spatial
from routeloom.queries import inputs, markets, markets_sql, places, places_sql, serving
from routeloom.queries import serving_sql
from tests import odd_data
from tests.support import (
    make_airport,
    assert_matches_sql,
    open_duckdb,
    get_physical_plan,
    make_route,
    settings,
    stages_run,
)

AIRPORTS, ROUTES, DAYS = 3000, 20_000, 4
EDGE_SCHEMA = "source long, dest long"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a random network with a duplicated hub airport (ID 1) and a few unknown airport IDs."""
    rng = random.Random(6)

    def random_airport_id() -> int:
        return 1 if rng.random() < 0.2 else rng.randrange(AIRPORTS + 5)

    def random_airport(airport_id: int) -> tuple:
        return make_airport(airport_id, rng.uniform(-60, 60), rng.uniform(-180, 180))

    days = [odd_data.at(1 + n % DAYS) for n in range(10 * DAYS)]
    return odd_data.write_folder(
        tmp_path_factory.mktemp("workload"),
        staged_airports=[
            random_airport(airport_id) for airport_id in [*range(AIRPORTS), 1]
        ],
        staged_routes=[
            make_route(
                random_airport_id(), random_airport_id(), f"A{rng.randrange(30)}"
            )
            for _ in range(ROUTES // 2)
        ]
        * 2,
        airport_updates=[
            odd_data.make_update(n, day, day, random_airport(n + 2))
            for n, day in enumerate(days)
        ],
    )


@pytest.fixture
def small_limits(spark):
    """Lower size limits so that airports exceed the broadcast threshold and routes exceed one wave of tasks."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "4k",
        "spark.sql.files.maxPartitionBytes": "100k",
    }
    with settings(spark, limits):
        yield


def check_and_count_shuffle_tasks(spark, folder: str, query, sql: str) -> int:
    """Check a query against its reference SQL and return the minimum task count of stages reading the shuffled routes."""
    with stages_run(spark, ("shuffleReadRecords", "numTasks")) as stages:
        assert_matches_sql(query(spark, folder), open_duckdb(folder), sql)
    return min(num_tasks for rows_read, num_tasks in stages if rows_read > 0.9 * ROUTES)


def generate_undirected_edges(spark, num_nodes: int, num_samples: int):
    rng = random.Random(7)
    return create_literal_df(
        spark,
        list(
            {tuple(sorted(rng.sample(range(num_nodes), 2))) for _ in range(num_samples)}
        ),
        EDGE_SCHEMA,
    )


def test_drops_few_unknown_ids_without_shuffling_routes(spark, folder, small_limits):
    with stages_run(spark) as stages:
        inputs.flown(spark, folder).count()
    assert max(rows_shuffled for _, rows_shuffled in stages) < ROUTES / 2


def test_market_competition_parallelism_scales_with_input_size(
    spark, folder, small_limits
):
    assert (
        check_and_count_shuffle_tasks(
            spark, folder, markets.market_competition, markets_sql.MARKET_COMPETITION
        )
        > 16
    )


def test_one_way_routes_parallelism_scales_without_inner_join(
    spark, folder, small_limits
):
    assert (
        check_and_count_shuffle_tasks(
            spark, folder, markets.one_way_routes, markets_sql.ONE_WAY_ROUTES
        )
        > 16
    )
    assert "Inner" not in get_physical_plan(markets.one_way_routes(spark, folder))


def test_carrier_concentration_parallelism_scales_with_input_size(
    spark, folder, small_limits
):
    query = markets.airport_carrier_concentration
    sql = markets_sql.AIRPORT_CARRIER_CONCENTRATION
    assert check_and_count_shuffle_tasks(spark, folder, query, sql) > 16


def test_airline_overlap_parallelism_scales_with_input_size(
    spark, folder, small_limits
):
    assert (
        check_and_count_shuffle_tasks(
            spark, folder, markets.airline_overlap, markets_sql.AIRLINE_OVERLAP
        )
        > 16
    )


def test_community_detection_shuffles_one_best_candidate_per_node_per_iteration(
    spark, monkeypatch
):
    original_best_labels = communities._best_labels
    partitions_per_node = []

    def spy_best_labels(candidates_df, *args):
        partitions_per_node.append(
            candidates_df.selectExpr("node", "spark_partition_id()").distinct().count()
        )
        partitions_per_node[-1] /= candidates_df.select("node").distinct().count()
        return original_best_labels(candidates_df, *args)

    monkeypatch.setattr(communities, "_best_labels", spy_best_labels)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        communities.airport_communities(
            generate_undirected_edges(spark, 40, 200), min_gain=1
        )
    assert set(partitions_per_node) == {1}


def test_consolidation_remaps_airport_ids_without_shuffling_routes(
    spark, folder, small_limits
):
    with stages_run(spark) as stages:
        overview_df = places.consolidate_airports(spark, folder)
    assert max(rows_shuffled for _, rows_shuffled in stages) < ROUTES / 2
    assert_matches_sql(
        overview_df, open_duckdb(folder), places_sql.CONSOLIDATE_AIRPORTS
    )


def test_join_nearest_does_not_sort_all_point_site_pairs(spark, folder):
    airports_df = inputs.airports(spark, folder)
    points_df = airports_df.select("latitude", "longitude")
    sites_df = airports_df.filter("airport_id < 1000")
    with stages_run(spark, ("peakExecutionMemory",)) as few_sites_stages:
        spatial.join_nearest(
            points_df, sites_df.limit(2), "airport_id", leaf_sites=2000
        )
    with stages_run(spark, ("peakExecutionMemory",)) as many_sites_stages:
        spatial.join_nearest(points_df, sites_df, "airport_id", leaf_sites=2000)
    assert max(many_sites_stages)[0] - max(few_sites_stages)[0] < 2**25


def test_suggestions_shuffle_candidates_once(spark, no_broadcast):
    edges_df = generate_undirected_edges(spark, 1000, 10_000)
    with stages_run(spark) as stages:
        suggestions.suggest_partners(edges_df)
    assert sum(rows_shuffled > 8 * edges_df.count() for _, rows_shuffled in stages) == 1


def test_load_compresses_staging_and_output_files(spark, folder, shared_dir):
    assert_matches_sql(
        serving.merge_and_load(spark, folder),
        open_duckdb(folder),
        serving_sql.MERGE_AND_LOAD,
    )
    assert {
        "".join(file.suffixes[-2:]) for file in Path(shared_dir).rglob("part-*")
    } == {".csv.gz", ".zstd.parquet"}


def test_verify_load_aggregates_duplicate_routes_before_join(
    spark, folder, no_broadcast
):
    verification_df = serving.verify_load(spark, folder)
    with stages_run(spark) as stages:
        assert_matches_sql(
            verification_df, open_duckdb(folder), serving_sql.VERIFY_LOAD
        )
    # Every route appears twice, and routes from the hub join to both of its airport rows.
    hub_route_count = (
        inputs.routes(spark, folder).filter("source_airport_id = 1").count()
    )
    assert (
        max(rows_shuffled for _, rows_shuffled in stages)
        <= (ROUTES + hub_route_count) / 2
    )


def test_pointer_jumping_covers_four_hops_in_two_joins(spark, no_broadcast):
    chain_df = create_literal_df(spark, list(pairwise(range(AIRPORTS))), EDGE_SCHEMA)
    with Workspace(spark, "hops") as workspace, stages_run(spark) as stages:
        components._contract_nodes(chain_df, (), 0, workspace)
    assert sum(rows_shuffled >= AIRPORTS for _, rows_shuffled in stages) <= 5


def test_routes_by_country_uses_shuffled_hash_join(spark, folder, no_broadcast):
    counts_df = markets.routes_by_country(spark, folder)
    assert "ShuffledHashJoin [source_airport_id" in get_physical_plan(counts_df)
    assert_matches_sql(counts_df, open_duckdb(folder), markets_sql.ROUTES_BY_COUNTRY)
