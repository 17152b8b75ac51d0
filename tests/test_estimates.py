"""Test sketch estimates against exact results."""

import math

import pytest

from routeloom.operators import sketches
from routeloom.queries import estimates
from routeloom.queries.inputs_sql import MERGED_CTE, RECORDS_CTE
from routeloom.sources.tables import read_table
from tests import odd_data
from tests.support import bag, collect_by_key, open_duckdb


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, data_dir, tmp_path):
    return (
        data_dir
        if request.param == "supplied"
        else odd_data.write_folder(tmp_path, **odd_data.TABLES)
    )


def assert_close_counts(df, folder: str, sql: str):
    """Assert that the two key columns and the third column match the SQL result exactly, and the rest within 5% or 2."""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in open_duckdb(folder).sql(sql).fetchall()
    }
    rows = df.collect()
    assert len(rows) == len(expected)
    assert {row[:3]: row[3:] for row in rows} == expected


def test_distinct_counts(spark, folder):
    exact_sql = f"""
        WITH {MERGED_CTE}
        SELECT if(grouping(source_country) = 1, 'all', 'country') AS scope, source_country, count(*),
            count(DISTINCT airline), count(DISTINCT source_airport_id), count(DISTINCT dest_airport_id),
            count(DISTINCT (source_airport_id, dest_airport_id))
        FROM merged GROUP BY ROLLUP (source_country) HAVING scope = 'all' OR source_country IS NOT NULL"""
    assert_close_counts(
        estimates.approx_distinct_counts(spark, folder), folder, exact_sql
    )


def test_weekly_counts(spark, folder):
    exact_sql = f"""
        WITH {RECORDS_CTE}
        SELECT date_trunc('week', snapshot_date)::DATE, airline, count(DISTINCT snapshot_date),
            count(DISTINCT (source_airport_id, dest_airport_id)),
            len(list_distinct(list(source_airport_id) || list(dest_airport_id)))
        FROM records GROUP BY 1, 2"""
    assert_close_counts(
        estimates.weekly_route_sketches(spark, folder), folder, exact_sql
    )


def test_merging_daily_sketches_is_idempotent(spark, data_dir):
    daily_df = sketches.build_daily_route_sketches(
        read_table(spark, data_dir, "route_snapshots")
    )
    merged_twice, merged_once = (
        sorted(bag(sketches.compute_weekly_estimates(df)))
        for df in (daily_df.union(daily_df), daily_df)
    )
    assert [row[:3] for row in merged_twice] == [row[:3] for row in merged_once]
    assert [row[3:] for row in merged_twice] == [
        pytest.approx(row[3:], rel=0.02) for row in merged_once
    ]


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact_sql = f"WITH {MERGED_CTE} SELECT airline, list_sort(list(distance_km)) FROM merged GROUP BY ROLLUP (airline)"
    distances = dict(open_duckdb(folder).sql(exact_sql).fetchall())
    rows = estimates.approx_distance_quantiles(spark, folder).collect()
    assert len(rows) == len(distances)
    for scope, airline, count, *quantiles in rows:
        sorted_distances = distances[airline]
        assert (scope, count, quantiles) == (
            "all" if airline is None else "airline",
            len(sorted_distances),
            sorted(quantiles),
        )
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count + 1), count)
            assert (
                sorted_distances[min_rank - 1] - 1e-6
                <= value
                <= sorted_distances[max_rank - 1] + 1e-6
            )


def test_quantiles_stay_accurate_when_many_partitions_are_merged_by_shard(spark):
    routes_df = spark.range(0, 600_000, numPartitions=300).selectExpr(
        "'ZA' AS airline", "double(id) AS distance_km"
    )
    expected = pytest.approx([600_000, 150_000, 300_000, 450_000, 570_000], abs=3000)
    assert [
        list(row[2:]) for row in sketches.approx_distance_quantiles(routes_df).collect()
    ] == [expected] * 2


def test_heavy_hitter_airports(spark, folder):
    exact_sql = "SELECT source_airport_id, count(*) FROM staged_routes GROUP BY 1"
    exact_counts = dict(open_duckdb(folder).sql(exact_sql).fetchall())
    total_routes = sum(exact_counts.values())
    heavy_hitters = collect_by_key(estimates.approx_heavy_airports(spark, folder))
    assert {
        airport
        for airport, count in exact_counts.items()
        if count >= 0.002 * total_routes
    } <= heavy_hitters.keys()
    for airport, (estimate, total) in heavy_hitters.items():
        assert (
            total == total_routes
            and abs(estimate - exact_counts[airport])
            <= 0.001 * total_routes
            <= exact_counts[airport]
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    airport_id_expr = "CASE WHEN id < 2000 THEN -1 WHEN id % 500 = 0 THEN -2 WHEN id % 1100 = 1 THEN -3 ELSE id END"
    routes_df = spark.range(0, 1_000_000, numPartitions=5).selectExpr(
        f"{airport_id_expr} AS source_airport_id"
    )
    estimated_counts = collect_by_key(
        sketches.find_heavy_hitter_airports(routes_df).drop("total_routes")
    )
    assert estimated_counts == pytest.approx({-1: 2000, -2: 1996}, abs=250)
