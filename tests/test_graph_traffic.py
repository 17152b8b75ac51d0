"""Test shuffle volume and broadcast usage in the iterative graph jobs."""

import random
import subprocess
import sys
from itertools import combinations, pairwise

import pytest

from routeloom.core.frames import create_literal_df
from routeloom.core.storage import Workspace
from routeloom.graph import centrality
from tests.support import collect_by_key, get_physical_plan, settings, stages_run

EDGE_SCHEMA = "source long, dest long"


def generate_random_edges(num_airports: int, num_samples: int) -> list[tuple[int, int]]:
    rng = random.Random(8)
    return sorted(
        {tuple(rng.sample(range(num_airports), 2)) for _ in range(num_samples)}
    )


def test_core_numbers_do_not_broadcast_estimates_based_on_compressed_size(
    spark, monkeypatch
):
    triangles = [
        (start + a, start + b)
        for start in range(100, 6100, 3)
        for a, b in combinations(range(3), 2)
    ]
    edges_df = create_literal_df(
        spark, [*triangles, *pairwise([*range(5), 100])], EDGE_SCHEMA
    )
    plans = []
    original_save_measured = Workspace.save_measured

    def record_plan_and_save(workspace, df, metric):
        plans.append(get_physical_plan(df))
        return original_save_measured(workspace, df, metric)

    monkeypatch.setattr(Workspace, "save_measured", record_plan_and_save)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        cores_df = centrality.airport_core_numbers(
            edges_df, edges_df.selectExpr("explode(array(source, dest)) AS airport_id")
        )
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)
    assert collect_by_key(cores_df.groupBy("core_number").count()) == {1: 5, 2: 6000}


def test_pagerank_shuffles_edges_once_across_iterations(spark, no_broadcast):
    edges = generate_random_edges(3000, 30_000)
    with stages_run(spark) as stage_metrics:
        centrality.airport_pagerank(
            create_literal_df(spark, edges, EDGE_SCHEMA).selectExpr(
                "*", "1 + source % 3 AS routes"
            )
        )
    assert sum(shuffle_records for _, shuffle_records in stage_metrics) < 3 * len(edges)
    assert (
        centrality.airport_pagerank(
            create_literal_df(spark, [], f"{EDGE_SCHEMA}, routes long")
        ).count()
        == 0
    )
