"""Test graph queries against brute-force results on the supplied network and an edge-case network."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from routeloom.core.frames import create_literal_df
from routeloom.graph import closures, communities, components
from routeloom.graph.centrality import airport_core_numbers
from tests import odd_data
from tests.brute_force import (
    Network,
    partition_nodes,
    shortest_path_lengths,
    build_adjacency,
)
from tests.support import (
    NO_BROADCASTS,
    make_airport,
    collect_by_key,
    make_route,
    settings,
    stages_run,
)


def _write_edge_case_folder(folder) -> str:
    rng = random.Random(5)
    random_edges = [(rng.randrange(20, 45), rng.randrange(20, 45)) for _ in range(50)]
    star = [(20, leaf) for leaf in range(50, 62)] + [
        (leaf, 20) for leaf in range(50, 56)
    ]
    cycles = [
        *pairwise([70, 71, 72, 73, 74, 70]),
        (72, 75),
        *pairwise([75, 76, 77, 75]),
        *pairwise([77, 78, 79]),
    ]
    clique = [(a, b) for a in range(80, 85) for b in range(a + 1, 85)]
    routes = [
        make_route(*edge, airline=rng.choice(["ZA", "ZB", "za"]))
        for edge in random_edges + star + cycles + clique
    ]
    airports = [
        make_airport(node, rng.uniform(-80, 80), rng.choice([-179, 0, 179]))
        for node in range(20, 90)
    ]
    return odd_data.write_folder(
        folder,
        staged_airports=odd_data.STAGED_AIRPORTS + airports,
        staged_routes=odd_data.STAGED_ROUTES + routes,
    )


@pytest.fixture(params=["supplied", "awkward without broadcasts"])
def network(request, spark, data_dir, tmp_path):
    if request.param == "supplied":
        yield Network(data_dir)
    else:
        with settings(spark, NO_BROADCASTS):
            yield Network(_write_edge_case_folder(tmp_path))


def named(groups: list[set]) -> dict:
    return {member: (min(group), len(group)) for group in groups for member in group}


def test_strongly_connected_components_need_few_jobs_for_long_chain_and_cycle(spark):
    chain = [edge for a, b in pairwise(range(2000)) for edge in ((a, b), (b, a))]
    directed_cycle = list(pairwise([*range(5000, 5500), 5000]))
    edges_df = create_literal_df(
        spark, chain + directed_cycle, "source long, dest long"
    )
    spark.sparkContext.setJobGroup("long", "long chain and ring")
    components_df = components.strongly_connected_components(
        edges_df, edges_df.selectExpr("source AS airport_id")
    )
    assert Counter(collect_by_key(components_df).values()) == {
        (0, 2000): 2000,
        (5000, 500): 500,
    }
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long")) < 250


def test_detects_planted_communities_regardless_of_partitioning(spark):
    cliques = [
        (a, b)
        for start in (0, 10, 20)
        for a in range(start, start + 6)
        for b in range(a + 1, start + 6)
    ]
    edges_df = create_literal_df(
        spark, [*cliques, (0, 10), (10, 20), (40, 41)], "source long, dest long"
    )
    expected = named(
        [set(range(start, start + 6)) for start in (0, 10, 20)] + [{40, 41}]
    )
    assert (
        collect_by_key(communities.airport_communities(edges_df.repartition(7)))
        == expected
    )


def compute_closure_impact(adjacency: dict) -> dict:
    impact = {}
    for removed_node in adjacency:
        subgraph = {
            node: neighbours - {removed_node} for node, neighbours in adjacency.items()
        }
        sizes = [
            len(component)
            for component in partition_nodes(
                adjacency[removed_node],
                lambda node: set(shortest_path_lengths(subgraph, node)),
            )
        ]
        impact[removed_node] = (
            len(sizes),
            sum(sizes) - max(sizes),
            sum(a * b for a, b in combinations(sizes, 2)),
        )
    return impact


def test_closure_impact_matches_brute_force_on_sparse_graphs_with_long_cycles(spark):
    rng = random.Random(4)
    edges = {
        tuple(rng.sample(range(start, start + 40), 2))
        for start in range(0, 400, 40)
        for _ in range(42)
    }
    actual = collect_by_key(
        closures.airport_closure_impact(
            create_literal_df(spark, list(edges), "source long, dest long")
        )
    )
    assert actual == compute_closure_impact(
        build_adjacency([*edges, *((b, a) for a, b in edges)])
    )


def test_core_numbers_propagate_along_chain_without_recomputing_converged_nodes(spark):
    cliques = [
        (start + a, start + b)
        for start in range(100, 3100, 5)
        for a, b in combinations(range(5), 2)
    ]
    edges_df = create_literal_df(
        spark, [*cliques, *pairwise([*range(10), 100])], "source long, dest long"
    )
    with stages_run(spark) as stage_metrics:
        cores_df = airport_core_numbers(
            edges_df, edges_df.selectExpr("explode(array(source, dest)) AS airport_id")
        )
    assert Counter(core for _, core in collect_by_key(cores_df).values()) == {
        1: 10,
        4: 3000,
    }
    # Only the degree count and the first three iterations aggregate every airport's edges.
    assert (
        sum(
            3000 <= shuffle_records < 3020 and input_records > 12_000
            for input_records, shuffle_records in stage_metrics
        )
        <= 4
    )
