"""Test nearest-neighbour search over learned partitions against brute force."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from routeloom.core.frames import create_literal_df
from routeloom.llm import queries, router
from routeloom.llm.neighbours import (
    PartitionIndex,
    find_nearest_neighbours,
    select_valid_vectors,
)
from tests.llm.corpus import stored
from tests.support import bag

RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"


def embeddings(spark, rows: list[tuple]):
    df = create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*",
        *(
            f"'' AS {name}"
            for name in ("id", "vector", "part", "score", "rank", "query_id")
        ),
    )


def brute_force(vectors: dict[int, list], query_ids, k: int) -> Counter:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours = Counter()
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours.update(
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        )
    return neighbours


def recall(actual: Counter, expected: Counter) -> float:
    return len(
        {(q, v, s) for q, _, v, s in actual} & {(q, v, s) for q, _, v, s in expected}
    ) / len(expected)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.4 * rng.normal(
        size=(count, 16)
    )
    return points * rng.uniform(0.7, 1.3, (count, 1))


def test_graph_partitions_are_balanced_with_small_edge_cut():
    graph = router.build_knn_graph(
        router.normalize_vectors(generate_clustered_vectors(2003))
    )
    partition_ids = router.partition_graph(graph, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {250, 251}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_clustered_vectors_need_few_probes_when_index_is_fit_on_sample(spark):
    vectors = dict(enumerate(generate_clustered_vectors(6000).tolist()))
    embeddings_df = embeddings(spark, list(vectors.items()))
    neighbours = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), k=10, sample_rows=1500
    ).collect()
    assert (
        recall(
            Counter(row[:4] for row in neighbours),
            brute_force(vectors, range(0, 6000, 10), 10),
        )
        >= 0.9
    )
    assert max(row.probe for row in neighbours) <= 8


def test_builds_two_level_index_when_sample_is_too_small_for_partition_count(spark):
    points = generate_clustered_vectors(9000)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = select_valid_vectors(embeddings(spark, list(vectors.items())))
    index = PartitionIndex.build(vectors_df, parts=64, sample_rows=800)
    assert index.sizes.sum() == 9000 and np.count_nonzero(index.sizes) > 50
    actual = bag(
        index.search(vectors_df.filter("id % 30 = 1"), k=10, probes=8), *RESULT_COLUMNS
    )
    assert recall(actual, brute_force(vectors, range(1, 9000, 30), 10)) >= 0.9


def test_empty_two_level_index_has_one_empty_partition(spark):
    assert PartitionIndex.build(
        select_valid_vectors(embeddings(spark, [])), parts=4096
    ).sizes.tolist() == [0]


def test_probing_all_partitions_is_exact_with_sharding_and_duplicate_vectors(spark):
    points = generate_clustered_vectors(900)
    points[::3] = points[0] * 2
    vectors = dict(enumerate(points.tolist()))
    vectors_df = select_valid_vectors(embeddings(spark, list(vectors.items())))
    index = replace(PartitionIndex.build(vectors_df, parts=4), cell_rows=64)
    assert index.sizes.sum() == 900
    assert bag(
        index.search(vectors_df.filter("id % 7 = 0"), k=5), *RESULT_COLUMNS
    ) == brute_force(vectors, range(0, 900, 7), 5)


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    vectors = {
        1: [1.0, 0.0],
        2: [1.0, 5.0],
        3: [1.0, -5.0],
        4: [-1e150, 1e-150],
        -5: [1.0, 0.0],
        6: [2.0, 0.0],
    }
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 1.0]),
        *list(vectors.items())[:5],
    ]
    rows += [(6, [2.0]), (2, [1.0, 5.0]), (2, [9.0, 9.0])]
    embeddings_df = embeddings(spark, rows)
    assert bag(
        find_nearest_neighbours(embeddings_df, embeddings_df), *RESULT_COLUMNS
    ) == brute_force(vectors, vectors, 20)


@pytest.mark.parametrize(
    ("rows", "query_rows"),
    [([], []), ([], [(1, [1.0, 2.0])]), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_empty_result_without_candidates(spark, rows, query_rows):
    assert (
        find_nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, query_rows)
        ).collect()
        == []
    )


def test_query_meets_recall_target_with_exact_scores(spark, data_dir):
    vectors = {
        vec_id: vector
        for vec_id, vector in stored(data_dir, "embeddings", "vec_id", "embedding")
        if vector
    }
    expected = brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = bag(queries.embedding_neighbours(spark, data_dir), *RESULT_COLUMNS)
    assert recall(actual, expected) >= 0.9
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
