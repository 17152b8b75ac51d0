"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from routeloom.core.frames import create_literal_df
from routeloom.core.storage import Workspace
from routeloom.llm import hamming, queries
from routeloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.brute_force import partition_nodes, shortest_path_lengths, build_adjacency
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, stored
from tests.support import bag


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def connected_components(codes, edges) -> set[frozenset]:
    adjacency = build_adjacency([*edges, *((b, a) for a, b in edges)])
    return set(
        map(
            frozenset,
            partition_nodes(
                codes, lambda code: set(shortest_path_lengths(adjacency, code))
            ),
        )
    )


def cluster_by_hamming_distance(codes: set[int], max_distance: int) -> set[frozenset]:
    return connected_components(
        codes,
        [
            (a, b)
            for a, b in product(codes, codes)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def brute_force(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    group_by_code = {
        code: group
        for group in cluster_by_hamming_distance({code for _, code in fingerprints}, 2)
        for code in group
    }
    doc_ids_by_group = build_adjacency(
        (group_by_code[code], doc_id)
        for doc_id, code in fingerprints
        if doc_id is not None
    )
    return Counter(
        (
            doc_id,
            f"{code:016x}",
            min(doc_ids_by_group[group_by_code[code]], default=None),
        )
        for doc_id, code in fingerprints
    )


def generate_clustered_codes() -> set[int]:
    """Generate chains of nearby codes, a dense cluster, and many distant codes that share a third of their bits."""
    rng, codes = random.Random(1), [0, 2**63, 2**64 - 1]
    for _ in range(250):
        base_code = rng.choice(
            [rng.getrandbits(64), codes[-1], rng.choice(codes), codes[2]]
        )
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    codes += [rng.getrandbits(42) for _ in range(400)]
    codes += [
        code ^ sum(1 << bit for bit in rng.sample(range(64), 2)) for code in codes[-60:]
    ]
    return {code - (code >> 63 << 64) for code in codes}


@pytest.mark.parametrize(
    ("max_distance", "partitions", "bucket_rows"),
    [(0, 1, 2048), (2, 3, 2048), (2, 2, 2048), (4, 3, 2048), (2, 3, 45)],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, partitions, bucket_rows
):
    monkeypatch.setattr(hamming, "partition_count", lambda *_: partitions)
    monkeypatch.setattr(hamming, "_PROBE_COST", 1)
    codes = generate_clustered_codes()
    codes_df = create_literal_df(spark, [(code,) for code in codes], "code long")
    edges_df = hamming.find_spanning_edges(
        codes_df, max_distance, Workspace(spark, "test"), bucket_rows
    )
    assert connected_components(
        codes, edges_df.collect()
    ) == cluster_by_hamming_distance(codes, max_distance)


@pytest.mark.parametrize(
    ("partitions", "max_distance"), [(1, 2), (2, 2), (3, 2), (4, 5)]
)
def test_allocates_minimum_cost_valid_thresholds(partitions, max_distance):
    costs = (
        np.random.default_rng(1)
        .exponential(size=(partitions, max_distance + 2, 30))
        .cumsum(axis=1)
    )
    candidates = product(range(-1, max_distance + 1), repeat=partitions)
    valid_allocations = [
        thresholds
        for thresholds in candidates
        if sum(thresholds) == max_distance - partitions + 1
    ]
    for code_index, allocation in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(allocation) == min(
            valid_allocations,
            key=lambda t: costs[np.arange(partitions), np.add(t, 1), code_index].sum(),
        )


def test_skewed_partition_is_skipped_in_favor_of_wider_probes_elsewhere(spark):
    codes = np.random.default_rng(1).integers(-(2**63), 2**63, 30_000)
    codes[:15_000] &= -(2**21)
    prober = hamming.Prober.fit(
        spark.createDataFrame(pa.table({"code": codes})), len(codes), max_distance=2
    )
    skewed_partition = [sorted(bits) for bits in prober.partitions].index(
        list(range(21))
    )
    thresholds = prober.thresholds(codes)
    assert set(thresholds[skewed_partition, :15_000]) == {-1} and set(
        thresholds.sum(axis=0)
    ) == {0}
    assert (thresholds[:, 15_000:] == 0).mean() > 0.99


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(1)
    bits = (rng.random((2000, 4)) < 0.5)[:, np.arange(64) % 4] ^ (
        rng.random((2000, 64)) < 0.2
    )
    partitions = hamming.partition_correlated_bits(
        bits.T.astype(float) @ bits / len(bits), 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_large_corpus_uses_wider_bit_partitions():
    assert [
        hamming.partition_count(num_codes, 2) for num_codes in (10**6, 10**11)
    ] == [3, 2]


def test_near_duplicates_and_edge_case_rows_match_brute_force(spark, no_broadcast):
    words = generate_text(20, 2000).split()
    near_duplicate_chain = [
        (
            100 - n,
            " ".join([*generate_text(21, 2000).split()[: 3 * n], *words[3 * n :]]),
        )
        for n in range(25)
    ]
    rows = [
        *make_edge_case_rows(),
        *near_duplicate_chain,
        (200, "One TWO"),
        (201, "one\ttwo\n"),
        (202, "a b c d"),
        (203, "É"),
        (204, "é"),
    ]
    expected = brute_force(rows)
    assert bag(near_duplicate_groups(documents(spark, rows))) == expected
    assert (
        max(
            Counter(
                component for _, component in {row[1:] for row in expected}
            ).values()
        )
        > 2
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    rows = make_edge_case_rows(1000)
    expected_rows = [row for row in dict.fromkeys(rows) if row[0] not in (None, 2, 3)]
    assert bag(drop_near_duplicates(documents(spark, rows))) == bag(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    assert bag(queries.simhash_groups(spark, data_dir)) == brute_force(
        stored(data_dir, "documents", "doc_id", "text")
    )
