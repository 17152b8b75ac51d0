"""Test benchmark overlap detection against a brute-force comparison of all window pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from routeloom.core.frames import create_literal_df
from routeloom.llm import queries
from routeloom.llm.decontamination import SpacedSeeds, drop_contaminated, find_overlaps
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    uses_python,
)
from tests.support import bag, collect_by_key

BENCHMARK_ITEM = generate_text(100, 13)


def benchmark(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id", "'' AS seed"
    )


def brute_force(
    rows: list[tuple], items: list[tuple], window: int = 13, max_substitutions: int = 2
) -> Counter:
    def hash_words(text: str | None) -> np.ndarray:
        return np.array(
            [
                hash(word)
                for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
            ]
        )

    overlaps, items = Counter(), [
        (item_id, hash_words(text)) for item_id, text in items
    ]
    for doc_id, doc_hashes in ((doc_id, hash_words(text)) for doc_id, text in rows):
        for item_id, item_hashes in items:
            num_doc_windows, num_item_windows = (
                len(doc_hashes) - window + 1,
                len(item_hashes) - window + 1,
            )
            if min(num_doc_windows, num_item_windows) > 0:
                mismatches = doc_hashes[:, None] != item_hashes
                distances = sum(
                    mismatches[
                        i : i + num_doc_windows, i : i + num_item_windows
                    ].astype(np.int8)
                    for i in range(window)
                )
                doc_starts, item_starts = np.nonzero(distances <= max_substitutions)
                if len(doc_starts):
                    item_coverage = len(set(item_starts)) / num_item_windows
                    overlaps[
                        doc_id,
                        item_id,
                        doc_starts.min(),
                        doc_starts.max() + window - 1,
                        distances.min(),
                        item_coverage,
                    ] += 1
    return overlaps


def replace_words(text: str, positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def test_detects_overlaps_with_up_to_two_substitutions_but_not_three(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (doc_id, replace_words(BENCHMARK_ITEM, positions))
        for doc_id, positions in enumerate(cases)
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert collect_by_key(overlaps_df.select("doc_id", "substitutions")) == {
        n: len(p) for n, p in enumerate(cases) if len(p) <= 2
    }
    assert not uses_python(overlaps_df)


@pytest.mark.parametrize(
    "broadcast_limit",
    [4_000_000, 100],
    ids=["one pass", "several passes and a shuffle"],
)
def test_random_small_vocabulary_texts_match_brute_force(
    spark, no_broadcast, broadcast_limit
):
    rng = random.Random(2)

    def generate_rows(count: int) -> list[tuple]:
        return [
            (row_id, " ".join(rng.choices("abc", k=rng.randrange(13, 40))))
            for row_id in range(count)
        ]

    rows, items = generate_rows(300), generate_rows(8)
    overlaps_df = find_overlaps(
        documents(spark, rows),
        benchmark(spark, items),
        SpacedSeeds(broadcast_limit=broadcast_limit),
    )
    expected = brute_force(rows, items)
    assert bag(overlaps_df) == expected and 10 < len(expected) < 100


def test_ignores_case_and_punctuation_and_requires_exact_match_for_short_items(spark):
    short_item = generate_text(101, 9)
    too_short_item = generate_text(102, 7)
    rows = [
        (1, f"Start: {BENCHMARK_ITEM.upper().replace(' ', ',\n')}!"),
        (2, f"x {short_item} y"),
        (3, replace_words(short_item, [4])),
    ]
    overlaps_df = find_overlaps(
        documents(spark, [*rows, (4, too_short_item)]),
        benchmark(spark, [(1, BENCHMARK_ITEM), (2, short_item), (3, too_short_item)]),
    )
    assert bag(overlaps_df) == {(1, 1, 1, 13, 0, 1.0): 1, (2, 2, 1, 9, 0, 1.0): 1}


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    contaminated_rows = [
        (8, f"{generate_text(8, 60_000)} {BENCHMARK_ITEM}"),
        (None, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
    ]
    docs_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    benchmark_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
        ],
    )
    expected = {
        (doc_id, item_id, first_word): 1
        for doc_id, first_word in ((8, 60_000), (None, 0), (5, 0))
        for item_id in (1, None)
    }
    assert (
        bag(find_overlaps(docs_df, benchmark_df), "doc_id", "item_id", "first_word")
        == expected
    )
    assert bag(drop_contaminated(docs_df, benchmark_df)) == bag(
        documents(spark, make_edge_case_rows())
    )


def test_deduplicates_seeds_shared_by_multiple_items(spark, shared_dir):
    rows = [
        (
            n,
            (
                generate_text(n, 20)
                if n % 3
                else f"{generate_text(n, 5)} {replace_words(BENCHMARK_ITEM, [n % 13])}"
            ),
        )
        for n in range(90)
    ]
    clean_df = drop_contaminated(
        documents(spark, rows),
        benchmark(spark, [(n, BENCHMARK_ITEM + "!" * n) for n in range(500)]),
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        n for n in range(90) if n % 3
    ]
    (seeds_path,) = shared_dir.glob("routeloom-seeds-*/*")
    seeds = SpacedSeeds()
    assert spark.read.parquet(str(seeds_path)).count() == len(seeds.masks) * (
        seeds.window - seeds.span + 1
    )


def test_empty_inputs_have_no_overlaps(spark):
    assert (
        find_overlaps(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "options",
    [{"masks": ("11111111",)}, {"substitutions": 3}, {"masks": ("101", "1101")}],
)
def test_rejects_masks_that_could_miss_an_overlap(options):
    with pytest.raises(ValueError):
        SpacedSeeds(**options)


def test_query_matches_brute_force(spark, data_dir):
    rows = stored(data_dir, "documents", "doc_id", "text")
    items = stored(data_dir, "benchmark", "item_id", "text")
    assert (
        bag(queries.benchmark_overlaps(spark, data_dir))
        == brute_force(rows, items)
        != Counter()
    )
