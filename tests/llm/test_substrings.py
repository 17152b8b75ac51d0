"""Test suffix arrays against a naive sort, and substring deduplication against an index of all windows."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.llm import queries
from routeloom.llm.substrings import remove_repeated_substrings
from routeloom.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, stored
from tests.support import collect_by_key, get_physical_plan


def brute_force(rows: list[tuple], window: int = 50) -> list[tuple]:
    texts = [
        (float("inf") if id is None else id, (text or "").encode()) for id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(texts):
        for offset in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[offset : offset + window], rank)
    results = []
    for (doc_id, _), (rank, data) in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if min_rank_by_window[data[offset : offset + window]] < rank:
                removal_mask[offset : offset + window] = b"\1" * window
        removed_runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                tuple((offsets[0], offsets[-1] + 1) for offsets in removed_runs),
                deduped_bytes,
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int = 50, **options
) -> None:
    result = remove_repeated_substrings(
        documents(spark, rows), window, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed_spans)), row.kept)
        for row in result
    )
    assert actual == Counter(brute_force(rows, window))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=6
    )
)
def test_suffix_arrays_are_sorted(texts):
    expected, start = [], 0
    for text in texts:
        expected += [
            start + offset
            for offset in sorted(range(len(text)), key=lambda offset: text[offset:])
        ]
        start += len(text)
    lengths = np.array([*map(len, texts)], np.int64)
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


@pytest.mark.parametrize("window", [16, 50, 120])
def test_random_concatenated_fragments_match_brute_force(spark, window):
    rng = random.Random(window)
    sources = [
        generate_text(1, 150),
        "a" * 400,
        "ab" * 200,
        "".join(rng.choices("a\0", k=400)),
        "漢字é🛫" * 40,
    ]

    def generate_fragment() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        filler = generate_text(rng.getrandbits(30), rng.randrange(3))
        return source[start : start + rng.randrange(3 * window)] + filler

    rows = [
        (
            rng.randrange(150),
            "".join(generate_fragment() for _ in range(rng.randrange(6))),
        )
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, rows, window, block_bytes=4000)


@pytest.mark.parametrize(
    "options", [{}, {"direct_blocks": 1}], ids=["direct", "relayed"]
)
def test_repeated_passages_in_distinct_contexts_match_brute_force(spark, options):
    passages = [
        generate_text(2, 40).encode()[:length].decode(errors="ignore")
        for length in (30, 48, 49, 50, 52, 200)
    ]
    rows = [
        (n, f"{generate_text(-n - 9, 5)}{passages[n % 6]}{generate_text(n + 9, 5)}")
        for n in range(1500)
    ]
    assert_matches_brute_force(spark, rows, block_bytes=30_000, **options)


def test_handles_window_and_document_boundaries(spark):
    a = "".join(map(chr, range(33, 83)))
    b = "".join(map(chr, range(126, 76, -1)))
    rows = [
        (1, f"{a} {a}"),
        (2, b[:25]),
        (3, b[25:]),
        (4, b),
        (5, f"\t{a[:49]}\t"),
        (6, f"{a}{b}\n{a}"),
    ]
    result = collect_by_key(
        remove_repeated_substrings(documents(spark, rows)).select(
            "doc_id", "removed_spans"
        )
    )
    assert result == {1: [], 2: [], 3: [], 4: [], 5: [], 6: [(0, 100), (101, 151)]}


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(
        spark,
        [
            *make_edge_case_rows(),
            (8, generate_text(7, 30_000)),
            (9, "z" * 70_000),
            (10, "z" * 60),
        ],
    )


def test_removes_exact_duplicates_only_if_at_least_one_window_long(spark):
    texts = [
        generate_text(3, 40).encode()[:length].decode(errors="ignore")
        for length in (0, 49, 50, 51, 120)
    ]
    assert_matches_brute_force(spark, [(i // 2, texts[i % 5]) for i in range(40)])


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force_and_shuffles_text_once(spark, data_dir):
    expected = {
        doc_id: (
            num_bytes,
            num_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, deduped_bytes in brute_force(
            stored(data_dir, "documents", "doc_id", "text")
        )
    }
    result_df = queries.repeated_substrings(spark, data_dir)
    assert collect_by_key(result_df) == expected
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("text:string>")
        == 1
    )
