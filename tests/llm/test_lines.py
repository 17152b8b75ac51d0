"""Test line deduplication against a sequential brute-force implementation."""

import random
from collections import Counter

import pytest

from routeloom.llm import queries
from routeloom.llm.lines import dedup_lines, drop_repeated_lines
from tests.llm.corpus import documents, make_edge_case_rows, stored, uses_python
from tests.support import bag, collect_by_key


def brute_force(rows: list[tuple], window_lines: int = 3) -> Counter:
    seen_windows, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, duplicate_indices = text.split("\n") if text else [], set()
        nonblank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\f\v"))
        ]
        for start in range(len(nonblank_lines) - window_lines + 1):
            indices, window = zip(*nonblank_lines[start : start + window_lines])
            duplicate_indices.update(
                range(indices[0], indices[-1] + 1) if window in seen_windows else ()
            )
            seen_windows.add(window)
        deduped_text = (
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
            if duplicate_indices
            else text
        )
        results[doc_id, text] = doc_id, deduped_text, len(lines), len(duplicate_indices)
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("window_lines", [1, 3])
def test_random_corpora_match_brute_force(spark, window_lines):
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "ab", " a\r", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(80, 0, -1)
    ]
    result_df = dedup_lines(documents(spark, rows), window_lines)
    assert bag(result_df.drop("removed_spans")) == brute_force(rows, window_lines)
    assert not uses_python(result_df)


def test_overlapping_windows_merge_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\na\nb\n\nc\nd\nmiddle\nb\nc\nd"),
        (3, "a\nb\nother\nc\nd"),
        (4, "ab\nc\nd"),
    ]
    result = collect_by_key(
        dedup_lines(documents(spark, rows)).select("doc_id", "text", "removed_spans")
    )
    assert result == {
        **{doc_id: (text, []) for doc_id, text in rows},
        2: ("new\nmiddle", [(1, 5), (7, 9)]),
    }


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (8, "\n".join(str(i % 40_000) for i in range(60_000))),
    ]
    assert bag(
        dedup_lines(documents(spark, rows)).drop("removed_spans")
    ) == brute_force(rows)


def test_keeps_one_occurrence_of_window_across_texts_with_same_id(spark):
    result_df = dedup_lines(documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")]))
    assert bag(result_df, "n_removed") == {(0,): 1, (3,): 1}


def test_keeps_first_occurrence_of_window_shared_by_all_documents(spark):
    docs_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id AS doc_id", "concat(id, '\\na\\nb\\nc') AS text"
    )
    assert collect_by_key(dedup_lines(docs_df).groupBy("n_removed").min("doc_id")) == {
        0: 0,
        3: 1,
    }


def test_drop_repeated_lines_preserves_schema_and_drops_only_emptied_documents(spark):
    docs_df = documents(
        spark,
        [(1, "a\nb\nc"), (2, "\na\nb\nc\n "), (3, "a\nb\nc\nd"), (4, ""), (5, None)],
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert bag(deduped_df) == bag(
        documents(spark, [(1, "a\nb\nc"), (3, "d"), (4, ""), (5, None)])
    )


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force(stored(data_dir, "documents", "doc_id", "text"))
    assert (
        bag(queries.deduplicated_lines(spark, data_dir).drop("removed_spans"))
        == expected
    )
