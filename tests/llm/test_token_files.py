"""Test the token file separator scan against a sequential loop and with a write/read round trip."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, url_decode

from routeloom.core.frames import create_literal_df
from routeloom.llm import token_files
from routeloom.llm.token_files import (
    TokenFormat,
    count_tokens,
    list_token_files,
    write_token_files,
)
from tests.support import bag

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, []),
    (None, [7]),
    (3, [0, 65535]),
    (3, [0, 65535]),
    (4, [9] * 300_000),
]


def brute_force(file_name: str, tokens: list[int], separator: int) -> list[tuple]:
    docs, doc_start = [], 0
    for offset, token in enumerate(tokens):
        if token == separator:
            docs.append((file_name, len(docs), doc_start, offset - doc_start, True))
            doc_start = offset + 1
    return docs + [
        (file_name, len(docs), doc_start, len(tokens) - doc_start, False)
    ] * (doc_start < len(tokens))


def collect_with_file_names(counts_df) -> Counter:
    return bag(
        counts_df.withColumn("path", url_decode(substring_index("path", "/", -1)))
    )


@pytest.mark.parametrize(
    ("form", "block_tokens"),
    [(TokenFormat(), 1), (TokenFormat(0x0101), 7), (TokenFormat(70_000, "<u4"), 2**22)],
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, form, block_tokens
):
    monkeypatch.setattr(token_files, "_BLOCKS_PER_STRETCH", 4)
    rng, separator = random.Random(1), form.separator
    tokens_by_file = {
        # When adjacent, these two token IDs form the bytes of the separator 0x0101 at an unaligned offset.
        "mixed.bin": rng.choices([0x0100, 0x0001, separator], [5, 5, 1], k=300)
        + [separator],
        "one long document.bin": [5] * 200 + [separator],
        "separators.bin": [separator] * 30,
        "cut-off.bin": [5, separator, *[5] * 60],
        "no-separator.bin": [5] * 28,
        "empty.bin": [],
    }
    for file_name, tokens in tokens_by_file.items():
        (tmp_path / file_name).write_bytes(
            np.array(tokens, form.dtype).tobytes()
            + b"\1" * (file_name == "cut-off.bin")
        )
    expected = Counter(
        doc
        for file_name, tokens in tokens_by_file.items()
        for doc in brute_force(file_name, tokens, separator)
    )
    assert (
        collect_with_file_names(
            count_tokens(list_token_files(spark, str(tmp_path)), form, block_tokens)
        )
        == expected
    )


def test_handles_duplicate_null_and_empty_file_listings(spark, tmp_path):
    path = tmp_path / "a.bin"
    np.array([1, 2, 50256], "<u2").tofile(path)
    rows = [
        (path.as_uri(), 6),
        (path.as_uri(), 6),
        (None, 6),
        ("file:///absent", None),
        ("file:///empty", 0),
    ]
    files_df = create_literal_df(spark, rows, "path string, length long").selectExpr(
        "*", "0 AS size", "0 AS ends"
    )
    assert collect_with_file_names(count_tokens(files_df)) == {
        ("a.bin", 0, 0, 2, True): 1
    }
    assert count_tokens(files_df.limit(0)).collect() == []


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_round_trip_preserves_token_counts(spark, tmp_path, rows):
    encoded_df = create_literal_df(
        spark, rows, "doc_id long, token_ids array<int>"
    ).withColumn("path", lit(0))
    manifest_df = write_token_files(encoded_df.repartition(2), tmp_path.as_uri())
    counts_df = count_tokens(
        manifest_df.groupBy("path").agg(F.max("end").alias("length")),
        block_tokens=50_000,
    )
    expected = Counter(
        (doc_id, len(token_ids or []), True) for doc_id, token_ids in rows
    )
    assert (
        bag(
            counts_df.join(manifest_df, ["path", "doc_index"], "full"),
            "doc_id",
            "n_tokens",
            "is_terminated",
        )
        == expected
    )


@pytest.mark.parametrize("token", [50256, 65536, -1, None])
def test_rejects_token_ids_that_would_corrupt_file(spark, tmp_path, token):
    with pytest.raises(Exception, match="is null, is the separator or does not fit"):
        write_token_files(
            create_literal_df(
                spark, [(1, [token])], "doc_id long, token_ids array<int>"
            ),
            tmp_path.as_uri(),
        )
