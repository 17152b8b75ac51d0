"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import base64
import hashlib
import os
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.core.frames import create_literal_df
from routeloom.llm import queries
from routeloom.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_tokens,
    encode_texts,
    verified_tokens,
)
from routeloom.llm.tables import RANK_FILE, load_vocabulary
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, stored
from tests.support import bag, collect_by_key

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode(vocabulary: ByteBpe, *texts: str) -> list[list[int]]:
    return vocabulary.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab e'stTl1٣ \n\t\x1c\x85 .!é́ß漢🛫\x00", max_size=60),
        min_size=1,
        max_size=8,
    )
)
def test_encode_matches_tiktoken(vocabulary, expected_ids, texts):
    assert encode(vocabulary, *texts) == [*map(expected_ids, texts)]


@pytest.mark.parametrize("length", [1, 2, 3, 4, 127, 128, 255, 256, 257, 5000])
def test_encode_matches_tiktoken_across_piece_lengths(vocabulary, expected_ids, length):
    texts = (
        "a" * length,
        generate_text(1, 2000).replace(" ", "")[:length],
        " " * length,
        "<|endoftext|>" + "=" * length,
    )
    assert encode(vocabulary, *texts) == [*map(expected_ids, texts)]


@pytest.mark.parametrize("repeats", [1, 200])
def test_merges_leftmost_pair_on_rank_tie(repeats):
    assert encode(ByteBpe({**BYTE_VOCAB, b"aa": 256}), "aa" * repeats + "a") == [
        [256] * repeats + [97]
    ]


def test_piece_in_vocabulary_is_encoded_without_merges():
    assert encode(ByteBpe({**BYTE_VOCAB, b"abc": 300}), "abc", "abcd") == [
        [300],
        [97, 98, 99, 100],
    ]


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, expected_ids):
    rows = [*make_edge_case_rows(), (8, "z" * 20_000)]
    encoded = encode_texts(documents(spark, rows), vocabulary)
    expected = Counter((doc_id, *expected_ids(text or "")) for doc_id, text in rows)
    assert (
        Counter(
            (row.doc_id, *row.token_ids[: row.n_tokens]) for row in encoded.collect()
        )
        == expected
    )
    assert bag(decode_tokens(encoded, vocabulary)) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_decode_skips_unknown_and_null_ids(spark, vocabulary, expected_ids):
    rows = [(1, None), (2, []), (3, [-1, *expected_ids("ok"), None, 10**6])]
    encoded = create_literal_df(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_by_key(decode_tokens(encoded, vocabulary)) == {
        1: b"",
        2: b"",
        3: b"ok",
    }


def test_round_trip_fails_only_for_invalid_utf8(spark, vocabulary):
    docs = spark.sql(
        "VALUES (1, 'fine'), (2, CAST(X'61FF' AS STRING)), (3, NULL) AS docs(doc_id, text)"
    )
    assert collect_by_key(
        verified_tokens(docs, vocabulary).select("doc_id", "round_trips")
    ) == {1: True, 2: False, 3: True}


def test_empty_input_returns_empty_output(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_round_trip_query_returns_token_and_text_digests(spark, data_dir, expected_ids):
    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = {
        doc_id: compute_digests(text or "")
        for doc_id, text in stored(data_dir, "documents", "doc_id", "text")
    }
    assert collect_by_key(queries.bpe_round_trip(spark, data_dir)) == expected
