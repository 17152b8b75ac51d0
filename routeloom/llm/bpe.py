"""Byte-level byte-pair encoding (BPE) and decoding from a given rank table.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent pair that forms the lowest-ranked token is
merged, leftmost first on ties, until no pair forms a token. A segment tree over the byte positions holds
that minimum at its root, and a merge updates three leaves, so a piece of n bytes costs O(n log n).
"""

import base64
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size

from routeloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    batch_slices,
)
from routeloom.llm.documents import decoded, apply_text_udf

# Pre-tokenization pattern of the 50k byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 2**21
_LEAVES_PER_BATCH = 2**17
_MAX_SHARED_TREE_WIDTH = 256


class ByteBpe:
    """Byte-level BPE tokenizer. Ranks are both merge priorities and token ids, and must cover all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        # Use max id + 1 as the "no token" sentinel, so it ranks after every valid pair.
        self._void = max(ranks.values()) + 1
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_id.get(rank) for rank in range(self._void)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            self._pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), self._void])

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one Base64 token and its rank per line. Only the driver needs access to the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as token ids. Pieces are deduplicated across the batch before merging."""
        pieces = pa.array(
            map(self._pattern.findall, decoded(texts)),
            pa.list_(pa.string()),
            size=len(texts),
        )
        dict_encoded = pieces.flatten().cast(pa.binary()).dictionary_encode()
        ids, piece_offsets = flatten_lists(
            self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(ids, piece_offsets[pieces.offsets.to_numpy()])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null lists are treated as empty and out-of-vocabulary ids are skipped."""
        ids, offsets = flatten_lists(token_ids)
        in_range = (ids >= 0) & (ids < self._void)
        tokens = self._tokens.take(
            pa.array(np.where(in_range, ids, 0).astype(np.int32), mask=~in_range)
        )
        data, token_offsets = flatten_bytes(tokens.fill_null(b""))
        return to_binary_array(data, token_offsets[offsets])

    def _pair(self, left, right):
        return left * (self._void + 1) + right

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(self._pair(left, right))]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Store each token at the position of its first byte. Pieces already in the vocabulary need no merging.
        tokens = np.full(len(data), self._void, np.int32)
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(self._void).to_numpy()
        in_vocab = piece_ids != self._void
        tokens[starts[in_vocab]] = piece_ids[in_vocab]
        widths = np.where(in_vocab, 0, 2 ** np.frexp(lengths)[1].astype(np.int64))
        for width in np.unique(widths[widths > 1]).tolist():
            piece_indices = np.flatnonzero(widths == width)
            for batch in batch_slices(widths[piece_indices], _LEAVES_PER_BATCH):
                valid_mask = np.arange(width) < lengths[piece_indices[batch], None]
                positions = concat_ranges(
                    starts[piece_indices[batch]], lengths[piece_indices[batch]]
                )
                rows = np.full(valid_mask.shape, self._void)
                rows[valid_mask] = self._byte_ids[data[positions]]
                merged = (
                    self._merge_all(rows)
                    if width <= _MAX_SHARED_TREE_WIDTH
                    else [*map(self._merge_one, rows)]
                )
                tokens[positions] = np.asarray(merged)[valid_mask]
        is_token = tokens != self._void
        return to_list_array(tokens[is_token], lengths_to_offsets(is_token)[offsets])

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build a segment tree per row, rooted at index 1. Leaves encode pair rank, with position as the tiebreaker.

        Rows are padded to a power of two and end in a sentinel, which is the neighbour of both ends of the piece.
        """
        width = level = rows.shape[1]
        trees = np.zeros((len(rows), 2 * width), np.int64)
        ranks = self._ranks_of(rows.ravel(), np.roll(rows, -1, axis=1).ravel())
        trees[:, width:] = ranks.reshape(rows.shape) * width + np.arange(width)
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_one(self, row: np.ndarray) -> list[int]:
        """Apply BPE merges to a single long piece."""
        width, sentinel = len(row), self._void
        tokens = row.tolist()
        tree = self._trees(row[None])[0].tolist()
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]
        while tree[1] < sentinel * width:
            rank, pos = divmod(tree[1], width)
            removed = next_pos[pos]
            tokens[pos], tokens[removed] = rank, sentinel
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for leaf in prev_pos[pos], pos, removed:
                node = width + leaf
                key = (
                    self._rank_by_pair.get(
                        self._pair(tokens[leaf], tokens[next_pos[leaf]]), sentinel
                    )
                    * width
                    + leaf
                )
                while node and tree[node] != key:
                    tree[node] = key
                    key, node = min(key, tree[node ^ 1]), node // 2
        return tokens

    def _merge_all(self, rows: np.ndarray) -> np.ndarray:
        """Apply vectorized BPE merges to a batch of short pieces, one merge per unfinished piece per iteration."""
        num_rows, width = rows.shape
        tokens = rows.ravel()
        trees = self._trees(rows).ravel()
        next_pos, prev_pos = (
            np.tile(np.roll(np.arange(width), shift), num_rows) for shift in (-1, 1)
        )
        starts = np.arange(num_rows) * width
        while len(starts := starts[trees[2 * starts + 1] < self._void * width]):
            tree_starts = 2 * starts
            rank, pos = np.divmod(trees[tree_starts + 1], width)
            left = prev_pos[starts + pos]
            removed = next_pos[starts + pos]
            right = next_pos[starts + removed]
            tokens[starts + pos], tokens[starts + removed] = rank, self._void
            next_pos[starts + pos], prev_pos[starts + right] = right, pos
            leaves = np.stack([left, pos, removed])
            new_ranks = self._ranks_of(tokens[starts + left], rank), self._ranks_of(
                rank, tokens[starts + right]
            )
            nodes = width + leaves
            trees[tree_starts + nodes] = (
                np.stack([*new_ranks, np.full(len(starts), self._void)]) * width
                + leaves
            )
            for _ in range(width.bit_length() - 1):
                left_child = tree_starts + (nodes & ~1)
                nodes >>= 1
                trees[tree_starts + nodes] = np.minimum(
                    trees[left_child], trees[left_child + 1]
                )
        return tokens.reshape(rows.shape)


def encode_texts(
    docs: DataFrame, vocabulary: ByteBpe, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize each document and return its id, ``n_tokens`` and ``token_ids``.

    Special-token strings are encoded as ordinary text, and null or empty text produces no tokens. Each row is
    encoded independently and in full, so null and duplicate ids pass through. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    token_ids = apply_text_udf(vocabulary.encode, text_col, "array<int>", _CHUNK_BYTES)
    encoded = docs.select(id_col, token_ids.alias("token_ids"))
    return encoded.select(
        id_col, size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


def decode_tokens(
    encoded: DataFrame,
    vocabulary: ByteBpe,
    id_col: str = "doc_id",
    tokens_col: str = "token_ids",
) -> DataFrame:
    """Return each row's id and ``decoded`` bytes, which may be invalid UTF-8 if the ids are a slice of a longer list.

    Null lists, null token ids and out-of-vocabulary ids produce no bytes.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in batch_slices(
                batch.value_lengths().fill_null(0).to_numpy(), _CHUNK_BYTES
            ):
                yield vocabulary.decode(batch[chunk])

    return encoded.select(
        id_col, arrow_udf(decode_batches, "binary")(tokens_col).alias("decoded")
    )


def round_trip(
    docs: DataFrame, vocabulary: ByteBpe, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass to audit a vocabulary. Edge cases are handled as in :func:`encode_texts`.

    Return each row's id, ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit) and ``decoded`` bytes.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = vocabulary.encode(texts)
        ids, offsets = flatten_lists(token_ids)
        fields = (
            pa.array(np.diff(offsets)),
            to_binary_array(ids.astype("<u4"), offsets),
            vocabulary.decode(token_ids),
        )
        return pa.StructArray.from_arrays(fields, ["n_tokens", "packed_ids", "decoded"])

    result = apply_text_udf(
        encode_and_decode,
        text_col,
        "n_tokens long, packed_ids binary, decoded binary",
        _CHUNK_BYTES,
    )
    return docs.select(id_col, result.alias("trip")).select(id_col, "trip.*")


def verified_tokens(
    docs: DataFrame, vocabulary: ByteBpe, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize as in :func:`encode_texts` and add ``round_trips``, true if the ids decode to the original bytes."""

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        token_ids = vocabulary.encode(texts)
        fields = (
            token_ids.value_lengths().cast(pa.int64()),
            token_ids,
            pc.equal(vocabulary.decode(token_ids), texts),
        )
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "token_ids", "round_trips"]
        )

    result_type = "n_tokens long, token_ids array<int>, round_trips boolean"
    result = apply_text_udf(encode_and_verify, text_col, result_type, _CHUNK_BYTES)
    return docs.select(id_col, result.alias("result")).select(id_col, "result.*")
