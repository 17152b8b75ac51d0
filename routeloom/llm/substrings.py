"""Remove long byte substrings that also occur in an earlier document, using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array would not fit in one task, and most of it would index text that occurs once. Instead:

1. Each distinct text, under its smallest id, is assigned to a *block* of a few megabytes and split into keyed pieces
   (see ``windows``). Later exact copies are handled separately, since all of their windows are duplicates.
2. Blocks send only the keys to *buckets*, which answer whether a key is shared or hot (has many distinct pieces).
   Pieces with hot keys are split and queried again. A piece whose key occurs once cannot be a duplicate.
3. Blocks send each distinct shared piece to its bucket. There the pieces of a key are concatenated into a short
   text, whose suffix array makes equal windows adjacent and so identifies the first document containing each.
4. Blocks merge the duplicate windows into spans and remove them.

Exact copies are detected by SHA-256. The shorter hashes are only used for routing; windows are compared by bytes.
A block sends a key a bounded number of times regardless of its frequency, so common passages do not skew buckets.
Messages between blocks and buckets stay packed (see ``messages``) regardless of how many blocks there are.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    when,
)

from routeloom.core.frames import build_struct, union_all
from routeloom.core.sizing import get_shuffle_partitions
from routeloom.core.storage import Workspace
from routeloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
    find_runs,
    batch_slices,
)
from routeloom.llm.documents import (
    KEY_COLUMNS,
    to_keyed_docs,
    original_id,
    to_utf8_bytes,
)
from routeloom.llm.messages import MESSAGE_SCHEMA, Channel
from routeloom.llm.suffix_array import build_suffix_arrays
from routeloom.llm.windows import MIN_WINDOW, Pieces, WindowedTexts, piece_spans

_RESULT_SCHEMA = "id long, rows long, n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"
_UNIQUE, _SHARED, _CROWDED = -1, 0, 1
_HOT_KEY_THRESHOLD = 16
_ROW_BYTES = 64
_SORT_BATCH_SIZE = 2**18
# A key query (_QUESTION) packs a bucket, 32 more key bits and a one-byte content hash into an integer.
# It is sent without the bucket. An answer stores the level and the hot-key flag in that last byte.
_KEY_BITS = 32
_QUESTION_BYTES = 5
_MAX_BUCKETS = 2**23
_QUESTION = f"{_QUESTION_BYTES}u1"
_ANSWER = "<i8"
_VERDICT = "<u4"


@dataclass(frozen=True)
class _ShuffleLayout:
    window: int
    blocks: int
    direct_blocks: int

    @property
    def buckets(self) -> int:
        return min(self.blocks, _MAX_BUCKETS)

    @property
    def spans(self) -> list[int]:
        return piece_spans(self.window)

    @property
    def width(self) -> int:
        return self.window + self.spans[0] - 1

    @property
    def record(self) -> np.dtype:
        """The dtype of a piece sent to its bucket. ``id`` is the first document in its block that contains it."""
        return np.dtype(
            [
                ("key", "<u4"),
                ("id", "<i8"),
                ("windows", "u1"),
                ("content", "u1", self.width),
            ]
        )

    def channel(self, row_type: np.dtype | str) -> Channel:
        """Return the channel for exchanging rows of ``row_type`` between blocks and buckets."""
        return Channel.among(self.blocks, row_type, self.direct_blocks)


def _deduplicate_pieces(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pieces in first-seen order, each with its smallest id, and each record's index into them."""
    rows = np.column_stack([records["windows"], records["content"]])
    contents = to_binary_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
    inverse = contents.dictionary_encode().indices.to_numpy()
    distinct = records[runs(np.maximum.accumulate(inverse))[0]]
    min_ids = distinct["id"].copy()
    np.minimum.at(min_ids, inverse, records["id"].copy())
    distinct["id"] = min_ids
    return distinct, inverse


class _Block:
    """A block's pieces after ``levels`` exchanges: ``shared`` pieces with their keys, and unresolved ``open`` ones."""

    def __init__(
        self,
        layout: _ShuffleLayout,
        levels: int,
        docs: pa.Table,
        answers: pa.Table | None,
    ):
        self.layout = layout
        self.number = docs["block"][0].as_py()
        self.docs = docs.sort_by([(name, "ascending") for name in KEY_COLUMNS])
        self.texts = WindowedTexts(*flatten_bytes(self.docs["text"]), layout.window)
        self.open = self.texts.pieces(layout.spans[0])
        self.shared: list[tuple[Pieces, np.ndarray]] = []
        answer_rows = layout.channel(_ANSWER).opened(answers)[0] if levels else None
        for level in range(levels):
            keys = self.keys(level)
            answer_indices = pc.index_in(keys << 7 | level, pa.array(answer_rows >> 1))
            state = (
                pa.array(answer_rows & 1)
                .take(answer_indices)
                .fill_null(_UNIQUE)
                .to_numpy()
            )
            self.shared.append(
                (self.open.take(state == _SHARED), keys[state == _SHARED])
            )
            if level + 1 < len(layout.spans):
                self.open = self.open.take(state == _CROWDED).split(
                    layout.spans[level + 1]
                )

    def keys(self, level: int) -> np.ndarray:
        """Return the keys of the unresolved pieces, with the bucket in the high bits."""
        hashes = self.texts.core_hashes(
            self.open, self.layout.spans[level]
        ) >> np.uint64(8)
        return hashes.astype(np.int64) % (self.layout.buckets << _KEY_BITS)

    def records(self) -> tuple[Pieces, np.ndarray, np.ndarray]:
        """Return the shared pieces sorted by key, with their buckets and records."""
        pieces = Pieces.joined([part for part, _ in self.shared])
        keys = np.concatenate([k for _, k in self.shared])
        order = np.argsort(keys, kind="stable")
        pieces, keys, records = (
            pieces.take(order),
            keys[order],
            np.empty(len(keys), self.layout.record),
        )
        records["key"], records["windows"] = keys.astype(np.uint32), pieces.windows
        records["id"] = self.docs["id"].to_numpy()[self.texts.text_of(pieces.start)]
        records["content"] = self.texts.contents(pieces, self.layout.width)
        return pieces, keys >> _KEY_BITS, records


def _send_key_queries(
    layout: _ShuffleLayout, level: int, docs: pa.Table, answers: pa.Table | None = None
) -> pa.Table:
    """Query each unresolved key once per distinct content (capped for hot keys), or twice if its only one repeats."""
    block = _Block(layout, level, docs, answers)
    content_hashes = (block.texts.content_hashes(block.open) >> np.uint64(56)).astype(
        np.int64
    )
    queries, occurrences = np.unique(
        block.keys(level) << 8 | content_hashes, return_counts=True
    )
    run_starts, variant_counts = runs(queries >> 8)
    send_counts = np.zeros(len(queries), np.int64)
    send_counts[
        concat_ranges(run_starts, np.minimum(variant_counts, _HOT_KEY_THRESHOLD + 1))
    ] = 1
    send_counts[run_starts] += (variant_counts == 1) & (occurrences[run_starts] > 1)
    queries = np.repeat(queries, send_counts).astype("<i8")
    rows = queries.view(np.uint8).reshape(-1, 8)[:, :_QUESTION_BYTES]
    return layout.channel(_QUESTION).packed(
        block.number, queries >> 8 * _QUESTION_BYTES, rows
    )


def _answer_key_queries(
    layout: _ShuffleLayout, level: int, messages: pa.Table
) -> pa.Table:
    """Report to each block which of its keys occur more than once, and which of those are hot."""
    rows, block_ids = layout.channel(_QUESTION).opened(messages)
    queries = np.pad(rows, ((0, 0), (0, 8 - _QUESTION_BYTES))).view("<i8").ravel()
    order = np.argsort(queries)
    sorted_queries = queries[order]
    run_starts, counts = runs(sorted_queries >> 8)
    variant_counts = np.add.reduceat(
        np.diff(sorted_queries, prepend=-1) != 0, run_starts
    )
    is_hot = (variant_counts > _HOT_KEY_THRESHOLD) & (level + 1 < len(layout.spans))
    states = np.empty(len(order), np.int8)
    states[order] = np.repeat(
        np.select([is_hot, counts > 1], [_CROWDED, _SHARED], _UNIQUE), counts
    )
    needs_answer = states != _UNIQUE
    bucket = messages["receiver"][0].as_py()
    answers = (
        (bucket << _KEY_BITS | queries[needs_answer] >> 8) << 8
        | level << 1
        | states[needs_answer]
    )
    return layout.channel(_ANSWER).packed(
        bucket, block_ids[needs_answer], answers.astype(_ANSWER)
    )


def _send_pieces(layout: _ShuffleLayout, docs: pa.Table, answers: pa.Table) -> pa.Table:
    block = _Block(layout, len(layout.spans), docs, answers)
    _, buckets, records = block.records()
    distinct, inverse = _deduplicate_pieces(records)
    target_buckets = np.empty(len(distinct), np.int64)
    target_buckets[inverse] = buckets
    return layout.channel(layout.record).packed(block.number, target_buckets, distinct)


def _min_id_per_window(pieces: np.ndarray, window: int) -> np.ndarray:
    """Return the smallest id of any piece containing each window. ``pieces`` must be distinct and grouped by key."""
    n_windows = pieces["windows"].astype(np.int64)
    lengths = n_windows + window - 1
    data = pieces["content"][np.arange(pieces["content"].shape[1]) < lengths[:, None]]
    offset_to_window = np.full(len(data), -1)
    offset_to_window[concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)] = (
        np.arange(n_windows.sum())
    )

    suffixes = build_suffix_arrays(
        data, np.add.reduceat(lengths, runs(pieces["key"])[0])
    )
    suffixes = suffixes[offset_to_window[suffixes] >= 0]
    run_starts, counts = runs(
        sliding_window_view(data, window)[suffixes].view(f"S{window}").ravel()
    )
    doc_ids = np.repeat(pieces["id"], n_windows)
    window_indices = offset_to_window[suffixes]
    doc_ids[window_indices] = np.repeat(
        np.minimum.reduceat(doc_ids[window_indices], run_starts), counts
    )
    return doc_ids


def _flag_duplicate_windows(layout: _ShuffleLayout, messages: pa.Table) -> pa.Table:
    """Return a bitmask per received piece, in the same order, of the windows that occur in an earlier document."""
    records, block_ids = layout.channel(layout.record).opened(messages)
    distinct, inverse = _deduplicate_pieces(records)
    # Batch keys by piece count so that texts of similar length are suffix-sorted together. Skip keys with a single
    # piece: its windows are all distinct, since each has the core at a different offset.
    order = np.argsort(distinct["key"])
    run_starts, counts = runs(distinct["key"][order])
    by_size = np.argsort(counts)[np.count_nonzero(counts == 1) :]
    run_starts = run_starts[by_size]
    counts = counts[by_size]
    dup_masks = np.zeros(len(distinct), np.int64)
    for batch in batch_slices(counts * layout.width, _SORT_BATCH_SIZE):
        indices = order[concat_ranges(run_starts[batch], counts[batch])]
        pieces = distinct[indices]
        n_windows = pieces["windows"].astype(np.int64)
        is_dup = _min_id_per_window(pieces, layout.window) < np.repeat(
            pieces["id"], n_windows
        )
        dup_masks[indices] = np.add.reduceat(
            is_dup << concat_ranges(0 * n_windows, n_windows),
            lengths_to_offsets(n_windows)[:-1],
        )
    record_masks = _propagate_duplicate_flags(records, distinct, inverse, dup_masks)
    return layout.channel(_VERDICT).packed(
        messages["receiver"][0].as_py(), block_ids, record_masks.astype(_VERDICT)
    )


def _propagate_duplicate_flags(
    records: np.ndarray,
    distinct: np.ndarray,
    inverse: np.ndarray,
    dup_masks: np.ndarray,
) -> np.ndarray:
    """Return each record's duplicate mask: that of its distinct piece if their ids match, otherwise all windows."""
    full_masks = (1 << records["windows"].astype(np.int64)) - 1
    return np.where(
        records["id"] == distinct["id"][inverse], dup_masks[inverse], full_masks
    )


def _merge_duplicate_spans(
    texts: WindowedTexts, pieces: Pieces, dup_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge duplicate windows into maximal byte spans within each text, and return their starts and ends."""
    order = np.flatnonzero(dup_masks)
    order = order[np.argsort(pieces.start[order])]
    # Any two windows of a piece overlap, so its lowest and highest set bits determine the span to remove.
    low_bit, high_bit = (
        np.frexp(bits[order])[1] - 1 for bits in (dup_masks & -dup_masks, dup_masks)
    )
    starts = pieces.start[order] + low_bit
    ends = pieces.start[order] + high_bit + texts.window
    text_ids = texts.text_of(starts)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    run_starts, counts = find_runs(is_run_start)
    return starts[run_starts], ends[run_starts + counts - 1]


def _remove_duplicate_windows(
    layout: _ShuffleLayout, docs: pa.Table, messages: pa.Table
) -> pa.Table:
    """Remove a block's duplicate windows. In bucket order, the received masks align with the pieces it sent."""
    answers = messages.filter(messages["is_verdict"].is_null())
    dup_masks, _ = layout.channel(_VERDICT).opened(
        messages.filter(messages["is_verdict"])
    )
    block = _Block(layout, len(layout.spans), docs, answers)
    texts, (pieces, _, records) = block.texts, block.records()
    starts, ends = _merge_duplicate_spans(
        texts,
        pieces,
        _propagate_duplicate_flags(records, *_deduplicate_pieces(records), dup_masks),
    )

    span_offsets = np.searchsorted(starts, texts.offsets)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    kept_bytes = texts.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    text_starts = texts.offsets[texts.text_of(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "id": block.docs["id"],
            "rows": block.docs["rows"],
            "n_bytes": np.diff(texts.offsets),
            "removed_spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                kept_bytes,
                texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def _repartition_round_robin(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Assign numbered groups to partitions round-robin. Hash partitioning a few large groups would cause skew."""
    return df.repartitionById(min(num_groups, get_shuffle_partitions(df)), group_col)


def _assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with ``block``, ``rows`` (row count) and ``is_original`` columns, and the block count."""
    size = F.sum(length("text") + _ROW_BYTES).alias("size")
    originals = (
        texts.groupBy("digest", sha2("text", 256))
        .agg(F.min("id").alias("id"), size)
        .select(*KEY_COLUMNS, "size")
    )
    originals, total_bytes = Workspace(texts.sparkSession, "originals").save_measured(
        originals, F.sum("size")
    )
    num_blocks = max(
        math.ceil((total_bytes or 0) / block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    # All later stages reuse this single shuffle of the texts. A row with null text marks an original.
    marked = union_all([texts, originals.select(*KEY_COLUMNS)])
    partitioned = _repartition_round_robin(
        marked.withColumn("block", pmod(F.hash(*KEY_COLUMNS), lit(num_blocks))),
        "block",
        num_blocks,
    )
    text = first("text", ignorenulls=True)
    is_original = bool_or(isnull("text"))
    blocks = partitioned.groupBy("block", *KEY_COLUMNS).agg(
        text, count("text"), is_original
    )
    return blocks.toDF("block", *KEY_COLUMNS, "text", "rows", "is_original"), num_blocks


def _build_dedup_plan(blocks: DataFrame, layout: _ShuffleLayout) -> DataFrame:
    """Build a single query plan for all exchanges between blocks and buckets."""

    def apply_per_block(
        func, messages: list[DataFrame], schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        by_block = blocks.toDF(*blocks.columns).groupBy("block")
        if not messages:
            return by_block.applyInArrow(lambda table: func(table), schema)
        cogrouped = by_block.cogroup(
            _repartition_round_robin(
                union_all(messages), "receiver", layout.blocks
            ).groupBy("receiver")
        )
        return cogrouped.applyInArrow(
            lambda table, received: func(table, received), schema
        )

    def apply_per_bucket(
        func, messages: DataFrame, row_type: np.dtype | str, reply_type: str
    ) -> DataFrame:
        by_bucket = _repartition_round_robin(
            layout.channel(row_type).relayed(messages), "receiver", layout.buckets
        ).groupBy("receiver")
        replies = by_bucket.applyInArrow(
            lambda received: func(received), MESSAGE_SCHEMA
        )
        # End with a shuffle so that later stages can reuse the replies without recomputing them.
        return _repartition_round_robin(
            layout.channel(reply_type).relayed(replies), "receiver", layout.blocks
        )

    answers = []
    for level in range(len(layout.spans)):
        queries = apply_per_block(partial(_send_key_queries, layout, level), answers)
        answers.append(
            apply_per_bucket(
                partial(_answer_key_queries, layout, level), queries, _QUESTION, _ANSWER
            )
        )
    pieces = apply_per_block(partial(_send_pieces, layout), answers)
    dup_masks = apply_per_bucket(
        partial(_flag_duplicate_windows, layout), pieces, layout.record, _VERDICT
    )
    return apply_per_block(
        partial(_remove_duplicate_windows, layout),
        [*answers, dup_masks.withColumn("is_verdict", lit(True))],
        _RESULT_SCHEMA,
    )


def _dedup_later_copies(copies: DataFrame, window: int) -> DataFrame:
    size = length("text").cast("long")
    full_span = array(build_struct(start=lit(0).cast("long"), end=size))
    spans = when(size < window, array()).otherwise(full_span)
    kept_bytes = when(size < window, col("text"))
    return copies.select("id", "rows", size, spans, coalesce(kept_bytes, lit(b"")))


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 2**22,
    id_col: str = "doc_id",
    text_col: str = "text",
    direct_blocks: int = 2**13,
) -> DataFrame:
    """Remove duplicate substrings and return each row's id, ``n_bytes``, ``removed_spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a
    smaller id. Matching uses the original input, and repeats within one document are kept. Spans are maximal byte
    ranges from ``start`` to ``end`` (exclusive) and may split a multi-byte character. ``block_bytes`` sets how much
    text a task holds at once. With more than ``direct_blocks`` blocks, each exchange uses two shuffles to avoid
    many small messages. Neither setting affects the result.

    Null text is treated as empty. Null ids sort last, and rows that share an id are not deduplicated against each
    other. Other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"Repeats must be at least {MIN_WINDOW} bytes long")
    texts = to_keyed_docs(docs, id_col, text_col).select(
        *KEY_COLUMNS, to_utf8_bytes("text").alias("text")
    )
    blocks, num_blocks = _assign_blocks(texts, block_bytes)
    originals = _build_dedup_plan(
        blocks.filter("is_original"),
        _ShuffleLayout(min_bytes, num_blocks, direct_blocks),
    )
    result = originals.union(
        _dedup_later_copies(blocks.filter(~col("is_original")), min_bytes)
    )
    exploded = result.withColumn("copy", explode(sequence(lit(1), "rows")))
    return exploded.select(
        original_id().alias(id_col), "n_bytes", "removed_spans", "kept"
    )
