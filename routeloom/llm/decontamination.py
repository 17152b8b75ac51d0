"""Detect benchmark contamination in training documents with built-in Spark functions, allowing word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words at the set bits of a mask and ignores the rest. The masks
are chosen so that, wherever the substitutions in a passage fall, at least one mask placement avoids them all.
Matching seeds produce candidates, which are verified by comparing the surrounding words.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    concat_ws,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    when,
    xxhash64,
)

from routeloom.core.frames import with_columns_evaluated_once, union_all
from routeloom.core.joins import lookup_join
from routeloom.core.storage import Workspace
from routeloom.llm.documents import KEY_COLUMNS, to_keyed_docs, original_id

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Broadcast memory per seed: the hash alone, and with its context words (excluding their text bytes).
_SEED_BYTES, _CONTEXT_BYTES = 16, 512


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    Masks that could miss such an overlap are rejected. ``broadcast_limit`` is the number of benchmark
    seeds held in memory at once; a larger benchmark takes several passes over the documents.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")
    broadcast_limit: int = 4_000_000

    def __post_init__(self):
        if (
            len({len(mask) for mask in self.masks}) != 1
            or not self.span <= self.window <= 31
        ):
            raise ValueError(
                "The masks must be equally long and fit in a window of at most 31 words"
            )
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"These masks miss some windows with {self.substitutions} substitutions"
            )

    @property
    def span(self) -> int:
        """The mask length in words."""
        return len(self.masks[0])

    @property
    def context(self) -> range:
        """The positions, relative to a seed, of all words that can share a window with it."""
        return range(self.span - self.window, self.window)

    def tolerance(self, num_words: int) -> int:
        """Return how many substitutions the masks always tolerate in ``num_words`` words, up to ``substitutions``."""
        shifts = range(num_words - self.span + 1)
        placements = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in shifts
        ]

        def is_tolerated(count: int) -> bool:
            return all(
                any(placement.isdisjoint(mismatches) for placement in placements)
                for mismatches in combinations(range(num_words), count)
            )

        return max(
            filter(is_tolerated, range(min(self.substitutions, num_words) + 1)),
            default=0,
        )


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Split ``text`` into ``words`` and emit one ``seed`` row per mask and word position (``at``)."""
    words, pos = col("words"), col("at")
    last_start = size(words) - seeds.span
    hashes = [
        xxhash64(
            lit(mask), *(words[pos + offset] for offset in _set_bit_positions(mask))
        )
        for mask in seeds.masks
    ]
    tokenized = texts.withColumn(
        "words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    ).drop("text")
    with_positions = tokenized.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return with_positions.withColumn("seed", explode(array(*hashes)))


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the words around a seed, with nulls for out-of-bounds positions."""
    return array(*(get("words", col("at") + offset) for offset in seeds.context))


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each benchmark item's seeds with their position, context and the item's window ``width``."""
    width = least(size("words"), lit(seeds.window))
    return _explode_seeds(benchmark.select("item_id", "text").distinct(), seeds).select(
        "seed",
        "item_id",
        col("at").alias("item_at"),
        (size("words") - width + 1).alias("item_windows"),
        _seed_context(seeds).alias("item_context"),
        width.alias("width"),
    )


def _find_candidates(
    docs: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join document and benchmark seeds, keeping both contexts. Document seeds are filtered before any shuffle."""
    metrics = array(
        F.count("*"),
        F.sum(octet_length(concat_ws("", "item_context")) + _CONTEXT_BYTES),
    )
    item_seeds, (num_seeds, size_bytes) = Workspace(
        docs.sparkSession, "seeds"
    ).save_measured(item_seeds, metrics)
    num_passes = max(1, math.ceil(num_seeds / seeds.broadcast_limit))
    seed_shards = (
        item_seeds.select("seed").filter(pmod("seed", lit(num_passes)) == i)
        for i in range(num_passes)
    )
    hits = union_all(
        _explode_seeds(docs.select(*KEY_COLUMNS, "text"), seeds)
        .join(broadcast(shard.distinct()), "seed", "left_semi")
        .select("seed", *KEY_COLUMNS, "at", _seed_context(seeds).alias("context"))
        for shard in seed_shards
    )
    if (size_bytes or 0) <= seeds.broadcast_limit * _SEED_BYTES:
        return hits.join(broadcast(item_seeds), "seed")
    return lookup_join(
        Workspace(docs.sparkSession, "seed-hits").save(hits), item_seeds, "seed"
    )


def _verified(candidates: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return candidate windows that fit in both texts and are within tolerance, with ``offset`` and ``substitutions``."""

    def pack_bits(flags: list[Column]) -> Column:
        return sum(
            flag.eqNullSafe(True).cast("long") * 2**pos
            for pos, flag in enumerate(flags)
        )

    matches = [
        col("context")[pos] == col("item_context")[pos]
        for pos in range(len(seeds.context))
    ]
    compared = with_columns_evaluated_once(
        candidates,
        differing=pack_bits([~m for m in matches]),
        outside=pack_bits([m.isNull() for m in matches]),
    )
    windows = compared.withColumn(
        "shift", explode(lit([*range(seeds.window - seeds.span + 1)]))
    )
    window_mask = expr("shiftleft(shiftleft(1L, width) - 1, shift)")
    substitutions = bit_count(col("differing").bitwiseAND(window_mask))
    tolerance = lit(
        [seeds.tolerance(num_words) for num_words in range(seeds.window + 1)]
    )[col("width")]
    matched_windows = windows.filter(
        (col("outside").bitwiseAND(window_mask) == 0) & (substitutions <= tolerance)
    )
    return matched_windows.withColumns(
        {"offset": col("shift") + seeds.context.start, "substitutions": substitutions}
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per overlapping document and ``benchmark`` item (``item_id``, ``text``), omitting clean documents.

    Each row has both ids, the zero-based ``first_word`` and ``last_word`` of the overlaps in the document, their
    minimum ``substitutions``, and ``item_share``, the fraction of the item's windows that matched.
    Words are lowercased runs of letters and digits. Items shorter than a window must match over their full length,
    within the masks' tolerance for that length. Items shorter than a mask would match by chance and are ignored.

    Null and empty texts never match, and null ids are reported as null. Rows that share an id are aggregated
    together. Other columns are ignored, and the result is empty if either input is empty.
    """
    windows = _verified(
        _find_candidates(
            to_keyed_docs(docs, id_col, text_col),
            _build_benchmark_seeds(benchmark, seeds),
            seeds,
        ),
        seeds,
    )
    doc_start, item_start = (
        (col(pos_col) + col("offset")).cast("long") for pos_col in ("at", "item_at")
    )
    return windows.groupBy(original_id().alias(id_col), "item_id").agg(
        F.min(doc_start).alias("first_word"),
        F.max(doc_start + col("width") - 1).alias("last_word"),
        F.min("substitutions").alias("substitutions"),
        (count_distinct(item_start) / F.max("item_windows")).alias("item_share"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose own text overlaps the benchmark, as defined by :func:`find_overlaps`. All columns are kept.

    Passages shared by many items, such as instructions, are deduplicated so each is compared with a document once.
    """
    docs = to_keyed_docs(docs, id_col, text_col)
    passages = (
        _build_benchmark_seeds(benchmark, seeds)
        .select("seed", "item_context", "width")
        .distinct()
    )
    contaminated = (
        _verified(_find_candidates(docs, passages, seeds), seeds)
        .select(*KEY_COLUMNS)
        .distinct()
    )
    # Materialize the contaminated keys so the planner knows they are small and can avoid shuffling the texts.
    return docs.join(
        Workspace(docs.sparkSession, "contaminated").save(contaminated),
        KEY_COLUMNS,
        "left_anti",
    ).select("row.*")
