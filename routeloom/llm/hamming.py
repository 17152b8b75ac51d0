"""Link 64-bit codes within a Hamming distance, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions with thresholds that sum to ``max_distance - m + 1``, where -1 excludes a
partition. Two codes within the distance are then within the threshold in at least one partition. Dynamic programming
over estimated candidate counts picks the lowest-cost thresholds for each code. Each code probes the values within
its thresholds, and the candidates are verified on all bits. The estimates affect performance, not correctness.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, xxhash64

from routeloom.core.frames import union_all
from routeloom.core.joins import lookup_join
from routeloom.core.storage import Workspace
from routeloom.llm.arrays import concat_ranges, runs, batch_slices

_BITS = 64
_HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_ROWS_PER_CELL = 2**17
_PAIRS_PER_BATCH = 2**20


def _to_bit_matrix(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, _BITS
    )


def _to_bitmask(bits) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(2**63) if bit == 63 else 2 ** int(bit) for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _sum_bit_statistic(codes: DataFrame, statistic_fn) -> np.ndarray:
    """Sum a fixed-length bit statistic over all codes. ``codes`` must not be empty."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistic_fn(_to_bit_matrix(batch["code"].to_numpy())) for batch in batches
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"at": np.arange(total.size), "sum": total.ravel().astype(np.int64)}
            )

    sums = (
        codes.mapInArrow(compute_partial_sums, "at long, sum long")
        .groupBy("at")
        .sum("sum")
    )
    return sums.toArrow().sort_by("at")[1].to_numpy()


def partition_count(num_codes: int, max_distance: int) -> int:
    """Return the lowest-cost bit partition count for uniform codes. More codes need fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        num_probes = sum(
            _hamming_ball_size(_BITS // count, (max_distance - i) // count)
            for i in range(count)
        )
        return num_probes * (_PROBE_COST + num_codes / 2 ** (_BITS // count))

    return min(range(1, max_distance + 2), key=estimate_cost)


def partition_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Group correlated bits into equal-width partitions, given the fraction of codes with each pair of bits set."""
    means = cooccurrence.diagonal()
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(_BITS)), []
    for remaining in range(num_partitions, 0, -1):
        width = len(unassigned) // remaining
        bits = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits)].sum(axis=1).argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost valid thresholds as ``[partition, code]``, given ``costs[partition, threshold + 1, code]``."""
    _, num_options, num_codes = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = np.full((num_options, num_options, num_codes), np.inf)
        for allocation in range(num_options):
            totals[allocation:, allocation] = (
                min_costs[: num_options - allocation] + cost[allocation]
            )
        choices.append(totals.argmin(axis=1))
        min_costs = totals.min(axis=1)
    remaining = np.full(num_codes, num_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_codes)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _split_bit_fields(bits: list[int]) -> list[np.ndarray]:
    """Split a partition's bits into fields small enough for an exact histogram."""
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _field_values(matrix: np.ndarray, field: np.ndarray) -> np.ndarray:
    return matrix[:, field] @ (1 << np.arange(len(field)))


@dataclass(frozen=True)
class Prober:
    """Generates index entries and probes from the bit partitions and their per-field histograms over all codes."""

    partitions: list[list[int]]
    histograms: np.ndarray
    max_distance: int

    @staticmethod
    def fit(codes: DataFrame, num_codes: int, max_distance: int) -> "Prober":
        """Partition the bits and build a histogram for each field, using all ``num_codes`` rows of ``codes``."""
        cooccurrence = (
            _sum_bit_statistic(codes, lambda bits: bits.T.astype(float) @ bits).reshape(
                _BITS, _BITS
            )
            / num_codes
        )
        partitions = partition_correlated_bits(
            cooccurrence, partition_count(num_codes, max_distance)
        )
        fields = [field for bits in partitions for field in _split_bit_fields(bits)]

        def compute_histograms(matrix: np.ndarray) -> np.ndarray:
            values = (_field_values(matrix, field) for field in fields)
            return np.stack(
                [np.bincount(value, minlength=2**_HISTOGRAM_BITS) for value in values]
            )

        return Prober(
            partitions,
            _sum_bit_statistic(codes, compute_histograms).reshape(len(fields), -1),
            max_distance,
        )

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds for each code, indexed as ``[partition, code]``."""
        return allocate_thresholds(self._costs(_to_bit_matrix(codes)))

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an index entry (which may also act as a probe) and bit-flipped probes for each code and partition."""
        for batch in batches:
            codes = batch["code"].to_numpy()
            for bits, thresholds in zip(self.partitions, self.thresholds(codes)):
                for distance in range(max(thresholds.max(initial=0), 0) + 1):
                    flip_masks = np.array(
                        [*map(_to_bitmask, combinations(bits, distance))], np.int64
                    )
                    selected = np.flatnonzero(np.maximum(thresholds, 0) >= distance)
                    for chunk in batch_slices(
                        np.full(len(selected), len(flip_masks)), _PAIRS_PER_BATCH
                    ):
                        code_indices = np.repeat(selected[chunk], len(flip_masks))
                        values = (codes[selected[chunk], None] ^ flip_masks).ravel()
                        columns = (
                            np.full(len(code_indices), _to_bitmask(bits)),
                            values,
                            codes[code_indices],
                            thresholds[code_indices] >= 0,
                        )
                        yield pa.record_batch(
                            list(columns), ["mask", "value", "code", "probes"]
                        )

    def _costs(self, matrix: np.ndarray) -> np.ndarray:
        """Estimate the candidate and probe cost of each threshold, assuming a partition's fields are independent."""
        distances = range(self.max_distance + 1)
        histograms = iter(self.histograms)
        costs = []
        for bits in self.partitions:
            expected = np.zeros((len(distances), len(matrix)))
            expected[0] = self.histograms[0].sum()
            for field, histogram in zip(_split_bit_fields(bits), histograms):
                values = np.arange(2 ** len(field))
                flips_by_distance = (
                    values[np.bitwise_count(values) == distance]
                    for distance in distances
                )
                probs = (
                    np.stack(
                        [
                            histogram[values[:, None] ^ flips].sum(axis=1)
                            for flips in flips_by_distance
                        ]
                    )
                    / histogram.sum()
                )
                code_probs = probs[:, _field_values(matrix, field)]
                expected = np.stack(
                    [
                        (expected[: total + 1] * code_probs[total::-1]).sum(axis=0)
                        for total in distances
                    ]
                )
            probe_costs = np.array(
                [
                    [_PROBE_COST * _hamming_ball_size(len(bits), radius)]
                    for radius in distances
                ],
                float,
            )
            costs.append(
                np.vstack(
                    [np.zeros(len(matrix)), expected.cumsum(axis=0) + probe_costs]
                )
            )
        return np.stack(costs)


def _extend_mask(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` with each of ``max_distance + 1`` groups of unmasked bits.

    Codes within ``max_distance`` match exactly on at least one group.
    """
    free_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    return [
        mask | _to_bitmask(bits) for bits in np.array_split(free_bits, max_distance + 1)
    ]


def _key() -> Column:
    return col("value").bitwiseAND(col("mask"))


def _split_oversized_buckets(
    rows: DataFrame,
    masks: list[int],
    max_distance: int,
    max_bucket_rows: int,
    workspace: Workspace,
) -> tuple[DataFrame, int]:
    """Repeatedly split buckets larger than ``max_bucket_rows``, and return the rows and a cumulative row count.

    Splitting uses the basic pigeonhole principle, so no edges are lost. It stops, at the latest, when a mask
    leaves too few free bits for the number of codes in a bucket to exceed the limit.
    """
    bounded_dfs, total_rows = [], 0
    while True:
        rows, num_rows = workspace.save_counted(rows)
        rows = rows.withColumn("key", _key())
        total_rows = total_rows + num_rows
        extended_masks = {
            mask: _extend_mask(mask, max_distance)
            for mask in masks
            if 2 ** (num_free_bits := (~mask % 2**_BITS).bit_count()) > max_bucket_rows
            and num_free_bits > max_distance
        }
        bucket_sizes = (
            rows.filter(col("mask").isin(list(extended_masks)))
            .groupBy("mask", "key")
            .count()
        )
        oversized, num_oversized = workspace.save_counted(
            bucket_sizes.filter(col("count") > max_bucket_rows).drop("count")
        )
        if not num_oversized:
            return union_all([*bounded_dfs, rows]), total_rows
        bounded_dfs.append(lookup_join(rows, oversized, ["mask", "key"], "left_anti"))
        map_entries = (
            f"{mask}L, array({', '.join(f'{new_mask}L' for new_mask in new_masks)})"
            for mask, new_masks in extended_masks.items()
        )
        new_mask_col = explode(expr(f"map({', '.join(map_entries)})[mask]")).alias(
            "mask"
        )
        rows = lookup_join(rows, oversized, ["mask", "key"], "left_semi").select(
            new_mask_col, "value", "code", "probes"
        )
        masks = [mask for new_masks in extended_masks.values() for mask in new_masks]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the edges in place. On entry and exit, each node points directly to its set's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _verify_candidates(cell: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the index entries in its bucket and return a spanning forest of the matching codes."""
    cell = cell.sort_by([("mask", "ascending"), ("key", "ascending")])
    mask, key, value, code, is_probe = (
        cell[name].to_numpy() for name in ("mask", "key", "value", "code", "probes")
    )
    starts, sizes = runs(mask, key)
    entry_rows = np.flatnonzero(value == code)
    probe_rows = np.flatnonzero(is_probe)
    begin, end = (
        np.repeat(np.searchsorted(entry_rows, bounds), sizes)[probe_rows]
        for bounds in (starts, starts + sizes)
    )
    codes, node_ids = np.unique(code, return_inverse=True)
    roots = np.arange(len(codes))
    num_candidates = end - begin
    for chunk in batch_slices(num_candidates, _PAIRS_PER_BATCH):
        left = np.repeat(probe_rows[chunk], num_candidates[chunk])
        right = entry_rows[concat_ranges(begin[chunk], num_candidates[chunk])]
        is_match = (
            np.bitwise_count((code[left] ^ code[right]).view(np.uint64)) <= max_distance
        )
        _union_sets(roots, node_ids[left[is_match]], node_ids[right[is_match]])
    non_root = roots != np.arange(len(codes))
    return pa.table({"source": codes[non_root], "dest": codes[roots[non_root]]})


def find_spanning_edges(
    codes: DataFrame,
    max_distance: int,
    workspace: Workspace,
    max_bucket_rows: int = 2048,
) -> DataFrame:
    """Return edges (``source``, ``dest``) with the same connected components as all pairs within ``max_distance``.

    ``codes`` must be a materialized table of distinct, non-null ``code`` values. No task compares more than about
    ``max_bucket_rows`` codes pairwise, and the edge count never exceeds the number of index entries and probes.
    """
    if not 0 <= max_distance < _BITS // 4:
        raise ValueError(f"The distance must be from 0 to {_BITS // 4 - 1} bits")
    if not (num_codes := codes.count()):
        return codes.select(col("code").alias("source"), col("code").alias("dest"))
    prober = Prober.fit(codes, num_codes, max_distance)
    rows = codes.mapInArrow(
        prober.rows, "mask long, value long, code long, probes boolean"
    )
    rows, total_rows = _split_oversized_buckets(
        rows,
        [*map(_to_bitmask, prober.partitions)],
        max_distance,
        max_bucket_rows,
        workspace,
    )
    num_cells = max(
        math.ceil(total_rows / _ROWS_PER_CELL),
        4 * codes.sparkSession.sparkContext.defaultParallelism,
    )
    by_cell = rows.withColumn(
        "cell", pmod(xxhash64("mask", "key"), lit(num_cells))
    ).groupBy("cell")
    return by_cell.applyInArrow(
        lambda cell: _verify_candidates(cell, max_distance), "source long, dest long"
    )
