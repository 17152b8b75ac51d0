"""Split texts into pieces so that identical byte windows always fall in pieces with the same key.

Every window has a core: a substring whose position depends only on the window's content (a minimiser; Roberts
et al., 2004). Consecutive windows that share a core form a piece, keyed by the hash of that core. When too many
distinct pieces share a core, for example at the boundary of a common passage, they are split into pieces with
longer cores, and ultimately into single windows.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from routeloom.llm.arrays import concat_ranges, runs

MIN_WINDOW = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_WINDOWS_PER_BATCH = 2**16


def piece_spans(window_size: int) -> list[int]:
    """Return the maximum number of windows per piece at each split level."""
    return [span for span in (25, 5, 1) if 2 * span <= window_size]


class Pieces(NamedTuple):
    """Parallel arrays holding each piece's start offset, window count and core offset."""

    start: np.ndarray
    windows: np.ndarray
    core: np.ndarray

    def take(self, indexer: np.ndarray) -> "Pieces":
        """Select pieces by integer indices or a boolean mask."""
        return Pieces(*(column[indexer] for column in self))

    def split(self, span: int) -> "Pieces":
        """Group windows by distance from the core, ``span`` at a time. Each group's shared bytes become its core."""
        last_start = self.start + self.windows - 1
        min_group = (self.core - last_start) // span
        max_group = (self.core - self.start) // span
        group_counts = max_group - min_group + 1
        core = (
            np.repeat(self.core, group_counts)
            - concat_ranges(min_group, group_counts) * span
        )
        start = np.maximum(np.repeat(self.start, group_counts), core - span + 1)
        return Pieces(
            start,
            np.minimum(np.repeat(last_start, group_counts), core) - start + 1,
            core,
        )

    @staticmethod
    def joined(batches: list["Pieces"]) -> "Pieces":
        """Concatenate batches of pieces."""
        return Pieces(*map(np.concatenate, zip(np.zeros((3, 0), np.int64), *batches)))


class WindowedTexts:
    """Sliding byte windows over concatenated texts. Windows never cross a text boundary."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window_size: int):
        self.data = data
        self.offsets = offsets
        self.window = window_size
        self._padded = np.concatenate([data, np.zeros(2 * window_size, np.uint8)])
        self._eight_bytes = np.ndarray(
            len(self._padded) - 7, "<u8", self._padded, strides=1
        )

    def pieces(self, span: int) -> Pieces:
        """Group all windows into pieces of at most ``span`` consecutive windows that share a minimiser."""
        tail_lengths = np.minimum(np.diff(self.offsets), self.window - 1)
        is_window_start = np.ones(len(self.data), bool)
        is_window_start[
            concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)
        ] = False
        positions = np.arange(_WINDOWS_PER_BATCH + span, dtype=np.uint64)
        batches = []
        for base in range(0, len(self.data), _WINDOWS_PER_BATCH):
            minimisers = (
                self._eight_bytes[base : base + _WINDOWS_PER_BATCH + span]
                * _HASH_MULTIPLIER
                & ~_LOW_32_BITS_MASK
            )
            minimisers |= positions[: len(minimisers)]
            covered_span = 1
            while step := min(covered_span, span - covered_span):
                minimisers = np.minimum(minimisers[:-step], minimisers[step:])
                covered_span = covered_span + step
            starts = np.flatnonzero(is_window_start[base : base + _WINDOWS_PER_BATCH])
            run_starts, run_lengths = runs(minimisers[starts])
            starts = starts[run_starts]
            batches.append(
                Pieces(
                    base + starts,
                    run_lengths,
                    base + (minimisers[starts] & _LOW_32_BITS_MASK).astype(np.int64),
                )
            )
        return Pieces.joined(batches)

    def core_hashes(self, pieces: Pieces, span: int) -> np.ndarray:
        """Hash each piece's core: the bytes shared by all of its windows at this split level."""
        return self._hashes(
            pieces.core, self.window - span + 1, np.zeros(len(pieces.core), np.uint64)
        )

    def content_hashes(self, pieces: Pieces) -> np.ndarray:
        """Hash each piece's content using its first and last windows, which together cover all of its bytes."""
        first_window_hashes = self._hashes(
            pieces.start, self.window, pieces.windows.astype(np.uint64)
        )
        return self._hashes(
            pieces.start + pieces.windows - 1, self.window, first_window_hashes
        )

    def contents(self, pieces: Pieces, width: int) -> np.ndarray:
        """Return the bytes of each piece as a row, zero-padded to ``width``."""
        rows = sliding_window_view(self._padded, width)[pieces.start]
        rows[:, self.window :] *= (
            np.arange(1, width - self.window + 1) < pieces.windows[:, None]
        )
        return rows

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def _hashes(
        self, starts: np.ndarray, length: int, hashes: np.ndarray
    ) -> np.ndarray:
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes ^= self._eight_bytes[offset:][starts]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes * _HASH_MULTIPLIER
