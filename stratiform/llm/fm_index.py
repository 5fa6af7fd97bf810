"""Remove repeated word passages with an FM-index per shard.

The index holds the Burrows-Wheeler transform of a shard in a wavelet matrix of
packed bits.  Backward search follows all passages of the shard at once and
narrows an interval per window.  The search of a window ends when its interval
holds fewer than two occurrences.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from stratiform.llm.repeats import Unit, rotation_order, without_repeats


class WaveletMatrix:
    """Ranks in a sequence of small numbers: one packed bit vector per binary digit, with a count per 64 bits."""

    def __init__(self, values: np.ndarray, size: int):
        self.levels = []
        for bit in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(ones) - int(ones.sum())
            self.levels.append((bit, packed, before, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each place lands after all levels; minus the landing of place 0 it is the symbol's rank there."""
        for bit, packed, before, zeros in self.levels:
            word = places >> 6
            inside = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & inside)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places


class FmIndex:
    """Backward search over weighted texts."""

    def __init__(self, symbols: np.ndarray, weights: np.ndarray, depth: int):
        order = rotation_order(symbols, depth)
        size = int(symbols.max()) + 1
        self.matrix = WaveletMatrix(symbols[order - 1], size)
        counts = np.bincount(symbols, minlength=size)
        every = np.arange(size)
        self.shift = np.cumsum(counts) - counts - self.matrix.follow(every, np.zeros(size, np.int64))
        self.weight = np.concatenate([[0], np.cumsum(weights[order])])
        self.size = len(symbols)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the texts with one more symbol in front."""
        return self.shift[symbols] + self.matrix.follow(symbols, low), self.shift[symbols] + self.matrix.follow(symbols, high)


def repeated_windows(symbols: np.ndarray, first: np.ndarray, weights: np.ndarray, window: int) -> np.ndarray:
    """Mark the windows (by first symbol) of a shard's passages that occur twice, passages counted by weight."""
    ranked = np.sort(symbols)
    ranked = ranked[np.append(True, ranked[1:] != ranked[:-1])]
    # Number 0 ends every passage, so that no match runs on into the next.
    rows = len(first) - 1
    row = np.repeat(np.arange(rows), np.diff(first))
    text = np.zeros(len(symbols) + rows, np.int64)
    text[np.arange(len(symbols)) + row] = np.searchsorted(ranked, symbols) + 1
    index = FmIndex(text, np.repeat(weights, np.diff(first) + 1), window)
    out = np.zeros(len(symbols), bool)
    starts = np.flatnonzero(np.arange(len(symbols)) + window <= first[row + 1])
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.size)
    for back in range(window - 1, -1, -1):
        low, high = index.extend(text[starts + row[starts] + back], low, high)
        often = index.weight[high] - index.weight[low] > 1
        starts, low, high = starts[often], low[often], high[often]
    out[starts] = True
    return out


def remove_repeated_words(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text",
                          keep: list[str] | None = None) -> DataFrame:
    """Remove every word that a window of ``window`` words covers which also starts elsewhere; see ``without_repeats``."""
    return without_repeats(docs, Unit(words=True, window=window, gram=min(8, window)), repeated_windows, key, text, keep)
