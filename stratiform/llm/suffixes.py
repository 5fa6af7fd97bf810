"""Remove repeated byte strings with common prefixes derived from a Burrows-Wheeler transform.

Sorted suffixes that share a long prefix are neighbours.  The lengths of these
common prefixes are found without comparing text: intervals of the transform are
extended backwards, breadth first, so that length 0 is settled first, then 1, 2, ...
The search stops at the wanted length; every boundary still open then has a
common prefix at least that long.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from stratiform.llm.repeats import Unit, rotation_order, without_repeats

END = 0xFF


def long_prefixes(transform: np.ndarray, least: int) -> np.ndarray:
    """For every suffix in sorted order, whether it shares ``least`` or more symbols with the one before."""
    n = len(transform)
    levels, values = [], transform
    for bit in range(7, -1, -1):
        ones = (values >> bit & 1).astype(bool)
        before = np.zeros(n + 1, np.int32)
        np.cumsum(ones, out=before[1:])
        levels.append((before, n - int(before[-1])))
        values = np.concatenate([values[~ones], values[ones]])
    counts = np.bincount(transform, minlength=256)
    # The last level orders symbols by their reversed digits; this moves a place there to the sorted order.
    turned = np.array([int(f"{c:08b}"[::-1], 2) for c in range(256)])
    landing = np.zeros(256, np.int64)
    landing[np.argsort(turned)] = np.cumsum(counts[np.argsort(turned)]) - counts[np.argsort(turned)]
    shift = np.cumsum(counts) - counts - landing

    open_ = np.ones(n + 1, bool)
    open_[[0, n]] = False
    low, high = np.zeros(1, np.int64), np.full(1, n)
    for _ in range(least):
        symbol = np.zeros(len(low), np.int64)
        for before, zeros in levels:
            a, b = before[low], before[high]
            left, right = b - a < high - low, b > a
            symbol = np.concatenate([symbol[left] << 1, symbol[right] << 1 | 1])
            low, high = (np.concatenate([(low - a)[left], (zeros + a)[right]]).astype(np.int64),
                         np.concatenate([(high - b)[left], (zeros + b)[right]]).astype(np.int64))
        low, high = low + shift[symbol], high + shift[symbol]
        # An interval leads on only if its end settles a boundary.
        fresh = open_[high]
        low, high = low[fresh], high[fresh]
        open_[high] = False
        if not len(low):
            break
    return open_[:n]


def repeated_windows(symbols: np.ndarray, first: np.ndarray, weights: np.ndarray, window: int) -> np.ndarray:
    """Mark the windows (by first byte) of a shard's passages that occur twice, passages counted by weight."""
    rows = len(first) - 1
    row = np.repeat(np.arange(rows), np.diff(first))
    places = np.arange(len(symbols)) + row
    text = np.full(len(symbols) + rows, END, np.int64)
    text[places] = symbols
    order = rotation_order(text, window)
    group = np.cumsum(~long_prefixes(text[order - 1], window)) - 1
    weight = np.zeros(len(text), np.int64)
    good = np.arange(len(symbols)) + window <= first[row + 1]
    weight[places[good]] = weights[row[good]]
    often = np.zeros(len(text), bool)
    often[order] = (np.bincount(group, weight[order]) > 1)[group]
    return often[places] & good


def remove_repeated_bytes(docs: DataFrame, window: int = 200, key: str = "doc_id", text: str = "text",
                          keep: list[str] | None = None) -> DataFrame:
    """Remove every byte that a string of ``window`` bytes covers which also starts elsewhere; see ``without_repeats``."""
    return without_repeats(docs, Unit(words=False, window=window, gram=min(24, window)), repeated_windows, key, text, keep)
