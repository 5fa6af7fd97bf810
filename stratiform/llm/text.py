"""Vectorised views of text columns: numpy arrays over the UTF-8 bytes that Arrow already holds.

Words are runs of bytes other than the ASCII blanks (space and 0x09-0x0D).  A
multi-byte UTF-8 character never contains those bytes, so cutting the bytes
cuts the text at the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

# Odd multiplier of the polynomial hashes below; arithmetic wraps at 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE = np.random.default_rng(1).integers(1, 2**63, 256).astype(np.uint64)
SLICE_BYTES = 1 << 17
_KEPT = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def unused(columns: list[str], name: str) -> str:
    """``name``, with underscores added until no column is called so (names differ by more than case)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """base**0 .. base**(n-1), wrapping."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; row i is ``bytes[offsets[i]:offsets[i + 1]]`` and NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (first, end) of about ``limit`` bytes each; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, end
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte positions of every word, and the index of each row's first word."""
    inside = ~BLANK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run ``data[starts[i]:ends[i]]``, equal for equal bytes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _places(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _places(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse for ``n`` positions, kept between calls up to one slice."""
    if n > len(_KEPT[0]):
        made = powers(max(n, SLICE_BYTES * 2)), powers(max(n, SLICE_BYTES * 2), UNBASE)
        if n > SLICE_BYTES * 2:
            return made
        _KEPT[:] = made
    return _KEPT[0], _KEPT[1]


def gram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive symbols (64-bit values); one fewer than ``n`` are lost at the end."""
    count = len(symbols) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place, weight in enumerate(powers(n)):
        total += symbols[place:place + count] * weight
    return mix(total)
