"""Hashes of word windows, for whole Arrow batches at a time.

Spark hashes each word to 64 bits; a window's hash is a polynomial over its words' hashes, taken from
prefix sums, so any window length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Windows:
    """Window hashes over a flat array of word hashes."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def hashes(self, words: np.ndarray, length: int) -> np.ndarray:
        """Hash of the window that starts at each position; as many as there are whole windows."""
        n = len(words)
        if n < length:
            return np.empty(0, np.uint64)
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.up[:n], dtype=np.uint64)])
        return mix((sums[length:] - sums[:-length]) * self.down[:n - length + 1])


def runs_of_rows(lists: pa.ListArray, values: int = 500_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows with about ``values`` list items together (a longer row stands alone).

    Yields first row, one past the last, the flat items as unsigned integers, and the rows' offsets in them.
    """
    offsets = lists.offsets.to_numpy()
    flat = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    first, rows = 0, len(lists)
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + values, "right")) - 1)
        last = min(last, rows)
        yield first, last, flat[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in the row of every window that lies within one row."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
