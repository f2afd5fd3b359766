"""Texts of Arrow batches as byte arrays, a bounded block at a time.

Operators that look at every byte work on NumPy arrays over whole blocks of texts
instead of on one Python string per row.  A block holds at most ``max_bytes`` of
text, or one text that is longer by itself, so a task's memory does not depend on
how many rows an Arrow batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAX_TEXTS = 1 << 16  # in a block

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (or binary values), one after the other, and their ``len + 1`` offsets.

    A null counts as empty.
    """
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.fill_null("").cast(pa.large_string())
    else:
        column = column.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their text bytes and offsets."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), first + MAX_TEXTS, batch.num_rows)
            part = batch.slice(first, last - first)
            yield part, *text_bytes(part.column(column))
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SubstringHashes:
    """64-bit polynomial hashes of any substrings of a block, from one prefix sum.

    ``hashes(starts, ends)`` depends only on the bytes between the two positions.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    @classmethod
    def _grow(cls, n: int) -> None:
        size = max(n, 1 << 16)
        with np.errstate(over="ignore"):
            for name, base in (("_powers", _MULTIPLIER), ("_inverses", _INVERSE)):
                values = np.full(size, base, np.uint64)
                values[0] = 1
                setattr(cls, name, np.multiply.accumulate(values))

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(self._powers) < n:
            self._grow(n + n // 4)
        self._sums = np.zeros(n, np.uint64)
        # Scrambled byte values keep short strings of similar letters apart.
        values = mix(np.arange(1, 257, dtype=np.uint64))[data]
        np.cumsum(values * self._powers[: n - 1], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every position on (to the last full window)."""
        count = max(len(self._sums) - size, 0)
        return mix((self._sums[size:] - self._sums[:count]) * self._inverses[:count])
