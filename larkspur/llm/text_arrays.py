"""Texts of an Arrow batch as flat NumPy arrays: bytes, words and span hashes.

Operators that look at every byte or word of every text share these helpers.
Each works on one slice of a batch at a time, so memory follows
``SLICE_BYTES`` and the longest single text, not the size of the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 19

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: One random 64-bit value for each byte; capital and small letters A to Z share theirs in FOLDED.
EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that a slice holds about ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes one after another, and where each text starts (with the end as last entry); null is empty."""
    whole = pa.concat_arrays([pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())])
    _, offsets, data = whole.buffers()
    starts = np.frombuffer(offsets, np.int64, len(whole) + 1, whole.offset * 8)
    joined = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return joined[starts[0] : starts[-1]], starts - starts[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others (in place for a fresh array)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(n, np.uint64)
    done, step = 1, base
    while done < n:
        take = min(done, n - done)
        np.multiply(out[:take], np.uint64(step), out=out[done : done + take])
        done, step = done * 2, step * step % (1 << 64)
    return out


class SpanHash:
    """64-bit hashes of any spans of a byte array, each in constant time.

    A span's hash depends on its bytes alone, not on where it lies, so equal
    strings of different texts, slices and tasks get equal hashes.
    """

    _up, _down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, table: np.ndarray = EXACT):
        if len(SpanHash._up) <= len(data):
            SpanHash._up, SpanHash._down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * SpanHash._up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * SpanHash._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every span of that many bytes, by start."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width : width + n] - self.sums[:n]) * SpanHash._down[:n])


def words(data: np.ndarray, starts: np.ndarray, gaps: np.ndarray = SPACES, parts: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run without ``gaps`` (white space), and how many each text has before it (with the total last).

    With ``parts``, a run also ends where a byte of the second kind follows one of the first.
    """
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if parts:
        first[1:] |= parts[0][data[:-1]] & parts[1][data[1:]]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(begin, starts)
