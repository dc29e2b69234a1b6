"""Whole texts as flat byte arrays inside Arrow tasks: words, hashes of word and byte windows.

A task receives Arrow batches and works through them in slices of a few megabytes, so its memory
follows the slice, not the batch; a longer document is a slice of its own. Hashes are 64-bit
polynomials over randomised symbols, taken from one running sum, so a window of any length costs
one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept between slices."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        kept[0] = 1
        kept = np.cumprod(kept)
        if len(kept) <= 4 * SLICE_BYTES:
            _powers[base] = kept
    return kept[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Windows:
    """Hashes of any window over a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(symbols * powers(_BASE, n), out=self.sums[1:])
        self.back = powers(_INVERSE, n + 1)

    def at(self, start: np.ndarray, length) -> np.ndarray:
        """Hashes of symbols[start : start + length]; length is a number or an array."""
        h = (self.sums[start + length] - self.sums[start]) * self.back[start]
        return mix(h + np.asarray(length, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))

    def every(self, length: int) -> np.ndarray:
        """Hashes of all windows of one length, unmixed."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return (self.sums[length:] - self.sums[:n]) * self.back[:n]


def byte_windows(data: np.ndarray) -> Windows:
    """Window hashes over raw bytes."""
    return Windows(_BYTE_CODES[data])


class Texts:
    """The texts of a slice laid end to end; document k is data[offset[k] : offset[k + 1]]."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, dtype=np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        if lower:
            self.data = _LOWER[self.data]
        self.offset = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offset) - 1

    def bytes_of(self, k: int) -> bytes:
        return self.data[self.offset[k] : self.offset[k + 1]].tobytes()

    def windows(self) -> Windows:
        return byte_windows(self.data)


class Words:
    """Words of a slice: runs of bytes other than space and tab to carriage return.

    doc, start and end say where each word lies, code is its 64-bit hash, and first[k] is the
    number of the first word of document k (first has one entry more than there are documents).
    """

    def __init__(self, texts: Texts):
        space = _SPACE[texts.data]
        n = len(space)
        opens = ~space
        opens[1:] &= space[:-1]
        ends = ~space
        ends[:-1] &= space[1:]
        cuts = texts.offset[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        opens[cuts] = ~space[cuts]
        ends[cuts - 1] = ~space[cuts - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, texts.offset)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.code = texts.windows().at(self.start, self.end - self.start)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about `limit` bytes of text, or one longer document."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, dtype=np.int64)
        if batch.num_rows:
            texts = batch.column(column).cast(pa.large_string())
            sizes = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1])
        ends = np.cumsum(sizes + 64)
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high


def by_group(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The order that sorts rows by group, then by value (two fast integer sorts)."""
    order = np.argsort(value)
    small = group.astype(np.uint16) if len(group) and group.max() < 65536 else group
    return order[np.argsort(small[order], kind="stable")]


def covered(start: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """A mask of the places that lie in any of the spans."""
    edges = np.zeros(size + 1, dtype=np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, np.minimum(start + length, size), -1)
    return np.cumsum(edges[:-1]) > 0
