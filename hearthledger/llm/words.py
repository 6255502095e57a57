"""Words of whole Arrow text columns, hashed with numpy.

A word is a run of characters other than the six ASCII white-space
characters, so texts are cut on their UTF-8 bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse modulo 2**64 for i below n; both are kept for the next call."""
    found = _powers.get(base)
    if found is None or len(found[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for b in (base, pow(base, -1, 2**64)):
            t = np.full(size, b, U64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        found = _powers[base] = (tables[0], tables[1])
    return found[0][:n], found[1][:n]


def _sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _power(base, len(values) + 1)
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * up[:-1], out=total[1:])
    return total, down


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, in pieces of about ``limit`` bytes of text; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(_lengths(batch.column(column)))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts, with the end of the last; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def _lengths(column: pa.Array) -> np.ndarray:
    return np.diff(text_bytes(column)[1])


class Words:
    """Words of a text column.

    ``starts`` and ``ends`` are byte positions in ``data``; text i has the
    words from ``first[i]`` up to ``first[i + 1]``. Null texts have none.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.bounds = text_bytes(column)
        if lower:
            self.data = _LOWER[self.data]
        blank = _SPACE[self.data]
        edge = np.ones(len(blank) + 1, bool)
        edge[1:-1] = blank[:-1]
        edge[self.bounds] = True
        self.starts = np.flatnonzero(~blank & edge[:-1])
        edge = np.ones(len(blank) + 1, bool)
        edge[1:-1] = blank[1:]
        edge[self.bounds] = True
        self.ends = np.flatnonzero(~blank & edge[1:]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        total, down = _sums(_BYTE[self.data], 0xD1342543DE82EF95)
        return mix((total[self.ends] - total[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(U64) * U64(_STEP))

    def texts(self, i: int) -> list[bytes]:
        """The words of text i."""
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes().split()


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` values, by its first position; runs may span texts."""
    if len(hashes) < length:
        return np.zeros(0, U64)
    total, down = _sums(hashes, 0xA0761D6478BD642F)
    return mix((total[length:] - total[:-length]) * down[: len(hashes) - length + 1] + U64(length))


def run_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of values from ``first`` up to ``end``."""
    total, down = _sums(hashes, 0xA0761D6478BD642F)
    return mix((total[end] - total[first]) * down[first] + (end - first).astype(U64))


def inside(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the n windows of that length lie within one text."""
    ok = np.ones(max(n, 0), bool)
    for k in first[1:-1]:
        ok[max(0, k - length + 1) : k] = False
    return ok


def runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each group of the given sizes."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
