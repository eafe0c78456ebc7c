"""Words, lines and hashes of whole Arrow text columns, computed with numpy.

Tasks see texts as one run of UTF-8 bytes with document offsets, so one numpy
call handles thousands of words. Slices bound the memory that a task needs.
A word is a run of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that all bits depend on all others (splitmix64's finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 to n."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * SLICE_BYTES)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Texts:
    """Some documents' bytes, end to end; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data = data
        self.offsets = offsets
        self.first = first
        self.count = len(offsets) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The document that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every word."""
        solid = ~_IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        return starts, ends, self.owner(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every line, without its line feed; an empty document has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]), kind="stable")
        per_doc = np.searchsorted(breaks, self.offsets)
        return starts, ends, np.repeat(np.arange(self.count), np.diff(per_doc) + 1)

    def hasher(self, fold_case: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function from span starts and ends to 64-bit hashes, equal for equal bytes anywhere; fold_case reads A-Z as a-z."""
        power, inverse = _power_tables(len(self.data))
        values = _BYTE_VALUES[_LOWER[self.data] if fold_case else self.data]
        values *= power[: len(values)]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        return self.hasher(fold_case)(starts, ends)


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` neighbouring words of one document, and the index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    first = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mix(total[first]), first


def release_memory() -> None:
    """Hand freed memory back to the system; Spark keeps Python workers, and what they hold, for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive documents of a text or binary column, up to ``limit`` bytes together; a longer text comes alone.

    A null counts as an empty text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        stop = min(stop, len(column))
        yield Texts(data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start], start)
        start = stop
    release_memory()
