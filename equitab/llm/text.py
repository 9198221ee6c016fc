"""Arrow text columns as numpy byte arrays: words, rolling hashes and windows without row loops.

Texts are handled in bites of about a megabyte of whole documents, so the temporary arrays of a
task stay small however many rows an Arrow batch has. A word is a maximal run of characters other
than space, tab, line feed, vertical tab, form feed and carriage return; all of these are single
bytes in UTF-8, so words can be found in the encoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BITE_BYTES = 1 << 20
BITE_DOCS = 1 << 10

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; grown on demand and kept by the process."""
    if len(_powers[0]) < n:
        size = max(n, BITE_BYTES + BITE_BYTES // 8)
        for slot, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[slot] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class RangeHash:
    """64-bit hashes of any ranges of a sequence, from one running sum."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _power_tables(len(values) + 1)
        self._sum = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self._sum[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[start]) * self._inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` neighbours, by its start."""
        n = max(0, len(self._sum) - width)
        return mix((self._sum[width:] - self._sum[:n]) * self._inverse[:n])


@dataclass
class Bite:
    """Some whole documents: their bytes one after another, and where each begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    breaks: np.ndarray = field(default_factory=lambda: IS_SPACE)

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        solid = ~self.breaks[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        starts = solid.copy()
        starts[1:] &= ~solid[:-1] | edge[1:-1]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:] | edge[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The first word of each document, and the number of words."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def byte_hash(self) -> RangeHash:
        return RangeHash(BYTE_VALUE[self.data])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.byte_hash.of(*self.words)

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode("utf-8", "replace")


def bites(column: pa.Array, limit: int = BITE_BYTES, breaks: np.ndarray = IS_SPACE) -> Iterator[Bite]:
    """Whole documents in groups of about ``limit`` bytes and at most BITE_DOCS texts; a null text is an empty one.

    ``breaks`` tells for each byte whether it separates words.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = min(row + BITE_DOCS, max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1))
        yield Bite(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], breaks)
        row = end


def group_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """True where a row of sorted keys differs from the row before."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = False
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after another."""
    total = np.cumsum(lengths)
    if not len(total) or not total[-1]:
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - lengths), lengths)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n positions lie in at least one of the ranges."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:n]) > 0
