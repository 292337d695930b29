"""Vectorised hashes of words and substrings, for use inside Python tasks.

Texts of a block lie end to end in one byte array, so numpy handles many
documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0x9E3779B97F4A7C15)

# White space that separates words: space and U+0009 to U+000D.
SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LONG_WORD = 1000  # bytes

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n + n // 4, 1 << 16), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)


class PrefixHash:
    """Polynomial hashes of all prefixes, from which any substring's hash follows in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.shift = powers(INVERSE, len(values) + 1)

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.shift[start]

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all substrings of ``length``, by start."""
        n = max(0, len(self.sums) - length)
        return (self.sums[length:length + n] - self.sums[:n]) * self.shift[:n]


class Words:
    """Positions and hashes of the words of a block of texts.

    ``first[d]`` to ``first[d + 1]`` are the words of text ``d``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        data = LOWER[data] if lower else data
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        self.starts = np.flatnonzero(solid[1:] & (edge | ~solid[:-1]))
        self.stops = np.flatnonzero(solid[:-1] & (edge | ~solid[1:]))
        self.first = np.searchsorted(self.starts, bounds)
        lengths = self.stops - self.starts
        self.hashes = mixed(PrefixHash(BYTE_VALUES[data]).of(self.starts, lengths) + lengths.astype(np.uint64))
        # Long patterned strings can share a polynomial hash modulo a power of two.
        for i in np.flatnonzero(lengths > LONG_WORD):
            digest = blake2b(data[self.starts[i]:self.stops[i]].tobytes(), digest_size=8).digest()
            self.hashes[i] = int.from_bytes(digest, "little")


def text_blocks(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a binary column without nulls: (first row, bytes, n + 1 bounds).

    A block holds up to ``most_bytes``, or one longer text.
    """
    wide = pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row]:offsets[stop]], (offsets[row:stop + 1] - offsets[row]).astype(np.int64)
        row = stop


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long values."""
    return x.view(np.int64)
