"""Vectorised hashes over the bytes and words of one text.

``RangeHash`` answers the hash of any range of a sequence from its prefix sums, so all
windows of a text cost a few array operations.  Hashes are polynomials over random symbol values.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

PRIME = np.uint64(2**31 - 1)
BASE, PRIME_BASE, LONG = 0x9E3779B97F4A7C15, 1_226_874_159, 256
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**64 - 1, 256, dtype=np.uint64) | np.uint64(1)

# Byte classes: anything but ASCII white space; ASCII letters, digits and all non-ASCII bytes.
NON_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole value, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def fold(x: np.ndarray) -> np.ndarray:
    """Smaller numbers with the same remainder modulo the prime: below 2**32 for any below 2**62."""
    return (x & PRIME) + (x >> np.uint64(31))


def powers(n: int, base: int, prime: bool = False) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64 or the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        more = out * np.uint64(pow(base, len(out), int(PRIME) if prime else 2**64))
        out = np.concatenate([out, fold(fold(more)) if prime else more])
    return out[:n]


class Powers:
    """Powers of the bases and of their inverses, grown to the longest sequence met."""

    def __init__(self) -> None:
        self.size = 0

    def upto(self, n: int) -> Powers:
        if n > self.size:
            self.size = max(2 * self.size, n, 4096)
            self.up, self.down = (powers(self.size, b) for b in (BASE, pow(BASE, -1, 2**64)))
            self.prime_up, self.prime_down = (powers(self.size, b, True) for b in (PRIME_BASE, pow(PRIME_BASE, -1, int(PRIME))))
        return self


class RangeHash:
    """Hashes of ranges of one sequence of 64-bit symbol values.

    ``of`` is quick and serves to find candidates.  Its modulus is a power of two, so some texts of a
    thousand symbols and more collide at any base.  ``exact``, for telling what is equal, adds a
    polynomial modulo a prime to the hashes of long ranges.
    """

    def __init__(self, values: np.ndarray, table: Powers) -> None:
        self.table, self.values = table.upto(len(values) + 1), values
        self.down = table.down
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * table.up[:len(values)], out=self.sums[1:])

    @cached_property
    def prime_sums(self) -> np.ndarray:
        terms = self.values >> np.uint64(33)
        terms *= self.table.prime_up[:len(terms)]
        high = terms >> np.uint64(31)
        terms &= PRIME
        terms += high
        sums = np.zeros(len(terms) + 1, dtype=np.uint64)
        np.cumsum(terms, out=sums[1:])
        return sums

    def of(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def exact(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out, long = self.of(start, end), np.flatnonzero(end - start > LONG)
        if len(long):
            start, end = start[long], end[long]
            rest = fold(fold(self.prime_sums[end] - self.prime_sums[start])) * self.table.prime_down[start]
            rest = fold(fold(rest))
            rest = np.minimum(rest, rest - PRIME)  # the prime itself counts as 0
            out[long] = mix(out[long] + rest * np.uint64(BASE))
        return out


def byte_rows(column: pa.Array):
    """The UTF-8 bytes of each row of a text column; a null has none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:][:len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[at[i]:at[i + 1]] if valid[i] else data[:0]


def word_spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes whose class is true in ``inside``."""
    flags = np.zeros(len(data) + 2, dtype=np.int8)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(np.diff(flags))
    return edges[::2], edges[1::2]


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: Powers) -> np.ndarray:
    """One 64-bit value per word, equal for equal words."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return RangeHash(BYTE_VALUES[data], table).exact(starts, ends) | np.uint64(1)
