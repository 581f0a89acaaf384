"""Polynomial hashes of byte strings, for whole Arrow batches at a time.

With prefix sums of symbol * B**-i modulo 2**64, the hash of any substring is one
subtraction and one multiplication, whatever its length.  Each byte first becomes
a fixed random-looking 64-bit value, and results are scrambled, so that all bits
can be used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix every bit of each 64-bit value into all of its bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SYMBOLS = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _power(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = known = np.multiply.accumulate(steps)
    return known[:count]


class PrefixHashes:
    """Hashes of substrings of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray, symbols: np.ndarray = SYMBOLS):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(symbols[data] * _power(pow(BASE, -1, 1 << 64), len(data)), out=self.sums[1:])
        self.shift = _power(BASE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in chunks of about ``CHUNK_BYTES``: first row, offsets from 0, UTF-8 bytes.

    A null is an empty text; a longer text is a chunk of its own.  Arrow keeps what
    earlier batches used, and idle workers would hold on to it, so it is given back.
    """
    pa.default_memory_pool().release_unused()
    column = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(column):
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield first, part - part[0], data[part[0] : part[-1]]
        first = last
    del column, places, values, offsets, data, part
    pa.default_memory_pool().release_unused()
