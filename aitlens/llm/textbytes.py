"""Vectorised work on the UTF-8 bytes of many texts at once.

Arrow hands a task its texts as one byte buffer with offsets. The helpers here cut such a column into
blocks of bounded size and hash any byte range of a block in constant time, so that the operators built
on them never loop over characters in Python and never hold more than a few megabytes of intermediates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20240607)
#: A random 64-bit value for every byte, and an odd base with its inverse modulo 2**64.
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}

#: ASCII white space that separates words: the blank and the characters from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``len + 1`` offsets of its texts; NULL counts as empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes: (first row, end row, bytes, offsets).

    A text longer than ``limit`` makes a block of its own.
    """
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 20) + 1
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 1 << 24:
            _POWERS[base] = have
    return have


#: A second, smaller hash works modulo this prime, because strings that repeat in certain ways are equal modulo 2**64.
_PRIME = np.uint64(2**31 - 1)
_SMALL_VALUE = _RNG.integers(1, 2**31 - 1, 256, dtype=np.uint64)
_SMALL_BASE = 1_162_261_467


def _reduce(x: np.ndarray) -> np.ndarray:
    """Numbers below 2**63 modulo ``_PRIME``; the prime itself may stand for zero, but not after a second call."""
    x = (x & _PRIME) + (x >> np.uint64(31))
    x = (x & _PRIME) + (x >> np.uint64(31))
    return np.where(x >= _PRIME, x - _PRIME, x)


def _small_powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(-base)
    if have is None or len(have) < n:
        have = np.ones(1, np.uint64)
        while len(have) < max(n, 1 << 20) + 1:
            have = np.concatenate([have, _reduce(have * np.uint64(pow(base, len(have), int(_PRIME))))])
        if len(have) <= 1 << 24:
            _POWERS[-base] = have
    return have


class RangeHash:
    """64-bit hashes of arbitrary byte ranges of one block, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums, self.small = np.zeros((2, len(data) + 1), np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, len(data))[:len(data)], out=self.sums[1:])
        np.cumsum(_reduce(_SMALL_VALUE[data] * _small_powers(_SMALL_BASE, len(data))[:len(data)]), out=self.small[1:])
        self.inverse = _powers(_BASE_INVERSE, len(data) + 1)
        self.small_inverse = _small_powers(pow(_SMALL_BASE, -1, int(_PRIME)), len(data) + 1)

    def grams(self, length: int) -> np.ndarray:
        """Hash of every range of ``length`` bytes."""
        start = slice(0, max(0, len(self.sums) - length))
        return self._hash(start, slice(length, None)) if start.stop else np.zeros(0, np.uint64)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each range ``[start, end)``."""
        return self._hash(start, end)

    def _hash(self, start, end) -> np.ndarray:
        large = (self.sums[end] - self.sums[start]) * self.inverse[start]
        small = _reduce(_reduce(self.small[end] - self.small[start]) * self.small_inverse[start])
        return mix(large + mix(small))


def lower_case(column: pa.Array) -> pa.Array:
    """The texts in lower case, each followed by a blank so that no word runs into the next text."""
    return pc.binary_join_element_wise(pc.utf8_lower(column.fill_null("")), "", " ")


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters and digits in lower-case bytes; every byte beyond ASCII counts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    return np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1


def word_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word shingles of every text and the offsets of each text's shingles.

    Words are runs without ASCII white space, A to Z in lower case. A text with fewer words has its whole
    word sequence as its only shingle; a text without words has none. Repeated shingles stay.
    """
    data = LOWER[data]
    inside = ~IS_SPACE[data]
    opens, closes = inside.copy(), np.zeros(len(data) + 1, bool)
    opens[1:] &= ~inside[:-1]
    closes[1:] = inside
    closes[1:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    opens[cuts] = True
    closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    words = RangeHash(data).ranges(starts, ends)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    code = np.zeros(len(words), np.uint64)
    for k in range(size):
        rest = max(0, len(words) - k)
        code[:rest] = code[:rest] * np.uint64(0xD6E8FEB86659FD93) + words[k:]
    keep = np.ones(len(words), bool)
    tail = first[1:][:, None] - np.arange(1, size)
    keep[tail[tail >= first[:-1][:, None]]] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        value = size - int(counts[row])
        for word in words[first[row]:first[row + 1]]:
            value = (value * 0xD6E8FEB86659FD93 + int(word)) % 2**64
        code[first[row]] = value
        keep[first[row]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mix(code[keep]), kept[first]
