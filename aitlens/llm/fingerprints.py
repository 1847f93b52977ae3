"""Document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once; the hash deals it to one of ``bins`` bins, and each bin keeps its
least hash. A bin left empty borrows from a full one: each bin has its own fixed random order of all bins
and takes the first full one (optimal densification), so two texts with the same shingles borrow alike.
Of every bin only the lowest ``bits`` bits are stored. Two different hashes still agree in so few bits now
and then; ``likeness`` takes this share out again and so estimates the Jaccard similarity of the shingles.

Defined results: NULL counts as empty; a text without words has the empty fingerprint, which is like itself
(1) and unlike all others (0). Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aitlens.llm.columns import append
from aitlens.llm.textbytes import blocks, mix, word_shingles


class OnePermutationMinHash:
    """Fingerprints of ``bins`` times ``bits`` bits over word shingles; both numbers are powers of two."""

    def __init__(self, bins: int = 512, bits: int = 4, words: int = 5):
        self.bins, self.bits, self.words = bins, bits, words
        orders = np.random.default_rng(17).permuted(np.tile(np.arange(bins, dtype=np.int16), (bins, 1)), axis=1)
        #: place[i, j]: how early bin i would borrow from bin j.
        self.place = np.argsort(orders, axis=1).astype(np.int16)

    def fingerprints(self, column: pa.Array) -> list[bytes]:
        """The packed fingerprint of every text of a column."""
        out = []
        for _, _, data, offsets in blocks(column):
            hashes, first = word_shingles(data, offsets, self.words)
            keys = hashes >> np.uint64(64 - self.bins.bit_length() + 1)
            for start, end in zip(first[:-1], first[1:], strict=True):
                out.append(self._pack(hashes[start:end], keys[start:end].astype(np.int64)) if end > start else b"")
        return out

    def _pack(self, hashes: np.ndarray, keys: np.ndarray) -> bytes:
        least = np.full(self.bins, np.iinfo(np.uint64).max)
        np.minimum.at(least, keys, hashes)
        full = np.zeros(self.bins, bool)
        full[keys] = True
        have, empty = np.flatnonzero(full), np.flatnonzero(~full)
        if len(empty):
            least[empty] = least[have[self.place[np.ix_(empty, have)].argmin(axis=1)]]
        low = (mix(least) & np.uint64((1 << self.bits) - 1)).astype(np.uint8)
        return np.packbits((low[:, None] >> np.arange(self.bits, dtype=np.uint8)) & 1).tobytes()

    def likeness(self, one: bytes, other: bytes) -> float:
        """Estimated Jaccard similarity of two texts, 0 to 1, from their fingerprints."""
        if not one or not other:
            return float(one == other)
        apart = np.unpackbits(np.frombuffer(one, np.uint8) ^ np.frombuffer(other, np.uint8))
        equal = 1 - apart.reshape(self.bins, self.bits).any(axis=1).mean()
        chance = 2.0 ** -self.bits
        return float(min(1.0, max(0.0, (equal - chance) / (1 - chance))))


def fingerprint(docs: DataFrame, text: str = "text", method: OnePermutationMinHash | None = None) -> DataFrame:
    """Add the ``fingerprint`` of every text, in hexadecimal digits."""
    method = method or OnePermutationMinHash()

    def start():
        return lambda column: {"fingerprint": [x.hex() for x in method.fingerprints(column)]}

    return append(docs, text, "fingerprint string", start)
