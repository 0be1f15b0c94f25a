"""Words and word-window fingerprints of UTF-8 texts.

``bytes.split()`` splits at exactly the characters 0x20 and 0x09 to 0x0D, and
``bytes.lower()`` changes exactly A to Z, so texts stay encoded throughout.
Fingerprints have 64 bits.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0xD1342543DE82EF95)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, joined, and the offset at which each document starts."""
    offsets = np.zeros(len(documents) + 1, np.int64)
    np.cumsum([len(words) for words in documents], out=offsets[1:])
    hashes = np.fromiter((xxh3_64_intdigest(word) for words in documents for word in words), np.uint64, offsets[-1])
    return hashes, offsets


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of the ``size`` words starting at each position (as int64)."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out *= _STEP
        out += hashes[i:i + count]
    out ^= out >> np.uint64(29)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out.view(np.int64)


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words lies within one document."""
    total = int(offsets[-1])
    valid = np.ones(max(total - size + 1, 0), bool)
    for end in offsets[1:-1]:
        valid[max(end - size + 1, 0):end] = False
    return np.flatnonzero(valid)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in one of the windows at ``starts``."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, total), -1)
    return np.cumsum(change[:-1]) > 0
