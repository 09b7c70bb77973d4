"""Sets of word shingles as 64-bit hashes, and their MinHash signatures.

Words are runs of anything but ASCII white space with A to Z in lower case. A text of fewer words than a shingle has is
one shingle as a whole.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's shingles; none without words."""
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(values))
    code = np.full(len(values) - size + 1, size, np.uint64)
    for k in range(size):
        code = mixed(code * _MIX + values[k:len(values) - size + 1 + k])
    return np.unique(code)


def coordinate_keys(length: int) -> np.ndarray:
    """Odd multipliers, one for each coordinate of a signature."""
    return np.random.default_rng(97).integers(0, 1 << 63, length, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The least hash of the set under each key, marked with its coordinate so that only equal coordinates collide."""
    least = np.full(len(keys), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 512):  # a part that stays in the processor's cache
        np.minimum(least, np.multiply.outer(keys, shingles[k:k + 512]).min(1), out=least)
    return mixed(least ^ keys)
