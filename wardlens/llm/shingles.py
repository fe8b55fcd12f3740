"""Word shingles and MinHash signatures, computed with NumPy for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_STEP = 0x100000001B3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * _M1
    return (x ^ (x >> np.uint64(29))) * _M2


@lru_cache(maxsize=8)
def powers(step: int, n: int) -> np.ndarray:
    """step^0 .. step^(n-1) modulo 2^64, for n a power of two."""
    p = np.ones(1, np.uint64)
    while len(p) < n:
        p = np.concatenate([p, p * np.uint64(pow(step, len(p), 1 << 64))])
    return p


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in concatenated UTF-8 texts, and each text's first word as an index into them.

    Words are runs of bytes other than blanks, tabs and line ends; a text's end
    also ends its last word. ``starts`` holds the texts' byte offsets and the total.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = starts[:-1][starts[:-1] < len(data)]
    first[at] = inside[at]
    begin = np.flatnonzero(first)
    if not len(begin):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    # Sum of byte * step^position; dividing by step^start makes it independent of the place.
    n = 1 << (len(data) - 1).bit_length()
    weighted = np.where(inside, data.astype(np.uint64) + np.uint64(1), np.uint64(0)) * powers(_STEP, n)[:len(data)]
    return mix(np.add.reduceat(weighted, begin) * powers(pow(_STEP, -1, 1 << 64), n)[begin]), np.searchsorted(begin, starts)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct 5-word shingles of each text, as 64-bit hashes.

    A text of one to four words has one shingle, all its words; a text without
    words has none.
    """
    starts = np.cumsum([0] + [len(t) for t in texts])
    words, first = word_hashes(np.frombuffer(b"".join(texts), np.uint8), starts)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        rolled = (rolled + padded[k:k + len(words)]) * _M2
        rolled ^= rolled >> np.uint64(31)
    rolled = mix(rolled)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            found.append(np.unique(rolled[a:b - WORDS + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.array([whole ^ w]))[0]
            found.append(np.array([whole], np.uint64))
        else:
            found.append(np.empty(0, np.uint64))
    return found


def multipliers(n: int) -> np.ndarray:
    """``n`` odd multipliers, each giving one order of all 64-bit hashes."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _M1) | np.uint64(1)


def minhashes(shingles: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The smallest shingle under each multiplier's order (its upper 32 bits)."""
    least = np.full(len(by), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[start:start + 512, None] * by).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)
