"""Hashes of all words of many texts at once, as arrays."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(0x3002, bool)  # white space, by code point; what lies above counts as the last entry
SPACE[[*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = True
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit numbers
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers after which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of ``BASE`` and of its inverse, up to ``n``."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(n + 1, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """For each text, a 64-bit hash of each word between white space, in order; null texts have no words."""
    joined = "\n".join([t or "" for t in texts]) + "\n"
    codes = codes_of(joined)
    power, inverse = _power_tables(len(codes))
    space = SPACE[np.minimum(codes, len(SPACE) - 1)]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[: len(codes)], dtype=np.uint64)])
    hashes = scramble((sums[ends] - sums[starts]) * inverse[starts])
    bounds = np.cumsum([len(t or "") + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, bounds[:-1]))
