"""64-bit fingerprints of text, computed for many substrings at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | U(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(31))) * U(0x7FB5D329728EA185)
    return (x ^ (x >> U(29))) * U(0x81DADEF4BC2DD44D)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2^64."""
    return tuple(np.multiply.accumulate(np.concatenate([[U(1)], np.full(n - 1, U(b))])) for b in (BASE, pow(BASE, -1, 1 << 64)))


class Names:
    """Fingerprints of any substrings of one text."""

    def __init__(self, text: np.ndarray):
        powers, self.inverse = _powers(1 << max(10, len(text).bit_length()))
        self.sums = np.concatenate([[U(0)], np.cumsum(VALUES[text] * powers[:len(text)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])
