"""Rolling hashes of words and of word or byte windows, computed for whole arrays at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: ASCII white space; every other byte belongs to a word.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_KEPT_POWERS = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; only a short table stays in memory between calls."""
    if n <= _KEPT_POWERS:
        return _short_powers(base)[:n]
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps, out=steps)


@lru_cache(maxsize=2)
def _short_powers(base: int) -> np.ndarray:
    steps = np.full(_KEPT_POWERS, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHashes:
    """Hash of any range of an array in constant time: polynomial prefix sums modulo 2**64."""

    def __init__(self, values: np.ndarray):
        self.back = _powers(_INVERSE, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` values from each position on."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size : size + n] - self.sums[:n]) * self.back[:n])


def words(data: np.ndarray, separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of a byte array; ``separator`` says which byte values part words."""
    edge = np.flatnonzero(np.diff(np.concatenate(([True], separator[data], [True]))))
    starts, ends = edge[::2], edge[1::2]
    return starts, ends, RangeHashes(data.astype(np.uint64) + np.uint64(1))(starts, ends)


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` hashes in a row, the last one of equals.

    The position takes the low bits, and minima of blocks of ``width``, run
    from either end, cover every window with two values.
    """
    n = max(0, len(hashes) - width + 1)
    low = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
    padded = np.full(-(-len(hashes) // width) * width, np.uint64(2**64 - 1))
    padded[: len(hashes)] = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    blocks = padded.reshape(-1, width)
    to_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (low - (np.minimum(to_right[:n], to_left[width - 1 : width - 1 + n]) & low)).astype(np.int64)
