"""Hashes of substrings, for a whole run of text at once."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            n = max(n, 1 << 20)
            self.up = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, BASE, np.uint64))])
            self.down = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, BASE_INVERSE, np.uint64))])


class Substrings:
    """Hashes any substrings of ``data`` after one pass over it."""

    def __init__(self, data: np.ndarray, powers: Powers):
        powers.reach(len(data))
        self.powers = powers
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers.up[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal substrings of equal length, wherever they start."""
        return mix((self.sums[ends] - self.sums[starts]) * self.powers.down[starts] + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """The hash at each start of a substring of this length."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length : length + n] - self.sums[:n]) * self.powers.down[:n] + np.uint64(length))
