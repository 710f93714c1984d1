"""Vectorised 64-bit hashes of substrings and of runs of words."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio's fraction; odd, so it has an inverse modulo 2**64
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word, by MurmurHash3's 64-bit finaliser."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        n = max(n, 1 << 16)
        up, down = np.full(n, _STEP), np.full(n, _STEP_INVERSE)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


class Substrings:
    """Hashes of any substrings of ``data``, equal for equal bytes wherever they lie."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        n = max(0, len(self._sums) - size)
        return mixed((self._sums[size:] - self._sums[:n]) * self._down[:n])


def runs(items: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` items from each position on."""
    n = max(0, len(items) - size + 1)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h *= _STEP
        h += items[i:i + n]
    return mixed(h)


_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 0 for c in range(128)]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the rows that start at ``offsets``, and its row.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters; case is folded for A-Z only.
    """
    folded = _FOLDED[data]
    inside = folded != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return Substrings(folded)(starts, np.flatnonzero(closes) + 1), np.searchsorted(offsets, starts, "right") - 1
