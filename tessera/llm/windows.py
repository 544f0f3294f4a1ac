"""Content-defined labels for windows of symbols.

Every window of a text is labelled by the smallest hash among its shorter
grams.  Equal windows have equal labels wherever they occur, and neighbouring
windows mostly share theirs, so whole runs of windows are counted and moved
as one item.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Hashes are polynomials modulo 2^64; the base is odd, so its powers can be inverted.
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for later calls."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


# A random-looking number for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class Rolling:
    """Hashes of any span of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        powers, self.inverses = _tables(len(symbols) + 1)
        self.prefix = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self.prefix[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[ends] - self.prefix[starts]) * self.inverses[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of every span of ``size`` symbols."""
        n = max(0, len(self.prefix) - size)
        return mixed((self.prefix[size:] - self.prefix[:n]) * self.inverses[:n])


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` hashes, the position of its smallest one, the first among equals.

    Hashes compare by their upper half; the lower half of each number holds its position.
    """
    place = np.uint64(0xFFFFFFFF)
    least, size = (values & ~place) | np.arange(len(values), dtype=np.uint64), 1
    while size < width and len(least):
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & place).astype(np.int64)


class Runs(NamedTuple):
    """Runs of neighbouring windows with one label: first window, number of windows, label."""

    starts: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray


def label_runs(rolling: Rolling, lengths: np.ndarray, window: int, gram: int) -> Runs:
    """The runs of all windows of texts that lie one after another, ``lengths`` symbols each.

    Two places that hold equal windows are always in two runs, or at least
    have labels from two positions, so a window never occurs more often than
    its label does.
    """
    grams = rolling.grams(gram)
    places = leftmost_minima(grams, window - gram + 1)
    ends = np.cumsum(lengths)
    counts = np.maximum(0, lengths - window + 1)
    first = np.repeat(ends - lengths - (np.cumsum(counts) - counts), counts)
    windows = first + np.arange(int(counts.sum()))
    at = places[windows]
    # A new text starts a new run by itself: its windows' labels lie in that text.
    begins = np.flatnonzero(np.diff(at, prepend=-1))
    return Runs(windows[begins], np.diff(begins, append=len(windows)), grams[at[begins]])


def stretches(which: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut ascending numbers into stretches of consecutive ones within one group: first index, length."""
    begins = np.flatnonzero((np.diff(which, prepend=-2) != 1) | (np.diff(group, prepend=-1) != 0))
    return begins, np.diff(begins, append=len(which))


def expanded(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers ``start, start + 1, ...`` of each stretch, one after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))
