"""Document fingerprints from prefix polynomial hashes.

One modular prefix array per text answers whether any two spans are equal, so
the longest common extension of two places is found by binary search.  The
fingerprint of a text keeps the hashes of a ladder of its prefixes and of its
suffixes.  Comparing two ladders, again by binary search, tells how much
two texts share from both ends without having either text.

Between the ends, the text is cut into pieces where the hash of the next few
symbols ends in enough zero bits, so equal passages are cut alike wherever they
stand.  The hashes of adjoining pieces combine into that of both, which lets
texts of different lengths be compared piece by piece.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from tessera.llm.batches import text_slices
from tessera.llm.columns import whole_text

# Two hashes modulo the Mersenne prime 2^31 - 1, with independent bases, act as one of 62 bits.
PRIME = (1 << 31) - 1
BASES = (911_382_323, 1_972_663_711)
# Most rungs of each ladder; there are at least half as many unless the text is shorter.
RUNGS = 32
# Symbols that decide on a cut, and the zero bits that every cut needs: pieces have 16 symbols or more on average.
WINDOW = 8
LEAST_ZEROS = 4
# Texts are hashed in slices of about this many bytes; a hash takes a good hundred bytes for each of them.
_SLICE_BYTES = 400_000


def _fold(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the Mersenne prime, for ``x`` below 2^62."""
    x = (x & PRIME) + (x >> 31)
    x = (x & PRIME) + (x >> 31)
    x[x == PRIME] = 0
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, _fold(out * pow(base, len(out), PRIME))])
    return out[:n]


class PrefixHashes:
    """Prefix hashes of a sequence of symbols (numbers below 2^31, such as code points)."""

    def __init__(self, symbols: np.ndarray):
        values = symbols.astype(np.int64) + 1
        self.size = len(values)
        self.lanes = []
        for base in BASES:
            powers = _powers(base, self.size + 1)
            prefix = np.zeros(self.size + 1, np.int64)
            np.cumsum(_fold(values * powers[:-1]), out=prefix[1:])
            # Multiplying by the base's inverse powers moves a span to the start, so spans compare anywhere.
            self.lanes.append((_fold(prefix), _powers(pow(base, -1, PRIME), self.size + 1)))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span ``[start, end)``; equal spans have equal hashes."""
        return (self.lane(0, starts, ends) << 31) | self.lane(1, starts, ends)

    def lane(self, n: int, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """The spans' hashes with one of the two bases."""
        prefix, inverse = self.lanes[n]
        return _fold(_fold(prefix[ends] - prefix[starts] + PRIME) * inverse[starts])

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from each place ``a`` on equal those from ``b`` on."""
        a, b = np.asarray(a), np.asarray(b)
        low, high = np.zeros_like(a), self.size - np.maximum(a, b)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.spans(a, a + middle) == self.spans(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _steps(lengths: np.ndarray) -> np.ndarray:
    """The distance between rungs: the smallest power of two that needs at most ``RUNGS`` of them."""
    return 1 << np.ceil(np.log2(np.maximum(1, lengths / RUNGS))).astype(np.int64)


def _pieces(hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """``zeros.pieces`` for each text: the zero bits its cuts need, then 31 bits of hash, 28 of length, 5 of zeros a piece.

    The zero bits are the fewest that leave at most ``RUNGS`` pieces.
    """
    found = hashes.lane(0, slice(0, max(0, hashes.size + 1 - WINDOW)), slice(WINDOW, hashes.size + 1))
    cuts = np.flatnonzero(found & ((1 << LEAST_ZEROS) - 1) == 0)
    owner = np.searchsorted(ends, cuts, "right")
    inside = (cuts > starts[owner]) & (cuts + WINDOW <= ends[owner])
    cuts, owner = cuts[inside], owner[inside]
    found = found[cuts]
    zeros = np.where(found == 0, 31, np.log2(np.maximum(1, found & -found))).astype(np.int64)
    counts = np.bincount(owner * 33 + zeros, minlength=33 * len(starts)).reshape(-1, 33)
    needed = (np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] < RUNGS).argmax(axis=1)
    cut = zeros >= needed[owner]
    filled = np.flatnonzero(ends > starts)
    places = np.concatenate([starts[filled], cuts[cut]])
    order = np.argsort(places)
    places = places[order]
    zeros = np.concatenate([np.full(len(filled), 31), zeros[cut]])[order]
    until = np.append(places[1:], hashes.size)[: len(places)]
    packed = (hashes.lane(1, places, until).astype(np.uint64) << 33) | ((until - places) << 5 | zeros).astype(np.uint64)
    digits = packed.astype(">u8").tobytes().hex()
    first, last = np.searchsorted(places, starts).tolist(), np.searchsorted(places, ends).tolist()
    return [f"{z:x}.{digits[16 * a : 16 * b]}" for z, a, b in zip(needed.tolist(), first, last)]


def text_fingerprints(texts: list[str]) -> list[str]:
    """``length.hash.prefixes.suffixes.zeros.pieces`` in hexadecimal digits for each text."""
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    hashes = PrefixHashes(symbols)
    steps = _steps(lengths)
    rungs = lengths // steps
    owner = np.repeat(np.arange(len(texts)), rungs)
    last = np.cumsum(rungs)
    reach = (np.arange(len(owner)) - np.repeat(last - rungs, rungs) + 1) * steps[owner]
    whole = hashes.spans(starts, ends)
    prefixes = hashes.spans(starts[owner], starts[owner] + reach).astype(">u4").tobytes().hex()
    suffixes = hashes.spans(ends[owner] - reach, ends[owner]).astype(">u4").tobytes().hex()
    return [
        f"{n:x}.{h:016x}.{prefixes[8 * a : 8 * b]}.{suffixes[8 * a : 8 * b]}.{inner}"
        for n, h, a, b, inner in zip(
            lengths.tolist(), whole.tolist(), (last - rungs).tolist(), last.tolist(), _pieces(hashes, starts, ends)
        )
    ]


def _shared(a: str, b: str, every_a: int, every_b: int) -> int:
    """How many common rungs of two ladders agree, taking each ladder's every n-th rung."""
    low, high = 0, min(len(a) // 8 // every_a, len(b) // 8 // every_b)
    while low < high:
        middle = (low + high + 1) // 2
        i, j = 8 * middle * every_a, 8 * middle * every_b
        if a[i - 8 : i] == b[j - 8 : j]:
            low = middle
        else:
            high = middle - 1
    return low


def _between(pieces: str, zeros: int, start: int, end: int) -> dict[tuple[int, int], list[int]]:
    """How many symbols of each piece lie from ``start`` to ``end``, by its hash and length; weaker cuts are undone."""
    joined: list[tuple[int, int]] = []
    for packed in np.frombuffer(bytes.fromhex(pieces), ">u8").tolist():
        digest, length = packed >> 33, packed >> 5 & (1 << 28) - 1
        if packed & 31 < zeros and joined:
            before, size = joined.pop()
            digest, length = (before + digest * pow(BASES[1], size, PRIME)) % PRIME, size + length
        joined.append((digest, length))
    out: dict[tuple[int, int], list[int]] = {}
    place = 0
    for piece in joined:
        inside = min(place + piece[1], end) - max(place, start)
        place += piece[1]
        if inside > 0:
            out.setdefault(piece, []).append(inside)
    return out


def fingerprint_likeness(a: str, b: str) -> float:
    """The share of the longer text that both have in common, from 0 to 1.

    Equal texts give 1, different texts less.  What they share at their start
    and end counts to within one step of the longer text's ladder; between
    these, every piece that both have counts, wherever it stands.
    """
    if a == b:
        return 1.0
    (n, _, prefixes_a, suffixes_a, zeros_a, pieces_a), (m, _, prefixes_b, suffixes_b, zeros_b, pieces_b) = a.split("."), b.split(".")
    sizes = int(n, 16), int(m, 16)
    steps = _steps(np.array(sizes, np.int64)).tolist()
    step, longest = max(steps), max(sizes)
    every = step // steps[0], step // steps[1]
    start, end = _shared(prefixes_a, prefixes_b, *every) * step, _shared(suffixes_a, suffixes_b, *every) * step
    zeros = max(int(zeros_a, 16), int(zeros_b, 16))
    left = _between(pieces_a, zeros, start, sizes[0] - end)
    right = _between(pieces_b, zeros, start, sizes[1] - end)
    inner = sum(min(x, y) for piece in left.keys() & right.keys() for x, y in zip(left[piece], right[piece]))
    return min(start + end + inner, longest - 1) / longest


def fingerprint(text: Column) -> Column:
    """The prefix-hash fingerprint of a text column; NULL counts as empty.  Equal texts have equal fingerprints."""

    @arrow_udf("string")
    def prefix_fingerprint(texts: pa.Array) -> pa.Array:
        slices = (texts[part.start : part.stop].to_pylist() for part in text_slices(texts, _SLICE_BYTES))
        return pa.array([f for values in slices for f in text_fingerprints(values)], pa.string())

    return prefix_fingerprint(whole_text(text))


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are, from their fingerprints alone."""

    @pandas_udf("double")
    def prefix_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_likeness(x, y) for x, y in zip(left, right)], dtype=float)

    return prefix_likeness(a, b)
