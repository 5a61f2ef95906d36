"""Content-chosen anchors for finding repeated windows of bytes or words.

A window of ``width`` symbols is repeated only if the ``gram`` symbols with the smallest
hash inside it are repeated too. Each window start is therefore assigned to that gram, its
anchor. Equal windows have equal anchors at equal distances, whatever document they lie
in, so comparing the neighbourhoods of equal anchors finds every repeated window, while
about one position in ``(width - gram) / 2`` is ever exchanged between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Symbols hashed at once; longer texts are read in pieces that overlap by one window.
BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    def series(x: int) -> np.ndarray:
        steps = np.full(n, x, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Rolling:
    """Hashes of any slice of a symbol array, each in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        size = 1 << max(10, int(len(symbols) + 1).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.up[: len(symbols)], out=self.sums[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def grams(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def byte_symbols(data: bytes) -> np.ndarray:
    return _BYTE_VALUES[np.frombuffer(data, np.uint8)]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end; ASCII blanks separate words."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _SPACES[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, computed in blocks of whole words."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        low = int(starts[at])
        block = Rolling(byte_symbols(data[low : int(ends[to - 1])]))
        out[at:to] = block.slices(starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive keys."""
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def anchors(symbols: np.ndarray, width: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For every run of windows with one anchor: anchor hash, first and last window start, anchor's place.

    A fifth array holds a hash of the run's symbols, from its first window's start to its last window's end.
    """
    mask = np.uint64(2 * BLOCK - 1)
    for low in range(0, max(0, len(symbols) - width + 1), BLOCK):
        part = Rolling(symbols[low : low + BLOCK + width - 1])
        grams = part.grams(gram)
        place = np.arange(len(grams), dtype=np.uint64)
        chosen = (_smallest((grams & ~mask) | place, width - gram + 1) & mask).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        yield (grams[chosen[first]], first + low, last + low, chosen[first] + low,
               part.slices(first, last + width))


def local_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of at least one run of ``width`` hashes."""
    found = []
    for low in range(0, max(1, len(hashes) - width + 1), BLOCK):
        part = hashes[low : low + BLOCK + width - 1]
        if len(part):
            mask = np.uint64(2 * BLOCK - 1)
            keys = (part & ~mask) | np.arange(len(part), dtype=np.uint64)
            found.append(np.unique(_smallest(keys, min(width, len(part))) & mask).astype(np.int64) + low)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
