"""Counts of symbols before any place of a sequence, from a few bits per symbol."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of symbols below ``2**bits`` that answers rank queries.

    Level by level, from the highest bit of the symbols to the lowest, it stores that bit of every
    symbol and then moves the symbols with a 0 before those with a 1. Following one symbol down the
    levels narrows a prefix to its occurrences there.
    """

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.size, self.levels = len(symbols), []
        for level in reversed(range(bits)):
            ones = (symbols >> level & 1).astype(bool)
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.zeros(len(words) + 1, np.int64)
            np.cumsum(np.bitwise_count(words), out=before[1:])
            self.levels.append((level, words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of the places ``ends``."""
        low = np.zeros(1, np.int64)
        for level, words, before, zeros in self.levels:
            low, ends = (self._place(symbol >> level & 1, at, words, before, zeros) for at in (low, ends))
        return ends - low

    @staticmethod
    def _place(bit: int, at: np.ndarray, words: np.ndarray, before: np.ndarray, zeros: int) -> np.ndarray:
        """Where the symbols before ``at`` that have this bit end on the next level."""
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
        return zeros + ones if bit else at - ones
