"""A full-text index in minute space over word sequences: suffix order, Burrows-Wheeler transform, wavelet tree.

All operations take arrays, so that many searches advance together.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` symbols, by doubling the sorted length."""
    n = len(symbols)
    rank = symbols.astype(np.int64)
    length = 1
    while length < depth:
        after = np.zeros(n, np.int64)
        after[: max(n - length, 0)] = rank[length:] + 1
        _, rank = np.unique(rank * (int(rank.max()) + 2) + after if n < 1 << 31 else rank, return_inverse=True)
        length *= 2
    return np.argsort(rank, kind="stable")


class WaveletTree:
    """Counts of a symbol before a position, from one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(int(symbols.max()).bit_length(), 1) if len(symbols) else 1
        self.zeros, self.ones_before = [], []
        for level in range(self.bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            self.ones_before.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def narrow(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each range lies after all bits of its symbol have been followed down the tree."""
        for k, level in enumerate(range(self.bits - 1, -1, -1)):
            one = ((symbol >> level) & 1).astype(bool)
            a, b = self.ones_before[k][low], self.ones_before[k][high]
            low, high = np.where(one, self.zeros[k] + a, low - a), np.where(one, self.zeros[k] + b, high - b)
        return low, high


class FMIndex:
    """Backward search over sequences of symbols; patterns up to ``depth`` symbols are counted exactly."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        order = suffix_order(symbols, depth)
        self.size = len(symbols)
        self.tree = WaveletTree(symbols[order - 1])
        # In the tree's last level equal symbols lie together; rows of the index are ordered by symbol.
        counts = np.bincount(symbols)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        every = np.arange(len(counts))
        self.base, _ = self.tree.narrow(every, np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that begin with ``symbol`` and go on as the rows from low to high do."""
        a, b = self.tree.narrow(symbol, low, high)
        shift = self.first[symbol] - self.base[symbol]
        return a + shift, b + shift

    def repeated_from(self, text: np.ndarray, start: np.ndarray, end: np.ndarray, times: int = 2) -> np.ndarray:
        """Matching statistics: how far back from each ``end`` the text occurs ``times`` times, ``start`` at the most."""
        at = end.copy()
        low, high = np.zeros(len(end), np.int64), np.full(len(end), self.size)
        alive = np.arange(len(end))
        while len(alive):
            a, b = self.extend(text[at[alive] - 1], low[alive], high[alive])
            found = b - a >= times
            alive = alive[found]
            low[alive], high[alive] = a[found], b[found]
            at[alive] -= 1
            alive = alive[at[alive] > start[alive]]
        return at
