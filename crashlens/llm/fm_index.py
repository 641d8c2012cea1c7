"""A full-text index in minute space (FM-index) over a sequence of symbols.

The index keeps the Burrows-Wheeler transform of the sequence in a wavelet
tree, which counts any symbol before any place in time that grows with the
alphabet's bit length. Backward search narrows the range of sorted suffixes
that begin with a phrase, one symbol at a time. Only every eighth suffix
position is stored; the others are found by walking back to a stored one.

All methods take arrays and handle thousands of phrases in each step.
"""

from __future__ import annotations

import numpy as np

SAMPLE_RATE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    size = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank = rank.astype(np.int64)
    width = 1
    while True:
        behind = np.zeros(size, dtype=np.int64)
        behind[: max(size - width, 0)] = rank[width:] + 1
        key = rank * (size + 1) + behind
        order = np.argsort(key, kind="stable")
        steps = np.ones(size, dtype=np.int64)
        steps[:1] = 0
        steps[1:] = key[order[1:]] != key[order[:-1]]
        rank[order] = np.cumsum(steps)
        width *= 2
        if width >= size or rank[order[-1]] == size - 1:
            return order


class WaveletTree:
    """Counts symbols in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for shift in reversed(range(bits)):
            ones = (symbols >> shift) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((shift, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the place beside it."""
        low, high = np.zeros_like(places), places
        for shift, before, zeros in self.levels:
            one = ((symbols >> shift) & 1).astype(bool)
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low


class FMIndex:
    """Index over ``symbols``, integers from 0 to ``alphabet`` - 1."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        # An end mark below all symbols makes the transform reversible.
        closed = np.concatenate([symbols.astype(np.int64) + 1, [0]])
        order = suffix_order(closed)
        self.size = len(closed)
        self.transform = closed[order - 1]
        self.tree = WaveletTree(self.transform, max(1, int(alphabet).bit_length()))
        counts = np.bincount(closed, minlength=alphabet + 2)
        self.smaller = np.cumsum(counts) - counts
        self.stored = order % SAMPLE_RATE == 0
        self.stored_before = np.cumsum(self.stored) - self.stored
        self.positions = order[self.stored]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of all phrases at once.

        ``phrases`` has one row of symbols for each phrase, of which the first
        ``lengths`` count. Returns the range of sorted suffixes that begin with
        each; it is empty where a phrase does not occur.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        alive = np.flatnonzero(lengths > 0)
        high[lengths <= 0] = 0
        step = 0
        while len(alive):
            step += 1
            symbols = phrases[alive, lengths[alive] - step].astype(np.int64) + 1
            low[alive] = self.smaller[symbols] + self.tree.rank(symbols, low[alive])
            high[alive] = self.smaller[symbols] + self.tree.rank(symbols, high[alive])
            alive = alive[(high[alive] > low[alive]) & (lengths[alive] > step)]
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the given sorted suffixes."""
        found = np.zeros(len(rows), dtype=np.int64)
        open_, at, steps = np.arange(len(rows)), rows.copy(), 0
        while len(open_):
            done = self.stored[at]
            found[open_[done]] = self.positions[self.stored_before[at[done]]] + steps
            open_, at = open_[~done], at[~done]
            symbols = self.transform[at]
            at = self.smaller[symbols] + self.tree.rank(symbols, at)
            steps += 1
        return found
