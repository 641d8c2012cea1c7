"""Elias-Fano coding of ascending integers.

Each value is split: its low bits are stored as they are, its high bits as the
gaps of a bit vector with one set bit for each value. That takes about two
bits a value more than the low bits, near the least possible. The place of
every 256th set bit is kept, so a single value is found without decoding the
others.
"""

from __future__ import annotations

import numpy as np

SELECT_STEP = 256


class EliasFano:
    """An ascending sequence of integers from 0."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.size, self.low_bits = size, low_bits
        self.low, self.high, self.places = low, high, places

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        size = len(values)
        if not size:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint32))
        if values[0] < 0 or np.any(values[1:] < values[:-1]):
            raise ValueError("the values must ascend from 0 or more")
        low_bits = max(0, (int(values[-1]) // size).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.int64)
        low = np.packbits(((values[:, None] >> shifts) & 1).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> low_bits) + np.arange(size)
        bits = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        bits[ones] = 1
        return cls(size, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SELECT_STEP].astype(np.uint32))

    def _low_part(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.int64)
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[begin // 8 : -(-end // 8)], bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits))

    def __getitem__(self, index: int) -> int:
        """The value at ``index``: a select on the high bits, joined with the low ones."""
        if not 0 <= index < self.size:
            raise IndexError(index)
        place, left = int(self.places[index // SELECT_STEP]), index % SELECT_STEP
        byte, width = place // 8, SELECT_STEP
        while True:
            bits = np.unpackbits(self.high[byte : byte + width], bitorder="little")
            bits[: place % 8] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > left:
                break
            width *= 2
        high = byte * 8 + int(ones[left]) - index
        return (high << self.low_bits) | int(self._low_part(index, index + 1)[0])

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little")[: len(self.high) * 8])
        return ((ones - np.arange(self.size)) << self.low_bits) | self._low_part(0, self.size)

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        """Its parts, to be stored under names that begin with ``name``."""
        return {f"{name}_size": np.array([self.size, self.low_bits]), f"{name}_low": self.low,
                f"{name}_high": self.high, f"{name}_places": self.places}

    @classmethod
    def from_arrays(cls, parts, name: str) -> EliasFano:
        size, low_bits = parts[f"{name}_size"].tolist()
        return cls(size, low_bits, parts[f"{name}_low"], parts[f"{name}_high"], parts[f"{name}_places"])
