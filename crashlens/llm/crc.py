"""CRC-32 of many byte spans at once.

A CRC is linear: each byte adds its own term, which depends on the byte and on
how far it stands from the end, and the length adds a constant. With the terms
in a table, the checksums of all spans are one lookup for each byte and an
exclusive-or over each span. Spans longer than the table are folded block by
block: the checksum so far enters the next block's first four bytes.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Bytes of a block; distances from the end that the table covers.
BLOCK = 64


def _terms() -> np.ndarray:
    """What a byte adds, by its distance from the end and its value."""
    terms = np.zeros((BLOCK, 256), dtype=np.uint32)
    # A byte alone, without the constant of its length.
    terms[0] = [zlib.crc32(bytes([value])) ^ zlib.crc32(b"\0") for value in range(256)]
    for far in range(1, BLOCK):
        terms[far] = (terms[far - 1] >> np.uint32(8)) ^ terms[0][terms[far - 1] & np.uint32(255)]
    return terms


TERMS = _terms()
FLAT_TERMS = TERMS.ravel()
#: The checksum of as many zero bytes.
CONSTANTS = np.array([zlib.crc32(bytes(length)) for length in range(BLOCK + 1)], dtype=np.uint32)
_ALL = np.uint32(0xFFFFFFFF)


def _runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each count, one run after the other."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each span; spans may overlap, and none is empty."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    lengths = ends - starts
    blocks = -(-lengths // BLOCK)
    # The first block of a span takes what is left over, so all others are full.
    sizes = np.full(int(blocks.sum()), BLOCK)
    first = np.cumsum(blocks) - blocks
    sizes[first] = lengths - (blocks - 1) * BLOCK
    inner = _runs(lengths)
    at = np.repeat(starts, lengths) + inner
    far = np.repeat(sizes, sizes) - 1 - _runs(sizes)
    terms = FLAT_TERMS[far * 256 + data[at]]
    sums = np.bitwise_xor.reduceat(terms, np.cumsum(sizes) - sizes)
    out = sums[first] ^ CONSTANTS[sizes[first]] ^ _ALL
    long, turn = np.flatnonzero(blocks > 1), 1
    while len(long):
        so_far = out[long]
        folded = sums[first[long] + turn]
        for byte in range(4):
            folded ^= TERMS[BLOCK - 1 - byte][(so_far >> np.uint32(8 * byte)) & np.uint32(255)]
        out[long] = folded
        turn += 1
        long = long[blocks[long] > turn]
    return out ^ _ALL
