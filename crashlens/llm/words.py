"""Word splitting and hashing over whole Arrow text columns at once.

A Python loop over words costs a microsecond each; these helpers work on the
bytes of many documents together, so a word costs a few nanoseconds. Texts
are UTF-8; A-Z is lower-cased, other letters stay as they are. Null texts
count as empty.

Fingerprints have 64 bits. They depend on the text alone, so every task of a
job, and every run, computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

#: Bytes that end a word: space and the control characters 9 to 13.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that end a word made of digits, letters a-z and non-ASCII characters.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Text handled in one go, which bounds the memory of a task.
SLICE_BYTES = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _MULTIPLIER)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_BYTE_CODES = _byte_codes()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``length`` of each."""
    size = 1 << max(16, int(length).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_MULTIPLIER, _INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


@dataclass
class Words:
    """The words of a column of texts, in order.

    ``data`` holds the UTF-8 bytes of all texts, ``starts`` and ``ends`` the
    place of each word in it, ``first`` the number of words before each text
    (one entry more than there are texts).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit fingerprint of each lower-cased word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        up, down = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each one starts and the last one ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE,
                classes: np.ndarray | None = None) -> Words:
    """Find the words of each text: runs of bytes that are no separators.

    With ``classes``, a number for each byte value, a word also ends where two
    neighbouring bytes have different classes and neither is in class 0.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:] & ~inside[:-1]
    begins[offsets] |= inside[1:][offsets]  # a word never runs over from one text to the next
    stops = inside[1:-1] & ~inside[2:]
    if classes is not None and len(data):
        kinds = classes[data]
        cuts = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0) & inside[2:-1] & inside[1:-2]
        begins[1 : len(data)] |= cuts
        stops[:-1] |= cuts
    starts = np.flatnonzero(begins[: len(data)])
    edges = offsets[offsets > 0] - 1
    stops[edges] |= inside[1:-1][edges]
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece has about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text, as fingerprints in ascending order.

    Returns the fingerprints of all texts one after the other, and where each
    text starts. A text with fewer than ``size`` words has one n-gram, all its
    words; a text without words has none.
    """
    hashes, counts = words.hashes(), words.counts
    grams = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owners = np.repeat(np.arange(len(counts)), grams)
    before = np.cumsum(grams) - grams
    at = words.first[:-1][owners] + np.arange(len(owners)) - before[owners]
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    values = np.zeros(len(owners), dtype=np.uint64)
    length = np.minimum(counts, size)[owners]
    for k in range(size):
        values = (values + np.where(k < length, padded[at + k], np.uint64(k + 1))) * _MULTIPLIER
        values ^= values >> np.uint64(29)
    values = mix(values)
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(owners[order].astype(np.uint32), kind="stable")]
    values, owners = values[order], owners[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[fresh], owners[fresh]
    return values, np.searchsorted(owners, np.arange(len(counts) + 1))
