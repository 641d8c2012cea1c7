"""Find benchmark passages in training documents.

A benchmark item leaks when a window of its words (``window`` of them in a
row, or the whole item if it is shorter) occurs in a document. Each task
builds an FM-index over its share of the documents and searches it for all
windows at once, so the documents never move. A run of words that the
benchmark does not use at all cannot hold a window; such runs are left out of
the index, which keeps it to a few hundredths of the text.

Words are lower-cased runs of digits, letters and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.columns import annotate, free_name
from crashlens.llm.fm_index import FMIndex
from crashlens.llm.words import PUNCTUATION, mix, split_words

#: Benchmark text searched for in one pass over the documents.
PASS_BYTES = 4 << 20

OVERLAP_TYPE = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


@dataclass
class Phrases:
    """Distinct windows of a set of benchmark items, as symbols of their own vocabulary."""

    vocabulary: np.ndarray  # word fingerprints, ascending; symbol k + 1 stands for entry k
    windows: np.ndarray
    lengths: np.ndarray
    uses: list[tuple[int, int]]  # (window, item), ascending
    items: list[str | None]


def phrase_set(rows: list[tuple[str | None, str | None]], window: int) -> Phrases:
    """Cut items, given as (id, text), into windows of ``window`` words."""
    words = split_words(pa.array([text for _, text in rows], pa.string()), PUNCTUATION)
    vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
    symbols = symbols + 1
    numbers: dict[tuple[int, ...], int] = {}
    uses = set()
    for item in range(len(rows)):
        own = symbols[words.first[item] : words.first[item + 1]].tolist()
        for start in range(max(1, len(own) - window + 1) if own else 0):
            piece = tuple(own[start : start + window])
            uses.add((numbers.setdefault(piece, len(numbers)), item))
    windows = np.zeros((len(numbers), window), dtype=np.int64)
    for piece, number in numbers.items():
        windows[number, : len(piece)] = piece
    lengths = np.array([len(piece) for piece in numbers], dtype=np.int64)
    return Phrases(vocabulary, windows, lengths, sorted(uses), [item for item, _ in rows])


class PhraseFinder:
    """Searches arrays of texts for a phrase set."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.shortest = int(phrases.lengths.min()) if len(phrases.lengths) else 0
        self.maybe = np.zeros(1 << 20, dtype=bool)  # rules out most words by 20 of their bits
        self.maybe[phrases.vocabulary & np.uint64(len(self.maybe) - 1)] = True
        self.use_window = np.array([w for w, _ in phrases.uses], dtype=np.int64)
        self.use_item = np.array([i for _, i in phrases.uses], dtype=np.int64)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary symbol of each word, 0 for words that the benchmark lacks."""
        out = np.zeros(len(hashes), dtype=np.int64)
        likely = np.flatnonzero(self.maybe[hashes & np.uint64(len(self.maybe) - 1)])
        known = self.phrases.vocabulary
        place = np.minimum(np.searchsorted(known, hashes[likely]), len(known) - 1)
        same = known[place] == hashes[likely]
        out[likely[same]] = place[same] + 1
        return out

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, PUNCTUATION)
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        items: list[list[str | None]] = [[] for _ in range(len(texts))]
        if self.shortest and len(words.starts):
            self._search(words, spans, items)
        return pa.StructArray.from_arrays(
            [pa.array(words.counts, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"])

    def _search(self, words, spans, items) -> None:
        symbols, owners = self.symbols(words.hashes()), words.owners()
        # Runs of benchmark words within one text; shorter ones than any window go.
        first = np.flatnonzero((symbols > 0) & np.concatenate(
            [[True], (symbols[:-1] == 0) | (owners[1:] != owners[:-1])]))
        last = np.flatnonzero((symbols > 0) & np.concatenate(
            [(symbols[1:] == 0) | (owners[1:] != owners[:-1]), [True]])) + 1
        kept = last - first >= self.shortest
        first, lengths = first[kept], (last - first)[kept]
        if not len(first):
            return
        # The indexed text: the runs, each followed by symbol 0, which no window has.
        offsets = np.cumsum(lengths + 1) - (lengths + 1)
        run = np.repeat(np.arange(len(first)), lengths + 1)
        place = first[run] + np.arange(len(run)) - offsets[run]
        text = np.where(np.arange(len(run)) - offsets[run] < lengths[run],
                        symbols[np.minimum(place, len(symbols) - 1)], 0)
        index = FMIndex(text, len(self.phrases.vocabulary) + 1)
        low, high = index.search(self.phrases.windows, self.phrases.lengths)
        found = np.repeat(np.arange(len(low)), high - low)
        if not len(found):
            return
        row = low[found] + np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        start = place[index.locate(row)]
        # Words covered by any occurrence, as merged spans.
        cover = np.zeros(len(symbols) + 1, dtype=np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + self.phrases.lengths[found], -1)
        hit = np.cumsum(cover[:-1]) > 0
        begin = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (owners[1:] != owners[:-1])]))
        end = np.flatnonzero(hit & np.concatenate([~hit[1:] | (owners[1:] != owners[:-1]), [True]])) + 1
        for text_no, a, b in zip(owners[begin].tolist(), begin.tolist(), end.tolist(), strict=True):
            before = int(words.first[text_no])
            spans[text_no].append({"start": a - before, "end": b - before})
        pairs = np.unique(np.stack([owners[start], found], axis=1), axis=0)
        left = np.searchsorted(self.use_window, pairs[:, 1], side="left")
        right = np.searchsorted(self.use_window, pairs[:, 1], side="right")
        for text_no in np.unique(pairs[:, 0]).tolist():
            mine = pairs[:, 0] == text_no
            used = {self.phrases.items[self.use_item[k]]
                    for a, b in zip(left[mine], right[mine], strict=True) for k in range(a, b)}
            items[text_no] = sorted(item for item in used if item is not None)


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    rows, size, first = [], 0, True
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).distinct().toLocalIterator():
        rows.append((row[0], row[1]))
        size += len(row[1] or "")
        if size > PASS_BYTES:
            yield rows
            rows, size, first = [], 0, False
    if rows or first:
        yield rows


def _merged(parts: list[str]) -> F.Column:
    """One overlap column from those of several passes."""
    spans = F.array_sort(F.flatten(F.array(*(F.col(p)["spans"] for p in parts))))

    def add(done: F.Column, span: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    none = F.array().cast(OVERLAP_TYPE["spans"].dataType)
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(p)["items"] for p in parts)))))
    return F.struct(F.col(parts[0])["n_words"].alias("n_words"),
                    F.aggregate(spans, none, add).alias("spans"), items.alias("items"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, result: str = "overlap", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with a column that tells where benchmark items occur in each text.

    The column holds ``n_words``, ``spans`` (merged ranges of word numbers
    from 0, end excluded) and ``items`` (ids of the items found, as text in
    code-point order). All other columns pass through.

    Null and empty texts have no words and no hits; an empty or null item
    matches nothing; repeated items count once; the words of an item whose id
    is null are hits, though no id is listed. The benchmark is read in pieces
    of ``PASS_BYTES``, each broadcast and searched for in a pass of its own, so
    its size is bounded by time alone.
    """
    columns, parts = docs.columns, []
    for rows in _passes(benchmark, item, item_text):
        phrases = docs.sparkSession.sparkContext.broadcast(phrase_set(rows, window))

        def search(texts: Iterator[pa.Array], phrases=phrases) -> Iterator[pa.Array]:
            finder = PhraseFinder(phrases.value)
            return map(finder, texts)

        parts.append(free_name(docs.columns, result))
        docs = annotate(docs, text, parts[-1], OVERLAP_TYPE, search)
    merged = F.col(parts[0]) if len(parts) == 1 else _merged(parts)
    return docs.select(*columns, merged.alias(parts[0]))
