"""Score documents with a word-level language model learnt from the corpus.

Word counts cover every training document. The recurrent model (``gru``)
predicts frequent words one by one and rare ones by group, a group being the
words that end in like letters; within a group a rare word has its share of
the group's count. Words that training never saw share a tenth of a count in
each group, so the probabilities of all texts add up to one.

Documents are encoded once, in batches of a few thousand: the distinct words
of the batch as fingerprints, and the text as places in that list. Only the
distinct words travel to be counted, and their counts travel back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.columns import crc_bucket
from crashlens.llm.components import small_batches, staged
from crashlens.llm.exchange import add_vectors, range_count, range_cuts, text_batches
from crashlens.llm.gru import LANES, WINDOW, GatedModel, Layout
from crashlens.llm.words import split_words

#: A word is frequent when it makes up at least this part of the training tokens.
FREQUENT = 1 / 10_000
GROUPS = 64
#: Pieces of text encoded into one row, which stays at a few megabytes.
ROW_SLICES = 6
#: Words scored together, at least, where a task has that many.
SCORED_WORDS = 1_500_000
#: Count given to a word beyond its occurrences.
EXTRA = 0.1
#: The recurrent weights learn from all training documents, in shards of about
#: ``SHARD_WORDS`` words. After each of ``ROUNDS`` rounds the shards' weights are
#: averaged. A round takes ``STEPS`` steps, or more if the rounds together would
#: not read the whole shard otherwise.
SHARD_WORDS, STEPS, ROUNDS = 2_000_000, 80, 3


def _groups(data: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Group of each word, by its last two bytes (one, if it has no more)."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    last = lower[ends - 1] + np.where(lengths > 1, lower[np.maximum(ends - 2, 0)] << 8, 0)
    return ((last * np.uint32(2654435761)) >> np.uint32(16)) % GROUPS


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for number, group in enumerate(text_batches(batches, "text", ROW_SLICES)):
        table = pa.Table.from_batches(group).combine_chunks()
        hashes, kinds, counts = [], [], []
        for piece in group:
            words = split_words(piece.column("text"))
            hashes.append(words.hashes())
            kinds.append(_groups(words.data, words.ends, words.ends - words.starts).astype(np.uint8))
            counts.append(words.counts)
        count, held = np.concatenate(counts), np.array(table.column("held").to_pylist(), dtype=bool)
        known, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        uses = np.bincount(place[~np.repeat(held, count)], minlength=len(known))
        yield pa.RecordBatch.from_pydict({
            "batch": pa.array([task << 32 | number]), "ids": [table.column("id").to_pylist()],
            "held": [held.tolist()], "counts": [count.astype("<i4").tobytes()], "hashes": [known.tobytes()],
            "uses": [uses.astype("<i4").tobytes()], "kinds": [np.concatenate(kinds)[first].tobytes()],
            "words": [place.astype("<u4").tobytes()]})


_COUNTED = "batch long, part int, counts binary, tokens long, types long, kinds binary, top binary"


def _split(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, hashes, uses, kinds in zip(*(batch.column(c).to_pylist() for c in
                                                 ("batch", "hashes", "uses", "kinds")), strict=True):
            known = np.frombuffer(hashes, np.uint64)
            cuts = range_cuts(known, ranges).tolist()
            pairs = list(zip(cuts[:-1], cuts[1:], strict=True))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(ranges), pa.int32()), "batch": pa.array([number] * ranges),
                "hashes": [hashes[8 * a : 8 * b] for a, b in pairs], "uses": [uses[4 * a : 4 * b] for a, b in pairs],
                "kinds": [kinds[a:b] for a, b in pairs]})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training count of every word, given back to each batch that has it."""
    parts: dict[int, list[tuple]] = {}
    for batch in batches:
        for part, *entry in zip(*(batch.column(c).to_pylist() for c in
                                  ("part", "batch", "hashes", "uses", "kinds")), strict=True):
            parts.setdefault(part, []).append(tuple(entry))
    for part, entries in parts.items():
        known, first, place = np.unique(np.frombuffer(b"".join(e[1] for e in entries), np.uint64),
                                        return_index=True, return_inverse=True)
        total = np.zeros(len(known), dtype=np.int64)
        np.add.at(total, place, np.frombuffer(b"".join(e[2] for e in entries), "<i4"))
        kind = np.frombuffer(b"".join(e[3] for e in entries), np.uint8)[first]
        back = total[place]
        ends = np.cumsum([len(e[3]) for e in entries]).tolist()
        seen = total > 0
        mass = np.bincount(kind[seen], weights=total[seen] + EXTRA, minlength=GROUPS)
        # Frequent in the corpus means frequent in this range, which keeps the list short.
        top = np.flatnonzero(seen & (total >= FREQUENT * total.sum()))
        listed = np.stack([known[top].view(np.int64), total[top], kind[top].astype(np.int64)], axis=1)
        for entry, begin, end in zip(entries, [0, *ends[:-1]], ends, strict=True):
            yield pa.RecordBatch.from_pylist([{"batch": entry[0], "part": part, "counts": back[begin:end].tobytes()}],
                                             schema=_counted_schema())
        yield pa.RecordBatch.from_pylist([{"part": part, "tokens": int(total.sum()), "types": int(seen.sum()),
                                           "kinds": mass.tobytes(), "top": listed.tobytes()}],
                                         schema=_counted_schema())


def _counted_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _COUNTED.split(", "))])


def _frequent(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for top in batch.column("top").to_pylist():
            rows = np.frombuffer(top, np.int64).reshape(-1, 3)
            rows = rows[rows[:, 1] >= least]
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["word", "count", "kind"])


class Vocabulary:
    """The frequent words and, for all others, the count of their group."""

    def __init__(self, rows: list[tuple[int, int, int]], mass: np.ndarray, tokens: int, docs: int, types: int):
        rows = sorted(rows, key=lambda row: (-row[1], row[0]))
        words = np.array([row[0] for row in rows], dtype=np.int64).view(np.uint64)
        self.order = np.argsort(words)
        self.words = words[self.order]
        counts = np.array([row[1] for row in rows], dtype=np.float64)
        self.rare = mass + EXTRA
        np.subtract.at(self.rare, np.array([row[2] for row in rows], dtype=np.int64), counts + EXTRA)
        self.rare = np.maximum(self.rare, EXTRA)
        self.layout = Layout(len(rows), GROUPS)
        self.tokens, self.types, self.docs = tokens + docs, types + (docs > 0), docs
        frequency = np.concatenate([[docs + EXTRA], counts + EXTRA, self.rare])
        self.frequency = frequency / frequency.sum()

    def symbols(self, hashes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The model's symbol for each word."""
        out = 1 + self.layout.words + kinds.astype(np.int64)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            same = self.words[place] == hashes
            out[same] = 1 + self.order[place[same]]
        return out

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words with these counts, whatever stands before them."""
        return np.log10((counts + EXTRA) / (self.tokens + EXTRA * (self.types + 1)))


def _streams(batches: Iterator[pa.RecordBatch], vocabulary, shards: int) -> Iterator[pa.RecordBatch]:
    """The training documents of each batch as one stream of symbols."""
    for batch in batches:
        for row in batch.to_pylist():
            count = np.frombuffer(row["counts"], "<i4")
            symbols = vocabulary.symbols(np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["kinds"], np.uint8))
            text = symbols[np.frombuffer(row["words"], "<u4")]
            first = np.concatenate([[0], np.cumsum(count)])
            mine = np.flatnonzero(~np.array(row["held"], dtype=bool))
            stream = [np.append(text[first[k] : first[k + 1]], 0) for k in mine]
            if stream:
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([hash(row["batch"] * 2654435761 % 2**32) % shards], pa.int32()),
                    "batch": [row["batch"]], "stream": [np.concatenate(stream).astype("<u2").tobytes()]})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The stream of each shard; its rows come one after another."""
    rows = (row for batch in batches for row in zip(batch.column("shard").to_pylist(),
                                                    batch.column("stream").to_pylist(), strict=True))
    for _, parts in groupby(rows, key=lambda row: row[0]):
        yield np.frombuffer(b"".join(stream for _, stream in parts), "<u2")


def _learn_round(model: GatedModel, stream: np.ndarray, turn: int) -> None:
    """The part of a shard's training that belongs to round ``turn``."""
    steps = max(STEPS, -(-len(stream) // (LANES * WINDOW * ROUNDS)) + 1)
    model.train(stream, steps, rate=0.01 / (1 + turn), begin=turn * steps)


def _train(streams: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Recurrent weights learnt in parallel shards and averaged after each round.

    Each shard is a file of its own, small enough that one task reads all of it.
    """
    spark = streams.sparkSession
    words = spark.sparkContext.broadcast(vocabulary)
    flat = GatedModel.start(vocabulary.layout, vocabulary.frequency).flat
    for turn in range(ROUNDS):
        now = spark.sparkContext.broadcast(flat)

        def learn(batches: Iterator[pa.RecordBatch], now=now, turn=turn) -> Iterator[np.ndarray]:
            for stream in _shards(batches):
                model = GatedModel(words.value.layout, now.value.copy())
                _learn_round(model, stream, turn)
                yield np.append(model.flat, 1).astype(np.float64)

        with small_batches(spark):
            total = add_vectors(streams, learn, len(flat) + 1)
        if total[-1]:
            flat = (total[:-1] / total[-1]).astype(np.float32)
    return flat


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """The log10 probability of every document's whole text.

    The model learns from the documents whose key's CRC-32 is not divisible by
    ``folds``; the others are held out. Words are lower-cased (A-Z) and end at
    white space; each document closes with an end token.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (by the words' counts
    alone) and ``score`` (by the recurrent model), a row for each row of
    ``docs``. Null and empty texts have only the end token. Rows with a null
    key are held out. Without training documents every text is scored by an
    untrained model.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
                       (crc_bucket(key, folds) == 0).alias("held"))
    batches = staged(spark, docs.mapInArrow(
        _encode, "batch long, ids array<long>, held array<boolean>, counts binary, hashes binary, uses binary, "
                 "kinds binary, words binary"), "encoded")
    ranges = range_count(spark)
    counted = staged(spark, batches.select("batch", "hashes", "uses", "kinds").mapInArrow(
        lambda rows: _split(rows, ranges), "part int, batch long, hashes binary, uses binary, kinds binary")
        .repartition("part").mapInArrow(_count, _COUNTED), "counted")
    tallies = counted.where("batch IS NULL")
    tokens, types = tallies.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    trained = batches.select(F.sum(F.size(F.filter("held", lambda held: ~held)))).first()[0] or 0
    mass = add_vectors(tallies.select("kinds"), lambda rows: (
        np.frombuffer(kinds) for batch in rows for kinds in batch.column(0).to_pylist()), GROUPS)
    least = max(1.0, FREQUENT * (tokens + trained))
    frequent = tallies.select("top").mapInArrow(lambda rows: _frequent(rows, least), "word long, count long, kind long")
    vocabulary = Vocabulary([tuple(row) for row in frequent.collect()], mass, tokens, trained, types)
    shared = spark.sparkContext.broadcast(vocabulary)
    shards = 1 + int(tokens // SHARD_WORDS)
    streams = staged(spark, batches.mapInArrow(
        lambda rows: _streams(rows, shared.value, shards), "shard int, batch long, stream binary")
        .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "batch"), "streams")
    weights = spark.sparkContext.broadcast(_train(streams, vocabulary))

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting, size = shared.value, [], 0
        model = GatedModel(words.layout, weights.value)

        def finish() -> Iterator[pa.RecordBatch]:
            """Long texts leave most lanes idle at the end, so several rows are read together."""
            first = np.concatenate([[0], np.cumsum(np.concatenate([count for _, count, _ in waiting]))])
            logs, at = model.score(np.concatenate([symbols for _, _, symbols in waiting]), first) / np.log(10), 0
            for columns, count, _ in waiting:
                score = columns.pop() + logs[at : at + len(count)]
                at += len(count)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(score)],
                    [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

        for row in (row for batch in rows for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            parts = sorted(row["parts"], key=lambda part: part["part"])
            seen = np.frombuffer(b"".join(part["counts"] for part in parts), np.int64)
            kinds = np.frombuffer(row["kinds"], np.uint8)
            symbols = words.symbols(np.frombuffer(row["hashes"], np.uint64), kinds)
            rare = np.where(symbols > words.layout.words, np.log10((seen + EXTRA) / words.rare[kinds]), 0)
            text, count = np.frombuffer(row["words"], "<u4"), np.frombuffer(row["counts"], "<i4").astype(np.int64)
            first = np.concatenate([[0], np.cumsum(count)])

            def add(values: np.ndarray, text: np.ndarray = text, first: np.ndarray = first) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(values[text])])
                return sums[first[1:]] - sums[first[:-1]]

            waiting.append(([
                pa.array(row["ids"], pa.int64()), pa.array(row["held"], pa.bool_()), pa.array(count + 1),
                pa.array((add((seen > 0).astype(np.int64)) + (words.docs > 0)).astype(np.int64)),
                pa.array(np.full(len(count), words.tokens)),
                pa.array(add(words.base(seen)) + words.base(np.array(words.docs))), add(rare)],
                count, symbols.astype(np.uint16)[text]))
            size += len(text)
            if size >= SCORED_WORDS:
                yield from finish()
                waiting, size = [], 0
        if waiting:
            yield from finish()

    back = counted.where("batch IS NOT NULL").groupBy("batch").agg(
        F.collect_list(F.struct("part", "counts")).alias("parts"))
    return staged(spark, batches.drop("uses").join(back.hint("merge"), "batch").mapInArrow(
        score, f"`{key}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double"), "scores")
