"""Draw documents so that the sample resembles a target set of texts.

Texts are compared by their words, or runs of words, hashed into a fixed number
of buckets. A bucket that is more common in the target than in the corpus is
worth more; a document's weight is the mean worth of its features. Random noise
of the Gumbel distribution is added to each weight, and the highest sums are
drawn: that picks documents with chances in proportion to their weights, without
replacement, in one sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import small_batches
from crashlens.llm.crc import span_checksums
from crashlens.llm.exchange import add_vectors
from crashlens.llm.words import PUNCTUATION, slices, split_words
from crashlens.operators.ranking import number_rows

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def text_features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length from 1 to ``longest``: every run's bucket, and the number of runs in each text.

    The words of a run are joined by one space, and its bucket is the CRC-32 of
    its bytes modulo ``buckets``.
    """
    words = split_words(texts, PUNCTUATION)
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes + 1) - 1  # each word and a space after it
    starts = ends - sizes
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, ord(" "), dtype=np.uint8)
    inner = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined[np.repeat(starts, sizes) + inner] = _LOWER[words.data[np.repeat(words.starts, sizes) + inner]]
    for length in range(1, longest + 1):
        runs = np.maximum(words.counts - length + 1, 0)
        first = np.repeat(words.first[:-1], runs) + np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs)
        yield span_checksums(joined, starts[first], ends[first + length - 1]) % np.uint32(buckets), runs


def _count(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[np.ndarray]:
    for piece in slices(batches, "text"):
        for found, _ in text_features(piece.column("text"), longest, buckets):
            yield np.bincount(found, minlength=buckets)


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
                 text: str = "text") -> np.ndarray:
    """How much commoner each bucket is in ``target`` than in ``docs``: 1000 times the log of the ratio, floored.

    Every bucket counts once more than it occurs, so unseen ones have a ratio too.
    """
    with small_batches(docs.sparkSession):
        corpus, wanted = (add_vectors(table.select(F.col(text).alias("text")),
                                      partial(_count, longest=longest, buckets=buckets), buckets)
                          for table in (docs, target))
    return np.floor(1000 * np.log((wanted + 1) * (corpus.sum() + buckets)
                                  / ((corpus + 1) * (wanted.sum() + buckets)))).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` (the floored mean gain, 0 without features) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words, count, total = None, 0, 0
            for found, runs in text_features(piece.column("text"), longest, len(shared.value)):
                words = runs if words is None else words
                sums = np.concatenate([[0], np.cumsum(shared.value[found])])
                ends = np.cumsum(runs)
                count, total = count + runs, total + sums[ends] - sums[ends - runs]
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), pa.array(words, pa.int64()), pa.array(count, pa.int64()),
                 pa.array(total // np.maximum(count, 1), pa.int64())], [key, "n_words", "n_features", "weight"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        weigh, f"`{key}` long, n_words long, n_features long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: str = "2024", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, preferring those that resemble ``target``.

    Words are lower-cased (A-Z) runs of digits, letters and characters beyond
    ASCII; features are all runs of 1 to ``longest`` words. The noise comes from
    the SHA-256 of ``seed:key``, so a rerun draws the same documents. Equal
    scores rank by ascending key.

    Returns ``key`` (an integer column), ``n_features``, ``weight``, ``score``
    and ``rank`` (1 for the highest score, null if not drawn), a row for each
    row of ``docs``. Null texts have no features and are never drawn; nor is
    anything from an empty table. Null keys share one noise value and come
    first among equal scores. An empty target makes rare words worth more.
    """
    weighed = weigh_documents(docs, bucket_gains(docs, target, longest, buckets, text), longest, key, text)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    eligible = F.col("n_words") >= least_words
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    with small_batches(docs.sparkSession):
        ranked = number_rows(scored, [(~eligible).asc(), F.desc("score"), F.asc(key)], "rank", "long")
    drawn = ranked.where(eligible).count() * percent // 100
    return ranked.select(key, "n_features", "weight", "score", F.when(
        eligible & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
