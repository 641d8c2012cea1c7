"""Rate the quality of documents by a classifier learnt from labels.

Word vectors come from random indexing: every word form has a fixed sparse
vector of a few random signs, and a word's vector is the sum of those of its
neighbours throughout the sample, so words used alike get like vectors. A
document is the mean of its words' vectors, next to the mean of the sparse
vectors themselves, which tells how its words are written. A network of two
layers turns that into a probability, and a temperature fitted on labels set
aside makes the probability honest.

Scoring reads each text where it lies; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.columns import annotate, crc_bucket
from crashlens.llm.components import staged
from crashlens.llm.exchange import add_vectors
from crashlens.llm.gru import sigmoid
from crashlens.llm.words import Words, mix, slices, split_words

#: Most labelled documents that the classifier learns from; a random choice if there are more.
TRAINING_DOCS = 20_000
SLOTS, WIDTH, FORM_WIDTH, SIGNS = 1 << 15, 32, 64, 4
HIDDEN = 32
REPEATS = 3
DOCUMENT_WIDTH = WIDTH + FORM_WIDTH + REPEATS + 1
REACH = 2  # neighbours on either side that count as context


def _forms(words: Words) -> np.ndarray:
    """A fingerprint of how a word is written: its last two bytes, its first one's case, its length."""
    data, length = words.data.astype(np.uint64), words.ends - words.starts
    start = data[words.starts]
    case = np.where((start >= 65) & (start <= 90), 1, np.where(start < 65, 2, 0)).astype(np.uint64)
    last = data[words.ends - 1] | np.where(length > 1, data[np.maximum(words.ends - 2, 0)], 0) << np.uint64(8)
    return mix(last | case << np.uint64(16) | np.minimum(length, 20).astype(np.uint64) // np.uint64(4) << np.uint64(18))


def _signs(forms: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sparse random vector of each form: ``SIGNS`` places with a sign each."""
    for k in range(SIGNS):
        bits = forms >> np.uint64(12 * k)
        yield (bits & np.uint64(width - 1)).astype(np.int64), np.where(bits & np.uint64(1 << 11), 1.0, -1.0)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Sum of the neighbours' sparse vectors for each word slot."""
    total = np.zeros(SLOTS * WIDTH)
    for piece in slices(batches, "text"):
        words = split_words(piece.column("text"))
        forms, owner = _forms(words), words.owners()
        slot = (words.hashes() & np.uint64(SLOTS - 1)).astype(np.int64)
        for place, sign in _signs(forms, WIDTH):
            for away in range(1, REACH + 1):
                same = np.flatnonzero(owner[away:] == owner[:-away])
                np.add.at(total, slot[same] * WIDTH + place[same + away], sign[same + away])
                np.add.at(total, slot[same + away] * WIDTH + place[same], sign[same])
    yield total


@dataclass
class QualityModel:
    """Word vectors and network weights; a few megabytes, whatever the corpus."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def features(self, texts: pa.Array) -> np.ndarray:
        return document_vectors(texts, self.vectors)

    def probability(self, features: np.ndarray) -> np.ndarray:
        logits = _forward((features - self.center) / self.scale, self.layers)[-1]
        return sigmoid(np.clip(logits / self.temperature, -30, 30))


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean form vector of each text, repetition and length; zeros without words.

    Repetition is the share of words that also stand one, two or three places before.
    """
    words = split_words(texts)
    count, out = words.counts, np.zeros((len(texts), DOCUMENT_WIDTH))
    full = np.flatnonzero(count)
    if len(full):
        owner, size, hashes = words.owners(), np.maximum(count, 1), words.hashes()
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        out[full, :WIDTH] = np.add.reduceat(vectors[slot], words.first[full], axis=0)
        for place, sign in _signs(_forms(words), FORM_WIDTH):
            out[:, WIDTH : WIDTH + FORM_WIDTH] += np.bincount(owner * FORM_WIDTH + place, weights=sign,
                                            minlength=len(texts) * FORM_WIDTH).reshape(-1, FORM_WIDTH)
        for away in range(1, REPEATS + 1):
            same = (hashes[away:] == hashes[:-away]) & (owner[away:] == owner[:-away])
            out[:, WIDTH + FORM_WIDTH + away - 1] = np.bincount(owner[away:][same], minlength=len(texts))
        out[:, :-1] /= size[:, None]
        out[:, -1] = np.log1p(count)
    return out


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128) -> list[np.ndarray]:
    """Two layers, by Adam on the logistic loss with a little weight decay."""
    random = np.random.default_rng(11)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    turn = 0
    for _ in range(max(epochs, min(600, 30_000 // max(1, len(x) // batch)) // 4)):
        order = random.permutation(len(x))
        for at in range(0, len(x), batch):
            rows, turn = order[at : at + batch], turn + 1
            hidden, logits = _forward(x[rows], layers)
            wrong = (sigmoid(np.clip(logits, -30, 30)) - y[rows]) / len(rows)
            back = np.outer(wrong, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back, back.sum(axis=0), hidden.T @ wrong, wrong.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * layers[k]
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.001 * (slope * slope - square[k])
                layers[k] -= 0.002 * mean[k] / (1 - 0.9**turn) / (np.sqrt(square[k] / (1 - 0.999**turn)) + 1e-8)
    return layers


def _fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits that makes the labels likeliest."""
    choices = np.geomspace(0.5, 8, 60)
    losses = [np.mean(np.logaddexp(0, np.where(y > 0, -logits, logits) / t)) for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", folds: int = 5, most: int = TRAINING_DOCS) -> QualityModel:
    """Learn from the labelled documents whose key's CRC-32 is not divisible by ``folds``.

    At most ``most`` of them are used, chosen by a hash of the key. Rows with a
    null key or label teach nothing; of several labels of a key the lowest
    holds. Without any label every document gets one half.
    """
    chosen = labels.where((crc_bucket(key, folds) != 0) & F.col(label).isNotNull()).groupBy(F.col(key).alias("id")) \
        .agg(F.min(label).cast("double").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most)
    sample = staged(docs.sparkSession, docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "text", "label"), "sample")
    sums = add_vectors(sample, _context_sums, SLOTS * WIDTH).reshape(SLOTS, WIDTH)
    vectors = (sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1.0)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            found = document_vectors(piece.column("text"), shared.value).astype(np.float32)
            yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("label"),
                                              pa.array([row.tobytes() for row in found], pa.binary())],
                                             ["id", "label", "vector"])

    kind = T.StructType([sample.schema["id"], sample.schema["label"], T.StructField("vector", T.BinaryType())])
    rows = sorted(sample.mapInArrow(describe, kind).collect())
    width = DOCUMENT_WIDTH
    x = np.array([np.frombuffer(row["vector"], np.float32) for row in rows], dtype=np.float64).reshape(-1, width)
    y = np.array([row["label"] for row in rows])
    if not len(rows):
        return QualityModel(vectors, np.zeros(width), np.ones(width),
                            [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - center) / scale
    aside = np.random.default_rng(5).random(len(x)) < 0.15
    layers = _fit_network(x[~aside], y[~aside]) if (~aside).any() else _fit_network(x, y)
    temperature = _fit_temperature(_forward(x[aside], layers)[1], y[aside]) if aside.any() else 1.0
    return QualityModel(vectors, center, scale, layers, temperature)


def rate_quality(docs: DataFrame, model: QualityModel, result: str = "quality_score", text: str = "text") -> DataFrame:
    """``docs`` with the probability that each text is of good quality.

    Null and empty texts are rated too, as texts without words. All other
    columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array(shared.value.probability(shared.value.features(part)))

    return annotate(docs, text, result, T.DoubleType(), rate)
