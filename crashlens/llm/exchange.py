"""Send large numbers of 64-bit fingerprints to the task that owns their range.

One row for each fingerprint would cost far more than the fingerprint itself.
Here a row carries all fingerprints of a batch that fall into one range, as
packed arrays, and a plain Spark shuffle brings the rows of a range together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.words import slices

#: Pieces of text (see ``words.slices``) whose fingerprints travel together.
BATCH_SLICES = 16


def range_count(spark: SparkSession) -> int:
    """Ranges to split the fingerprints into: a few for each shuffle partition, so they spread evenly."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_cuts(ascending: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges begins in ascending fingerprints, and the end."""
    lowest = [np.uint64(-(-(r << 64) // ranges)) for r in range(1, ranges)]
    inner = np.searchsorted(ascending, np.array(lowest, dtype=np.uint64), side="left")
    return np.concatenate([[0], inner, [len(ascending)]]).astype(np.int64)


def text_batches(batches: Iterator[pa.RecordBatch], column: str,
                 size: int = BATCH_SLICES) -> Iterator[list[pa.RecordBatch]]:
    """Pieces of bounded text size, a few at a time."""
    pieces = slices(batches, column)
    while group := list(islice(pieces, size)):
        yield group


def add_vectors(rows: DataFrame, vectors: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                length: int) -> np.ndarray:
    """The sum of the vectors that ``vectors`` makes from each partition of ``rows``.

    Each task adds up its own, and the sums meet in pieces, so neither a task
    nor the driver holds more than a few vectors of this length.
    """
    pieces = min(64, length)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for vector in vectors(batches):
            total = vector.astype(np.float64) if total is None else total + vector
        if total is not None:
            yield pa.RecordBatch.from_pydict({"piece": pa.array(range(pieces), pa.int32()),
                                              "sums": [part.tobytes() for part in np.array_split(total, pieces)]})

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(values)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(sums, pa.int32()),
                                          "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "piece int, sums binary"
    found = {row["piece"]: np.frombuffer(row["sums"]) for row in
             rows.mapInArrow(first, schema).repartition("piece").mapInArrow(second, schema).collect()}
    return np.concatenate([found[piece] for piece in range(pieces)]) if found else np.zeros(length)
