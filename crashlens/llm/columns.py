"""Add computed columns to a table of documents without moving its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.words import slices


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it in any case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(docs: DataFrame, text: str, result: str, kind: T.DataType,
             compute: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]) -> DataFrame:
    """``docs`` with a column ``result`` that ``compute`` derives from the texts.

    ``compute`` gets the texts of one partition as a series of arrays, each of
    bounded size, and gives one array of type ``kind`` for each of them. Rows
    stay where they are: there is no shuffle, and every other column passes
    through unchanged.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(result, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def texts() -> Iterator[pa.Array]:
            for piece in slices(batches, text):
                waiting.append(piece)
                yield piece.column(text)

        for values in compute(texts()):
            piece = waiting.pop(0)
            yield pa.RecordBatch.from_arrays([*piece.columns, values], [*piece.schema.names, result])

    return docs.mapInArrow(run, schema)


def crc_bucket(key: str, buckets: int) -> F.Column:
    """The CRC-32 of the key's text, modulo ``buckets``; null keys are in bucket 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % buckets, F.lit(0))
