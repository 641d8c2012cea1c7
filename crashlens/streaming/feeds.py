"""Stream sources and the run loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def feed_stream(spark: SparkSession, path: str, schema: StructType,
                files_per_batch: int | None = None,
                file_format: str = "parquet") -> DataFrame:
    """Read the files landing in ``path`` as a stream with a fixed schema.

    ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise
    its failure if it stopped with one."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
