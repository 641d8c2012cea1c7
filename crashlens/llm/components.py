"""Written intermediate tables, and small batches for Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import fresh_dir


#: Rows and bytes that go to a Python worker at a time. Texts are long, so
#: Spark's own row limit would take hundreds of megabytes outside the heap.
_BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
                 "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
#: Spark holds a whole row group in memory while it writes or reads one. Parquet
#: looks at the size of a group only every hundred rows by default, and a row of
#: encoded texts can have megabytes.
_ROW_GROUPS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1",
               "parquet.block.size.row.check.min": "1"}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send small batches to Python workers in the jobs that run inside."""
    before = {name: spark.conf.get(name) for name in _BATCH_LIMITS}
    for name, value in _BATCH_LIMITS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def staged(spark: SparkSession, table: DataFrame, label: str) -> DataFrame:
    """``table`` written to the shared folder and read back, which cuts its lineage."""
    path = fresh_dir(spark, label)
    with small_batches(spark):
        table.write.options(**_ROW_GROUPS).parquet(path)
    return spark.read.schema(table.schema).parquet(path)
