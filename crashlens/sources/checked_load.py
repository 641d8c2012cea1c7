"""Load a CSV feed into a typed table and report the fields that do not fit.

Every field is read as text first, so a value that does not read as its
column's type is kept for the report instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.feeds import csv_reader

#: Column of the written files that holds each row's failed fields.
_FAILED = "_failed_fields"


def load_checked(spark: SparkSession, feed: str, schema: T.StructType, path: str,
                 multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the feed's rows with the types of ``schema`` to the new folder ``path``.

    Returns the typed table and its failures, ``column_name`` (in lower case),
    ``field_text`` and ``fields``, the number of fields with that text. A
    failed field is NULL in the table; an empty unquoted field is NULL and does
    not fail. Columns are bound by position. The feed is read once: failures
    are stored beside the rows and counted from there.
    """
    as_text = T.StructType([T.StructField(field.name, T.StringType()) for field in schema])
    text = csv_reader(spark, multi_line).schema(as_text).load(feed)
    typed = {field.name: F.col(field.name).try_cast(field.dataType) for field in schema}
    failed = F.array_compact(F.array(*(
        F.when(F.col(name).isNotNull() & value.isNull(),
               F.struct(F.lit(name.lower()).alias("column_name"), F.col(name).alias("field_text")))
        for name, value in typed.items() if schema[name].dataType != T.StringType())))
    text.select(*(value.alias(name) for name, value in typed.items()), failed.alias(_FAILED)) \
        .write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    failures = written.select(F.explode(_FAILED).alias("field")).groupBy("field.column_name", "field.field_text") \
        .agg(F.count(F.lit(1)).alias("fields"))
    return written.drop(_FAILED), failures
