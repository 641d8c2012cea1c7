"""Readers for the crash feeds.

CSV feeds are read with a header row and PERMISSIVE parsing, so a field
that does not parse as its declared type becomes NULL while the rest of
the row survives. The text ``NA`` is a real
label and is never read as NULL. Parquet tables are read as they are; all
analyses accept any DataFrame with the feed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from crashlens.sources.schemas import PERSONS_SCHEMA, UNITS_SCHEMA

# CSV options shared by the readers: quoted fields may hold commas and
# quotes (doubled); outer spaces are kept. An empty unquoted field
# is NULL while a quoted empty field ("") stays empty text: the parser
# reports an empty unquoted field as ``nullValue``, so that is set to a
# character that never occurs in the feeds (NUL) instead of the empty text.
CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "enforceSchema": "true",
}


def csv_reader(spark: SparkSession, multi_line: bool = False) -> DataFrameReader:
    """A reader with the feeds' CSV rules."""
    reader = spark.read.format("csv")
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    # Quoted line breaks need whole-file parsing, which reads each file in
    # one task; line-by-line parsing splits large files across tasks.
    return reader.option("multiLine", "true" if multi_line else "false")


def read_persons_csv(spark: SparkSession, path: str,
                     multi_line: bool = False) -> DataFrame:
    """Persons feed: 32 declared columns bound by position; header names unused.

    Set ``multi_line`` when quoted values may hold line breaks.
    """
    return csv_reader(spark, multi_line).schema(PERSONS_SCHEMA).load(path)


def read_units_csv(spark: SparkSession, path: str,
                   multi_line: bool = False) -> DataFrame:
    """Units feed: 37 declared columns bound by position; header names unused.

    Set ``multi_line`` when quoted values may hold line breaks.
    """
    return csv_reader(spark, multi_line).schema(UNITS_SCHEMA).load(path)


def read_damages_csv(spark: SparkSession, path: str,
                     multi_line: bool = False) -> DataFrame:
    """Damaged-property feed: every column text, names from the header.

    No type inference: a crash number such as `` 0012`` keeps its spaces and
    zeros. Columns keep the header's names; Spark finds them in any case.
    Set ``multi_line`` when quoted values may hold line breaks.
    """
    return csv_reader(spark, multi_line).option("inferSchema", "false").load(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_feeds(spark: SparkSession, data_dir: str
               ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The persons, units and damages tables stored under ``data_dir``."""
    return (load_table(spark, data_dir, "persons"),
            load_table(spark, data_dir, "units"),
            load_table(spark, data_dir, "damages"))
