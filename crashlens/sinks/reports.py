"""Single-file reports with stable names, replaced whole.

A report is a small, final result (a scalar or a top-N table), so it is
written by one task as one file. Writing happens in two steps:

1. *Stage*: the lines are computed and written to a staging folder that
   this run creates. Any failure in the analysis happens here, before the
   report folder is touched, so the earlier report stays in place.
2. *Publish*: the staged lines are written to one file beside the report
   folder, which then takes the stable name in a single rename that replaces
   the earlier file. A failure up to there leaves the earlier report as it was.
   Whatever else lies in the folder, such as reports of other names or part
   files of a stopped run, is moved to the shared folder, not deleted.

Readers see the old report or the new one, never a partial one, wherever
the file system replaces a file in one step, as HDFS and local disks do.

Table lines are comma-separated: NULL is an empty field and a value holding
a comma, a double quote or a line break is enclosed in double quotes with
inner quotes doubled. Scalar lines hold the value as text without quoting;
NULL gives an empty line and no row gives an empty file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.files import (
    child_names,
    file_system,
    is_checksummed,
    move_into,
    remove_own_path,
    replace_file,
)
from crashlens.functions.columns import csv_field
from crashlens.session import fresh_dir

__all__ = ["publish_staged", "read_file_lines", "read_report_lines",
           "report_table_lines", "stage_scalar_report", "stage_table_report",
           "write_scalar_report", "write_table_report"]


def report_table_lines(df: DataFrame, header: str, columns: list[str],
                       order_by: list[str]) -> DataFrame:
    """Lines of a table report: the header, then one line per row.

    Returns ``_block`` (0 for the header, 1 for data), the sort keys
    ``_o0, _o1, ...`` taken from ``order_by`` and ``line``.
    """
    line = F.concat_ws(",", *[csv_field(F.col(f"`{c}`")) for c in columns])
    data = df.select(F.lit(1).alias("_block"),
                     *[F.col(f"`{c}`").alias(f"_o{i}")
                       for i, c in enumerate(order_by)],
                     line.alias("line"))
    head = df.sparkSession.range(1).select(
        F.lit(0).alias("_block"),
        *[F.lit(None).cast(df.schema[c].dataType).alias(f"_o{i}")
          for i, c in enumerate(order_by)],
        F.lit(header).alias("line"))
    return head.unionByName(data)


def _stage_lines(lines: DataFrame, n_keys: int, staging: str) -> None:
    sort_cols = [F.col("_block")] + [F.col(f"_o{i}").asc_nulls_last()
                                     for i in range(n_keys)]
    (lines.repartition(1).sortWithinPartitions(*sort_cols).select("line")
     .write.mode("errorifexists").text(staging))


def _publish(spark: SparkSession, staging: str, folder: str,
             file_name: str) -> str:
    folder = folder.rstrip("/")
    incoming = f"{folder.rpartition('/')[0]}/_incoming-{uuid.uuid4().hex[:12]}"
    fs, hfolder = file_system(spark, folder)
    try:
        # Split only at line feeds, so a quoted carriage return inside a value
        # is copied unchanged.
        (spark.read.text(staging, lineSep="\n").coalesce(1)
         .write.mode("errorifexists").option("lineSep", "\n").text(incoming))
        parts = [name for name in child_names(spark, incoming) if name.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {incoming}, found {len(parts)}")
        fs.mkdirs(hfolder)
        replace_file(spark, f"{incoming}/{parts[0]}", f"{folder}/{file_name}")
    finally:
        remove_own_path(spark, incoming)
    _clear_around(spark, folder, file_name)
    return f"{folder}/{file_name}"


def _clear_around(spark: SparkSession, folder: str, file_name: str) -> None:
    """Move everything but the report out of its folder, to the shared folder.

    The checksum file that came with the report is this run's own and goes.
    """
    fs, hfolder = file_system(spark, folder)
    # Checksumming file systems hide their checksum files from listings.
    raw = fs.getRawFileSystem() if is_checksummed(fs) else fs
    aside = None
    for status in raw.listStatus(hfolder):
        name = status.getPath().getName()
        if name == f".{file_name}.crc":
            raw.delete(status.getPath(), False)
        elif name != file_name:
            aside = aside or fresh_dir(spark, "replaced-reports")
            move_into(spark, raw, status.getPath(), aside)


def stage_table_report(df: DataFrame, staging: str, header: str | None = None,
                       columns: list[str] | None = None,
                       order_by: list[str] | None = None) -> None:
    """Compute a table report's lines into ``staging`` (a new folder).

    ``columns`` are written (default: all), the header defaults to their
    names, and data lines follow ``order_by`` ascending, NULL last.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    header = header if header is not None else ",".join(columns)
    order_by = list(order_by) if order_by is not None else []
    _stage_lines(report_table_lines(df, header, columns, order_by),
                 len(order_by), staging)


def stage_scalar_report(df: DataFrame, staging: str) -> None:
    """Compute a scalar report's line into ``staging`` (a new folder).

    ``df`` has one column and at most one row.
    """
    value = F.coalesce(F.col(f"`{df.columns[0]}`").cast("string"), F.lit(""))
    df.select(value.alias("line")).repartition(1).write.mode(
        "errorifexists").text(staging)


def write_table_report(df: DataFrame, folder: str, file_name: str,
                       header: str | None = None,
                       columns: list[str] | None = None,
                       order_by: list[str] | None = None) -> str:
    """Write ``df`` as one CSV file ``folder/file_name`` with a header line.

    The lines are staged in a new folder under the session's shared folder
    first. Returns the file path.
    """
    spark = df.sparkSession
    staging = fresh_dir(spark, "report-staging")
    try:
        stage_table_report(df, staging, header, columns, order_by)
        return _publish(spark, staging, folder, file_name)
    finally:
        remove_own_path(spark, staging)


def write_scalar_report(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a one-value result as a single headerless line."""
    spark = df.sparkSession
    staging = fresh_dir(spark, "report-staging")
    try:
        stage_scalar_report(df, staging)
        return _publish(spark, staging, folder, file_name)
    finally:
        remove_own_path(spark, staging)


def publish_staged(spark: SparkSession, staging: str, folder: str,
                   file_name: str) -> str:
    """Publish lines staged earlier into ``folder/file_name``."""
    return _publish(spark, staging, folder, file_name)


def _lines_of(files: DataFrame) -> DataFrame:
    text = F.col("value")
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(text, r"\n\z", ""), "\n", -1))
    return files.select("*", F.posexplode(lines).alias("_pos", "line")).withColumn(
        "line_no", (F.col("_pos") + 1).cast("int"))


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the files in ``folder``: line_no from 1, line."""
    files = spark.read.text(folder, wholetext=True)
    return _lines_of(files).select("line_no", "line")


def read_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every report file under ``root``.

    Columns: report (the folder name), line_no from 1, line. Hidden files
    are not reports.
    """
    files = (spark.read.text(f"{root.rstrip('/')}/*/*", wholetext=True)
             .withColumn("report", F.regexp_extract(
                 F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)))
    return _lines_of(files).select("report", "line_no", "line")
