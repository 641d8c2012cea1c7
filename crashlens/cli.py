"""Command line for the daily crash report.

    spark-submit --py-files crashlens.zip crashlens/cli.py report \\
        --persons PERSONS --units UNITS --damages DAMAGES --out OUT_ROOT \\
        [--format csv|parquet] [--multi-line]

(or ``python -m crashlens.cli report ...`` where pyspark is installed).

    ... crashlens/cli.py query NAME --data-dir DIR --out PATH [--format parquet|csv]

runs one analysis of ``crashlens.jobs`` by name over the Parquet tables in
DIR and writes its result to PATH.

CSV feeds are read with their declared schemas (persons, units) or as text
named by the header (damages). The run exits with status 0 only when all
eight reports were replaced; any failure propagates as an error status.
Staging goes to ``--shared-dir`` if given, else to the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from crashlens import jobs
from crashlens.plans.report_job import run_crash_report
from crashlens.session import build_session
from crashlens.sources.feeds import (
    read_damages_csv,
    read_persons_csv,
    read_units_csv,
)


# Analyses runnable by name: every public function of crashlens.jobs.
QUERY_NAMES = {name for name, value in vars(jobs).items()
               if callable(value) and not name.startswith("_")
               and getattr(value, "__module__", "") == jobs.__name__}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crashlens")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="run the daily crash report")
    report.add_argument("--persons", required=True)
    report.add_argument("--units", required=True)
    report.add_argument("--damages", required=True)
    report.add_argument("--out", required=True, help="report root folder")
    report.add_argument("--format", choices=("csv", "parquet"), default="csv")
    report.add_argument("--multi-line", action="store_true",
                        help="CSV values may hold quoted line breaks")
    report.add_argument("--shared-dir",
                        help="cluster-wide folder for staging (checkpoint folder); "
                             "default: the session's spark.checkpoint.dir")
    query = commands.add_parser("query", help="run one analysis by name")
    query.add_argument("name", choices=sorted(QUERY_NAMES))
    query.add_argument("--data-dir", required=True,
                       help="folder with persons/units/damages Parquet tables")
    query.add_argument("--out", required=True)
    query.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser


def read_feeds(spark: SparkSession, args) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feeds named on the command line."""
    if args.format == "parquet":
        return (spark.read.parquet(args.persons), spark.read.parquet(args.units),
                spark.read.parquet(args.damages))
    return (read_persons_csv(spark, args.persons, args.multi_line),
            read_units_csv(spark, args.units, args.multi_line),
            read_damages_csv(spark, args.damages, args.multi_line))


def run_query(spark: SparkSession, name: str, data_dir: str, out: str,
              file_format: str = "parquet") -> str:
    """Write the result of analysis ``name`` over ``data_dir`` to ``out``."""
    if name in jobs.TABLE_WRITERS and file_format == "parquet":
        getattr(jobs, name)(spark, data_dir, out)
        return out
    result = getattr(jobs, name)(spark, data_dir)
    writer = result.write.mode("errorifexists")
    if file_format == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.format(file_format).save(out)
    return out


def main(argv: list[str] | None = None,
         spark: SparkSession | None = None) -> list[str]:
    """Run a command; returns the paths written."""
    args = _parser().parse_args(argv)
    session = spark or build_session()
    if args.command == "query":
        return [run_query(session, args.name, args.data_dir, args.out, args.format)]
    if args.shared_dir:
        session.sparkContext.setCheckpointDir(args.shared_dir)
    persons, units, damages = read_feeds(session, args)
    paths = run_crash_report(session, persons, units, damages, args.out)
    for path in paths:
        print(path)
    return paths


if __name__ == "__main__":
    main(sys.argv[1:])
