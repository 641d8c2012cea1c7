"""Report sinks and the daily report job."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import report_job
from crashlens.sinks import reports
from crashlens.sources.feeds import load_feeds
from tests.oracle import assert_same_rows


def _files(folder):
    return sorted(os.listdir(folder))


def _text(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def test_crash_report_lines_match_sql(spark, odd_dir):
    lines = jobs.crash_report_run(spark, odd_dir)
    assert_same_rows(lines, odd_dir, report_job.CRASH_REPORT_LINES_SQL)


def test_table_and_scalar_report_lines_match_sql(spark, odd_dir):
    assert_same_rows(jobs.write_table_report(spark, odd_dir), odd_dir,
                     report_job.TABLE_REPORT_LINES_SQL)
    assert_same_rows(jobs.write_scalar_report(spark, odd_dir), odd_dir,
                     report_job.SCALAR_REPORT_LINES_SQL)


def test_report_folders_hold_only_the_report(spark, sample_dir, tmp_path):
    persons, units, damages = load_feeds(spark, sample_dir)
    root = str(tmp_path / "out")
    paths = report_job.run_crash_report(spark, persons, units, damages, root)
    assert len(paths) == 8
    for n in range(1, 9):
        assert _files(f"{root}/Analytics{n}") == [f"Analytics{n}_Results.csv"]
    first = {n: _text(f"{root}/Analytics{n}/Analytics{n}_Results.csv")
             for n in range(1, 9)}
    report_job.run_crash_report(spark, persons, units, damages, root)
    again = {n: _text(f"{root}/Analytics{n}/Analytics{n}_Results.csv")
             for n in range(1, 9)}
    assert first == again


def test_csv_quoting_follows_rfc_4180(spark, tmp_path):
    rows = [("plain", 1), ("has, comma", 2), ('has "quote"', 3), (None, 4),
            ("line\nbreak", 5), ("  outer  ", 6), ("cr\rhere", 7), ("crlf\r\nhere", 8)]
    df = spark.createDataFrame(rows, "label string, rank int")
    folder = str(tmp_path / "rep")
    reports.write_table_report(df, folder, "r.csv",
                               header="LABEL,Rank", order_by=["rank"])
    with open(f"{folder}/r.csv", encoding="utf-8", newline="") as fh:
        text = fh.read()
    parsed = list(csv.reader(io.StringIO(text, newline="")))
    assert parsed[0] == ["LABEL", "Rank"]
    assert parsed[1:] == [["plain", "1"], ["has, comma", "2"], ['has "quote"', "3"],
                          ["", "4"], ["line\nbreak", "5"], ["  outer  ", "6"],
                          ["cr\rhere", "7"], ["crlf\r\nhere", "8"]]
    assert text.splitlines()[3] == '"has ""quote""",3'


def test_empty_and_null_results(spark, tmp_path):
    empty = spark.createDataFrame([], "veh_make_id string, rank int")
    folder = str(tmp_path / "empty")
    reports.write_table_report(empty, folder, "e.csv",
                               header="VEH_MAKE_ID,Rank", order_by=["rank"])
    assert _text(f"{folder}/e.csv") == "VEH_MAKE_ID,Rank\n"
    none = spark.createDataFrame([], "state string")
    reports.write_scalar_report(none, str(tmp_path / "none"), "n.txt")
    assert _text(str(tmp_path / "none" / "n.txt")) == ""
    null = spark.createDataFrame([(None,)], "state string")
    reports.write_scalar_report(null, str(tmp_path / "null"), "n.txt")
    assert _text(str(tmp_path / "null" / "n.txt")) == "\n"
    assert [tuple(r) for r in reports.read_file_lines(
        spark, str(tmp_path / "null")).collect()] == [(1, "")]


def test_rewrite_replaces_folder_and_failure_keeps_old(spark, tmp_path):
    folder = str(tmp_path / "rep")
    first = spark.createDataFrame([("A", 1), ("B", 2)], "k string, rank int")
    reports.write_table_report(first, folder, "first.csv", order_by=["rank"])
    second = spark.createDataFrame([("C", 1)], "k string, rank int")
    reports.write_table_report(second, folder, "second.csv", order_by=["rank"])
    assert _files(folder) == ["second.csv"]
    broken = second.withColumn("k", F.raise_error(F.lit("analysis failed")))
    with pytest.raises(Exception):
        reports.write_table_report(broken, folder, "third.csv", order_by=["rank"])
    assert _files(folder) == ["second.csv"]
    assert _text(f"{folder}/second.csv") == "k,rank\nC,1\n"


def test_failed_publish_keeps_old_report(spark, tmp_path):
    folder = str(tmp_path / "rep")
    first = spark.createDataFrame([("A", 1)], "k string, rank int")
    reports.write_table_report(first, folder, "first.csv")
    # A folder in the place of the new file makes the last step fail.
    os.makedirs(f"{folder}/second.csv/inside")
    with pytest.raises(Exception):
        reports.write_table_report(first, folder, "second.csv")
    assert _text(f"{folder}/first.csv") == "k,rank\nA,1\n"
    assert sorted(os.listdir(tmp_path)) == ["rep"]


def test_missing_feed_stops_before_any_report(spark, sample_dir, tmp_path):
    persons, units, damages = load_feeds(spark, sample_dir)
    with pytest.raises(ValueError):
        report_job.run_crash_report(spark, persons.drop("drvr_zip"), units,
                                    damages, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")
    with pytest.raises(Exception):
        load_feeds(spark, str(tmp_path / "no-such-folder"))


def test_command_line_report_from_parquet(spark, sample_dir, tmp_path):
    from crashlens import cli
    out = str(tmp_path / "cli-out")
    paths = cli.main(["report", "--format", "parquet",
                      "--persons", f"{sample_dir}/persons.parquet",
                      "--units", f"{sample_dir}/units.parquet",
                      "--damages", f"{sample_dir}/damages.parquet",
                      "--out", out], spark=spark)
    assert len(paths) == 8
    assert sorted(os.listdir(out)) == [f"Analytics{n}" for n in range(1, 9)]


def test_command_line_stops_on_missing_feed(spark, sample_dir, tmp_path):
    from crashlens import cli
    out = str(tmp_path / "cli-out")
    with pytest.raises(Exception):
        cli.main(["report", "--persons", str(tmp_path / "missing.csv"),
                  "--units", f"{sample_dir}/units.parquet",
                  "--damages", f"{sample_dir}/damages.parquet",
                  "--out", out], spark=spark)
    assert not os.path.exists(out)


def test_command_line_csv_feeds_match_parquet_run(spark, odd_dir, tmp_path):
    from crashlens import cli
    feeds = {}
    for name in ("persons", "units", "damages"):
        folder = str(tmp_path / f"{name}-csv")
        (spark.read.parquet(f"{odd_dir}/{name}.parquet").coalesce(2).write
         .option("header", "true").option("quote", '"').option("escape", '"')
         .option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(folder))
        feeds[name] = folder
    csv_out, parquet_out = str(tmp_path / "from-csv"), str(tmp_path / "from-parquet")
    cli.main(["report", "--persons", feeds["persons"], "--units", feeds["units"],
              "--damages", feeds["damages"], "--out", csv_out], spark=spark)
    cli.main(["report", "--format", "parquet",
              "--persons", f"{odd_dir}/persons.parquet",
              "--units", f"{odd_dir}/units.parquet",
              "--damages", f"{odd_dir}/damages.parquet", "--out", parquet_out],
             spark=spark)
    for n in range(1, 9):
        name = f"Analytics{n}/Analytics{n}_Results.csv"
        assert _text(f"{csv_out}/{name}") == _text(f"{parquet_out}/{name}"), name


def test_command_line_runs_one_query(spark, sample_dir, tmp_path):
    from crashlens import cli, jobs
    assert "top_speeding_makes" in cli.QUERY_NAMES and "crash_report_run" in cli.QUERY_NAMES
    out = str(tmp_path / "q")
    cli.main(["query", "makes_by_casualties", "--data-dir", sample_dir,
              "--out", out], spark=spark)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in jobs.makes_by_casualties(spark, sample_dir).collect())
    assert got == want


def test_command_line_exit_status(sample_dir, tmp_path):
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    base = [sys.executable, "-m", "crashlens.cli", "report", "--format", "parquet",
            "--units", f"{sample_dir}/units.parquet",
            "--damages", f"{sample_dir}/damages.parquet",
            "--shared-dir", str(tmp_path / "shared")]
    ok = subprocess.run(base + ["--persons", f"{sample_dir}/persons.parquet",
                                "--out", str(tmp_path / "ok")],
                        env=env, capture_output=True, timeout=600)
    assert ok.returncode == 0
    assert len(os.listdir(tmp_path / "ok")) == 8
    failed = subprocess.run(base + ["--persons", str(tmp_path / "missing"),
                                    "--out", str(tmp_path / "failed")],
                            env=env, capture_output=True, timeout=600)
    assert failed.returncode != 0
    assert not os.path.exists(tmp_path / "failed")
