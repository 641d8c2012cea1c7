"""The daily crash report: eight analyses, one report file each.

``run_crash_report`` reads nothing itself: it takes the three feeds as
DataFrames, checks them, answers the eight analyses and replaces
``<out_root>/Analytics<n>/Analytics<n>_Results.csv`` for n = 1..8.

Order of work:

1. Check that every feed has the columns the analyses read. A missing or
   unreadable feed stops the run before any report is touched.
2. Stage the distinct units, narrowed to the columns the analyses read,
   and then the distinct person-unit pairs, as Parquet tables in the shared
   folder. Units are deduplicated once for both pairings; three analyses
   read the person pairs; the staged tables cut lineage, so a lost
   executor does not redo the deduplication and joins.
3. Stage all eight reports' lines. A failure here leaves every earlier
   report in place.
4. Publish the eight reports, each replacing its folder whole.
5. Remove the staging folders this run created.

The work of steps 2 to 4 is a set of Spark jobs submitted from a thread
pool as soon as their inputs exist, so a stage that runs in few tasks
leaves the cluster to the others.

Any failure raises; nothing is logged and swallowed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.relations import (
    PERSON_PAIR_COLUMNS,
    distinct_rows,
    distinct_unit_facts,
    join_pairs,
    pair_damages,
)
from crashlens.plans import analyses
from crashlens.session import fresh_dir
from crashlens.files import remove_own_path
from crashlens.sinks.reports import (
    publish_staged,
    stage_scalar_report,
    stage_table_report,
)

# Columns each feed must provide.
REQUIRED_COLUMNS = {
    "persons": ("crash_id", "unit_nbr", "prsn_nbr", "prsn_gndr_id",
                "prsn_injry_sev_id", "prsn_ethnicity_id", "drvr_zip",
                "drvr_lic_type_id", "drvr_lic_state_id"),
    "units": ("crash_id", "unit_nbr", "unit_desc_id", "veh_body_styl_id",
              "veh_make_id", "veh_color_id", "veh_lic_state_id",
              "fin_resp_type_id", "veh_dmag_scl_1_id", "veh_dmag_scl_2_id",
              "contrib_factr_1_id", "contrib_factr_2_id",
              "contrib_factr_p1_id", "tot_injry_cnt", "death_cnt"),
    "damages": ("crash_id", "damaged_property"),
}

# Headers of the table reports.
MAKE_RANK_HEADER = "VEH_MAKE_ID,Rank"
ETHNICITY_HEADER = "PRSN_ETHNICITY_ID,VEH_BODY_STYL_ID"
ZIP_HEADER = "DRVR_ZIP"


def check_feeds(persons: DataFrame, units: DataFrame,
                damages: DataFrame) -> None:
    """Raise ValueError if a feed lacks a column the analyses read."""
    for name, df in (("persons", persons), ("units", units),
                     ("damages", damages)):
        found = {c.lower() for c in df.columns}
        missing = [c for c in REQUIRED_COLUMNS[name] if c not in found]
        if missing:
            raise ValueError(f"{name} feed lacks columns {missing}")


def report_name(n: int) -> str:
    return f"Analytics{n}"


def report_file_name(n: int) -> str:
    return f"Analytics{n}_Results.csv"


# How each table report is written; the others hold one value.
TABLE_REPORTS = {
    4: {"header": MAKE_RANK_HEADER, "order_by": ["rank"]},
    5: {"header": ETHNICITY_HEADER, "order_by": ["veh_body_styl_id"]},
    6: {"header": ZIP_HEADER, "columns": ["drvr_zip"], "order_by": ["rank"]},
    8: {"header": MAKE_RANK_HEADER, "order_by": ["rank"]},
}


def _single_feed_reports(persons, units):
    return [(1, analyses.male_fatalities(persons)), (2, analyses.two_wheelers(units)),
            (3, analyses.top_female_state(persons)), (4, analyses.makes_by_casualties(units))]


def _pair_reports(persons, units, pairs):
    return [(5, analyses.top_ethnicity_by_body_style(persons, units, pairs)),
            (6, analyses.top_alcohol_zips(persons, units, pairs=pairs)),
            (8, analyses.top_speeding_makes(persons, units, pairs=pairs))]


def stage_report(n: int, answer: DataFrame, work: str) -> tuple[int, str]:
    """Write the lines of report ``n`` under ``work``; returns the number and the new folder."""
    staging = f"{work}/{report_name(n)}"
    if n in TABLE_REPORTS:
        stage_table_report(answer, staging, **TABLE_REPORTS[n])
    else:
        stage_scalar_report(answer, staging)
    return n, staging


def publish_reports(spark: SparkSession, staged: list[tuple[int, str]], out_root: str,
                    pool: ThreadPoolExecutor) -> list[str]:
    """Replace the report files under ``out_root`` by staged ones."""
    jobs = [pool.submit(publish_staged, spark, staging, f"{out_root.rstrip('/')}/{report_name(n)}",
                        report_file_name(n)) for n, staging in sorted(staged)]
    return [job.result() for job in jobs]


def run_crash_report(spark: SparkSession, persons: DataFrame,
                     units: DataFrame, damages: DataFrame, out_root: str,
                     parallelism: int = 4) -> list[str]:
    """Answer the eight analyses and replace one report file per analysis.

    Independent Spark jobs run concurrently (up to ``parallelism``): the
    single-feed reports start at once, next to the two deduplications; the
    damage report starts when the distinct units are staged, and the
    pair reports when the pairs are. Returns the eight report file paths.
    """
    check_feeds(persons, units, damages)
    work = fresh_dir(spark, "crash-report")

    def staged_table(df, name):
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            units_done = pool.submit(staged_table, distinct_unit_facts(units),
                                     "units")
            persons_done = pool.submit(
                staged_table,
                distinct_rows(persons, PERSON_PAIR_COLUMNS), "persons")
            jobs = [pool.submit(stage_report, n, answer, work)
                    for n, answer in _single_feed_reports(persons, units)]
            facts = units_done.result()
            jobs.append(pool.submit(stage_report, 7, analyses.severe_damage_count(
                units, damages, pairs=pair_damages(facts, damages)), work))
            pairs = staged_table(join_pairs(persons_done.result(), facts),
                                 "person_units")
            jobs += [pool.submit(stage_report, n, answer, work)
                     for n, answer in _pair_reports(persons, units, pairs)]
            return publish_reports(spark, [job.result() for job in jobs], out_root, pool)
    finally:
        remove_own_path(spark, work)


# ----------------------------------------------------------- expected lines
# SQL stating the lines each report holds, over tables persons, units and
# damages: (report, line_no, line).
CSV_FIELD_SQL = ("CASE WHEN {c} IS NULL THEN '' "
                 "WHEN regexp_matches({c}, '[,\"\\r\\n]') "
                 "THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END")


def _scalar_lines_sql(report: str, value_sql: str, column: str) -> str:
    return (f"SELECT '{report}' AS report, 1 AS line_no, "
            f"coalesce(CAST({column} AS VARCHAR), '') AS line FROM ({value_sql}) s")


def _make_rank_lines_sql(report: str, ranked_sql: str, first_rank: int) -> str:
    field = CSV_FIELD_SQL.format(c="veh_make_id")
    return (f"SELECT '{report}' AS report, 1 AS line_no, '{MAKE_RANK_HEADER}' AS line "
            f"UNION ALL SELECT '{report}', CAST(rank - {first_rank} + 2 AS INTEGER), "
            f"{field} || ',' || CAST(rank AS VARCHAR) FROM ({ranked_sql}) r")


CRASH_REPORT_LINES_SQL = "\nUNION ALL\n".join([
    _scalar_lines_sql("Analytics1", analyses.MALE_FATALITIES_SQL, "n"),
    _scalar_lines_sql("Analytics2", analyses.TWO_WHEELERS_SQL, "n"),
    _scalar_lines_sql("Analytics3", analyses.TOP_FEMALE_STATE_SQL,
                      "drvr_lic_state_id"),
    _make_rank_lines_sql("Analytics4", analyses.MAKES_BY_CASUALTIES_SQL, 5),
    f"SELECT 'Analytics5' AS report, 1 AS line_no, '{ETHNICITY_HEADER}' AS line",
    "SELECT 'Analytics5', CAST(1 + row_number() OVER "
    "(ORDER BY veh_body_styl_id ASC NULLS LAST) AS INTEGER), "
    + CSV_FIELD_SQL.format(c="prsn_ethnicity_id") + " || ',' || "
    + CSV_FIELD_SQL.format(c="veh_body_styl_id")
    + f" FROM ({analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL}) e",
    f"SELECT 'Analytics6' AS report, 1 AS line_no, '{ZIP_HEADER}' AS line",
    "SELECT 'Analytics6', CAST(rank + 1 AS INTEGER), CAST(drvr_zip AS VARCHAR) "
    f"FROM ({analyses.TOP_ALCOHOL_ZIPS_SQL}) z",
    _scalar_lines_sql("Analytics7", analyses.SEVERE_DAMAGE_COUNT_SQL, "n"),
    _make_rank_lines_sql("Analytics8", analyses.TOP_SPEEDING_MAKES_SQL, 1),
])

# Lines of makes ranked 5th to 15th written as a table report.
TABLE_REPORT_LINES_SQL = (
    "SELECT line_no, line FROM ("
    + _make_rank_lines_sql("t", analyses.MAKES_BY_CASUALTIES_SQL, 5) + ") l")

# The line of killed male person rows written as a scalar report.
SCALAR_REPORT_LINES_SQL = (
    "SELECT line_no, line FROM ("
    + _scalar_lines_sql("s", analyses.MALE_FATALITIES_SQL, "n") + ") l")
