"""Keep the eight crash reports up to date without recounting stored crashes.

All eight answers follow from counts to which every crash adds its own part:
rows and pairs never span two crashes. So when crashes are delivered anew, the
counts change by what those crashes add now, less what they added before. Only
their rows are paired and counted; stored crashes are at most skimmed for them.

A store is a folder that only grows. Each delivery adds one batch to it: the rows
of the delivered crashes, their numbers, and the change of the counts, which is
written last. A batch without finished counts does not exist for readers, so a
failed delivery can simply be repeated. Loading the current feeds into a new store
now and then keeps the number of batches low.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.files import child_names, exists, remove_own_path
from crashlens.functions.columns import (
    ALCOHOL,
    FACTOR_COLUMNS,
    SPEED,
    casualties,
    contains_any,
    crash_key,
    is_licensed,
    is_two_wheeler,
)
from crashlens.operators.ranking import arg_max, rank_band, top_n, top_per_group
from crashlens.operators.relations import (
    PERSON_PAIR_COLUMNS,
    distinct_rows,
    distinct_unit_facts,
    join_pairs,
    keep_top_values,
    pair_damages,
    rows_with_keys,
)
from crashlens.plans import analyses
from crashlens.plans.report_job import check_feeds, publish_reports, stage_report
from crashlens.session import fresh_dir

FEEDS = ("persons", "units", "damages")
_LABELS = ("label_1", "label_2", "label_3")


def _crash(feed: str) -> Column:
    """The crash number of a feed's row; damages have it as text."""
    return crash_key("crash_id") if feed == "damages" else F.col("crash_id")


# ----------------------------------------------------------------- counts
def _tally(name: str, rows: DataFrame, labels: tuple[str, ...] = (), value: Column | None = None) -> DataFrame:
    value = F.lit(None).cast("long") if value is None else value
    keys = [F.col(label).cast("string") for label in labels] + [F.lit(None).cast("string")] * (3 - len(labels))
    return rows.select(F.lit(name).alias("count_of"), *(k.alias(n) for k, n in zip(keys, _LABELS, strict=True)),
                       value.alias("value")).groupBy("count_of", *_LABELS).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("value"), F.lit(0)).alias("total"),
        F.count("value").alias("filled"))


def report_counts(persons: DataFrame, units: DataFrame, damages: DataFrame, work: str) -> DataFrame:
    """What these crashes add to the counts behind the reports.

    The feeds are stored tables, since they are read several times. ``work``
    is a new folder for the distinct units and the person-unit pairs, which
    several counts read.
    """
    spark = persons.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    facts = stored(distinct_unit_facts(units, stored=True), "units")
    pairs = stored(join_pairs(distinct_rows(persons, PERSON_PAIR_COLUMNS, stored=True), facts), "pairs")
    severe = analyses.severe_damage_count(units, damages, pairs=pair_damages(facts, damages))
    tallies = [
        _tally("killed males", persons.where("prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED'")),
        _tally("two-wheelers", units.where(is_two_wheeler())),
        _tally("females", persons.where("prsn_gndr_id = 'FEMALE'"), ("drvr_lic_state_id",)),
        _tally("casualties", units.where("veh_make_id <> 'NA'"), ("veh_make_id",), casualties()),
        _tally("ethnicities", pairs, ("veh_body_styl_id", "prsn_ethnicity_id")),
        _tally("alcohol", pairs.where(contains_any(FACTOR_COLUMNS, ALCOHOL)).where("drvr_zip IS NOT NULL"),
               ("drvr_zip",)),
        _tally("severe damages", severe, value=F.col("n")),
        _tally("speeding", pairs.where(contains_any(FACTOR_COLUMNS, SPEED) & is_licensed("drvr_lic_type_id")),
               ("veh_make_id", "veh_color_id", "veh_lic_state_id")),
        _tally("colours", units, ("veh_color_id",)),
        _tally("states", units.where("veh_lic_state_id <> 'NA'"), ("veh_lic_state_id",)),
    ]
    return reduce(DataFrame.unionByName, tallies)


def answers(counts: DataFrame) -> dict[int, DataFrame]:
    """The answer of each report, from counts that are summed over all crashes."""
    def of(name: str, *labels: str) -> DataFrame:
        keys = [F.col(n).alias(label) for n, label in zip(_LABELS, labels, strict=False)]
        return counts.where((F.col("count_of") == name) & (F.col("rows") > 0)).select(*keys, "rows", "total", "filled")

    def number(name: str, column: str = "rows") -> DataFrame:
        return of(name).agg(F.coalesce(F.sum(column), F.lit(0)).alias("n"))

    makes = of("casualties", "veh_make_id").withColumn("casualties", F.when(F.col("filled") > 0, F.col("total")))
    speeding = keep_top_values(of("speeding", "veh_make_id", "veh_color_id", "veh_lic_state_id"), "veh_color_id",
                               top_n(of("colours", "veh_color_id"), "rows", "veh_color_id", 10))
    speeding = keep_top_values(speeding, "veh_lic_state_id",
                               top_n(of("states", "veh_lic_state_id"), "rows", "veh_lic_state_id", 25))
    zips = of("alcohol", "drvr_zip").withColumn("drvr_zip", F.col("drvr_zip").cast("int"))
    return {
        1: number("killed males"),
        2: number("two-wheelers"),
        3: arg_max(of("females", "drvr_lic_state_id"), "rows", "drvr_lic_state_id"),
        4: rank_band(makes, "casualties", "veh_make_id", 5, 15).select("veh_make_id", "rank"),
        5: top_per_group(of("ethnicities", "veh_body_styl_id", "prsn_ethnicity_id"), "veh_body_styl_id", "rows",
                         "prsn_ethnicity_id", 1).select("prsn_ethnicity_id", "veh_body_styl_id"),
        6: top_n(zips, "rows", "drvr_zip", 5).select("drvr_zip", "rank"),
        7: number("severe damages", "total"),
        8: top_n(speeding.groupBy("veh_make_id").agg(F.sum("rows").alias("rows")), "rows", "veh_make_id", 5)
        .select("veh_make_id", "rank"),
    }


# ------------------------------------------------------------------ store
def _batches(spark: SparkSession, store: str) -> tuple[list[int], int]:
    """The complete batches of a store, and a number for the next one."""
    names = {feed: [int(name.split("=")[1]) for name in child_names(spark, f"{store}/{feed}") if "=" in name]
             for feed in (*FEEDS, "crashes", "counts")}
    complete = [n for n in sorted(names["counts"]) if exists(spark, f"{store}/counts/batch={n}/_SUCCESS")]
    return complete, 1 + max((n for numbers in names.values() for n in numbers), default=-1)


def _part(spark: SparkSession, store: str, name: str, batches: list[int]) -> DataFrame:
    return spark.read.parquet(f"{store}/{name}").where(F.col("batch").isin(batches))


def _latest(spark: SparkSession, store: str, batches: list[int]) -> DataFrame:
    """The last batch of every crash that was delivered after the first load."""
    later = batches[1:]
    if not later:
        return spark.createDataFrame([], "number long, latest int")
    return _part(spark, store, "crashes", later).groupBy("number").agg(F.max("batch").alias("latest"))


def stored_feeds(spark: SparkSession, store: str, crashes: DataFrame | None = None) -> tuple[DataFrame, ...]:
    """The persons, units and damages of a store as they are now, of all crashes or of the given numbers."""
    batches, _ = _batches(spark, store)
    latest = _latest(spark, store, batches)
    if crashes is not None:
        least, most = crashes.agg(F.min("number"), F.max("number")).first()
    found = []
    for feed in FEEDS:
        rows = _part(spark, store, feed, batches)
        columns = [column for column in rows.columns if column != "batch"]
        if crashes is not None:  # lets the scan skip parts of the files that lie outside
            rows = rows_with_keys(rows.where(_crash(feed).between(F.lit(least), F.lit(most))), _crash(feed), crashes)
        rows = rows.join(latest, _crash(feed) == F.col("number"), "left")
        found.append(rows.where(F.col("batch") == F.coalesce("latest", F.lit(batches[0]))).select(*columns))
    return tuple(found)


def add_crashes(spark: SparkSession, store: str, persons: DataFrame, units: DataFrame, damages: DataFrame,
                crashes: DataFrame | None = None) -> None:
    """Load the feeds into a new store, or replace the delivered crashes of an existing one.

    ``crashes`` has the column ``crash_id``: every crash that the delivery
    settles, by default those that its rows name. Each of them has exactly the
    delivery's rows afterwards, in all three feeds, and none where the delivery
    has none. Rows without a crash number stay as first loaded; in later
    deliveries they are left out. Adding the same delivery again changes
    nothing. Two deliveries must not be added at the same time. The feeds of a
    delivery are read three times, so they should be stored tables or files.
    """
    check_feeds(persons, units, damages)
    store, feeds = store.rstrip("/"), dict(zip(FEEDS, (persons, units, damages), strict=True))
    batches, batch = _batches(spark, store)
    if batches:
        if crashes is None:
            crashes = reduce(DataFrame.unionByName,
                             (rows.select(_crash(feed).alias("crash_id")) for feed, rows in feeds.items()))
        folder = f"{store}/crashes/batch={batch}"
        crashes.select(F.col("crash_id").cast("long").alias("number")).where("number IS NOT NULL").distinct() \
            .write.parquet(folder)
        delivered = spark.read.parquet(folder)
        feeds = {feed: rows_with_keys(rows, _crash(feed), delivered) for feed, rows in feeds.items()}
    for feed, rows in feeds.items():
        rows.write.parquet(f"{store}/{feed}/batch={batch}")
    work = fresh_dir(spark, "report-counts")
    try:
        counts = report_counts(*(spark.read.parquet(f"{store}/{feed}/batch={batch}") for feed in FEEDS), f"{work}/new")
        if batches:
            for feed, rows in zip(FEEDS, stored_feeds(spark, store, delivered), strict=True):
                rows.write.parquet(f"{work}/replaced/{feed}")
            before = report_counts(*(spark.read.parquet(f"{work}/replaced/{feed}") for feed in FEEDS), f"{work}/old")
            counts = counts.unionByName(before.withColumns({n: -F.col(n) for n in ("rows", "total", "filled")}))
        summed_counts(counts).coalesce(1).write.parquet(f"{store}/counts/batch={batch}")
    finally:
        remove_own_path(spark, work)


def summed_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("count_of", *_LABELS).agg(*(F.sum(n).alias(n) for n in ("rows", "total", "filled")))


def refresh_reports(spark: SparkSession, store: str, out_root: str, parallelism: int = 4) -> list[str]:
    """Replace the eight report files under ``out_root`` by answers from the store's counts.

    All lines are written aside first: a failure there leaves the earlier
    reports as they were. Returns the file paths.
    """
    store, work = store.rstrip("/"), fresh_dir(spark, "report-refresh")
    batches, _ = _batches(spark, store)
    try:
        summed_counts(_part(spark, store, "counts", batches)).coalesce(1).write.parquet(f"{work}/counts")
        found = answers(spark.read.parquet(f"{work}/counts"))
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            staged = [job.result() for job in
                      [pool.submit(stage_report, n, answer, work) for n, answer in found.items()]]
            return publish_reports(spark, staged, out_root, pool)
    finally:
        remove_own_path(spark, work)
