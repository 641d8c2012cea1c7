"""Running counts and totals over streamed feeds.

Each aggregate runs in ``update`` mode: a micro-batch emits only the groups
it changed. ``foreachBatch`` writes those rows to ``<table>/batch_id=<n>``
with overwrite, so replaying a batch after a restart rewrites the same
folder instead of adding to it. The streaming state (one row per group)
lives in the checkpoint; the current value of a group is its row from the
latest batch that touched it (``latest_values``).

The change tables grow with every batch. ``compact_changes`` writes the
current rows through a finished batch B as a snapshot under another path
(``through=B``); readers given that path start from the newest snapshot
and read only the changes after B, which partition pruning on the batch
column keeps cheap. Old change folders can then be expired by the
table's retention policy; this library deletes nothing.

Distinct crashes cannot be counted inside a streaming aggregate, so the
licence-state stream keeps one state row per (state, crash) with its row
count; the per-state figures are summed from those rows when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.files import child_names, exists
from crashlens.functions.columns import casualties, is_two_wheeler

BATCH = "batch_id"


def _changelog_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{table_path.rstrip('/')}/{BATCH}={batch_id}"))
    return write


def start_running_aggregate(stream: DataFrame, keys: list[str],
                            aggs: list[Column], table_path: str,
                            checkpoint: str,
                            until_caught_up: bool = True) -> StreamingQuery:
    """Start a grouped (or, with no keys, global) running aggregate.

    With ``until_caught_up`` the query processes the files present when it
    starts and then stops; otherwise it keeps running, one micro-batch
    every ten seconds.
    """
    grouped = stream.groupBy(*keys).agg(*aggs)
    writer = (grouped.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(table_path)))
    writer = (writer.trigger(availableNow=True) if until_caught_up
              else writer.trigger(processingTime="10 seconds"))
    return writer.start()


def _newest_snapshot(spark: SparkSession, snapshot_path: str | None):
    """(batch, path) of the newest complete snapshot, or None."""
    if not snapshot_path:
        return None
    root = snapshot_path.rstrip("/")
    done = [int(name.split("=", 1)[1]) for name in child_names(spark, root)
            if name.startswith("through=")
            and exists(spark, f"{root}/{name}/_SUCCESS")]
    if not done:
        return None
    newest = max(done)
    return newest, f"{root}/through={newest}"


def _changes(spark: SparkSession, table_path: str,
             snapshot_path: str | None, upto: int | None = None) -> DataFrame:
    """Change rows from the newest snapshot on (the snapshot's rows tagged
    with its batch), optionally only through batch ``upto``."""
    changes = spark.read.parquet(table_path)
    batch_type = changes.schema[BATCH].dataType
    snapshot = _newest_snapshot(spark, snapshot_path)
    if snapshot is not None:
        through, path = snapshot
        base = (spark.read.parquet(path)
                .withColumn(BATCH, F.lit(through).cast(batch_type))
                .select(*changes.columns))
        changes = changes.filter(F.col(BATCH) > through).unionByName(base)
    if upto is not None:
        changes = changes.filter(F.col(BATCH) <= upto)
    return changes


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    grouped = changes.groupBy(*keys) if keys else changes.groupBy()
    return grouped.agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v)
                                               for v in values])


def latest_values(spark: SparkSession, table_path: str, keys: list[str],
                  snapshot_path: str | None = None) -> DataFrame:
    """The current row of every group: its row from the latest batch.

    With ``snapshot_path``, starts from the newest complete snapshot and
    reads only the changes after it. A partial aggregate per key
    (``max_by`` over the batch id) keeps this a map-side reduction even for
    a hot key.
    """
    return _latest(_changes(spark, table_path, snapshot_path), keys)


def compact_changes(spark: SparkSession, table_path: str, keys: list[str],
                    snapshot_path: str) -> int | None:
    """Write the current rows through the newest finished batch as a
    snapshot ``<snapshot_path>/through=<batch>``; returns that batch.

    The newest change folder may still be written by a running stream, so
    the snapshot stops one batch short of it. Returns None when there is
    nothing new to compact.
    """
    prefix = f"{BATCH}="
    batches = sorted(int(name[len(prefix):])
                     for name in child_names(spark, table_path.rstrip("/"))
                     if name.startswith(prefix))
    if len(batches) < 2:
        return None
    through = batches[-2]
    previous = _newest_snapshot(spark, snapshot_path)
    if previous is not None and previous[0] >= through:
        return None
    (_latest(_changes(spark, table_path, snapshot_path, upto=through), keys)
     .write.mode("errorifexists")
     .parquet(f"{snapshot_path.rstrip('/')}/through={through}"))
    return through


def male_fatalities_stream(persons: DataFrame, table_path: str,
                           checkpoint: str, **kw) -> StreamingQuery:
    """Running count of killed male person rows: one value, ``n``."""
    kept = persons.filter((F.col("prsn_gndr_id") == "MALE")
                          & (F.col("prsn_injry_sev_id") == "KILLED"))
    return start_running_aggregate(kept, [], [F.count(F.lit(1)).alias("n")],
                                   table_path, checkpoint, **kw)


def two_wheelers_stream(units: DataFrame, table_path: str, checkpoint: str,
                        **kw) -> StreamingQuery:
    """Running count of two-wheeler unit rows: one value, ``n``."""
    return start_running_aggregate(units.filter(is_two_wheeler()), [],
                                   [F.count(F.lit(1)).alias("n")],
                                   table_path, checkpoint, **kw)


def casualties_by_make_stream(units: DataFrame, table_path: str,
                              checkpoint: str, **kw) -> StreamingQuery:
    """Running injuries-plus-deaths per make, ``NA`` and NULL dropped."""
    kept = units.filter(F.col("veh_make_id") != "NA")
    return start_running_aggregate(kept, ["veh_make_id"],
                                   [F.sum(casualties()).alias("casualties")],
                                   table_path, checkpoint, **kw)


def female_state_counts_stream(persons: DataFrame, table_path: str,
                               checkpoint: str, **kw) -> StreamingQuery:
    """Running female rows per (licence state, crash)."""
    kept = persons.filter(F.col("prsn_gndr_id") == "FEMALE")
    return start_running_aggregate(kept, ["drvr_lic_state_id", "crash_id"],
                                   [F.count(F.lit(1)).alias("female_rows")],
                                   table_path, checkpoint, **kw)


def read_scalar_count(spark: SparkSession, table_path: str,
                      snapshot_path: str | None = None) -> DataFrame:
    """Current value of a running count; 0 before any row matched, and
    before the first batch wrote its table."""
    if not exists(spark, table_path):
        return spark.range(1).select(F.lit(0).cast("bigint").alias("n"))
    current = latest_values(spark, table_path, [], snapshot_path)
    return current.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
                          .alias("n"))


def read_casualties_by_make(spark: SparkSession, table_path: str,
                            snapshot_path: str | None = None) -> DataFrame:
    """Current injuries-plus-deaths total per make."""
    return latest_values(spark, table_path, ["veh_make_id"], snapshot_path)


def read_female_state_counts(spark: SparkSession, table_path: str,
                             snapshot_path: str | None = None) -> DataFrame:
    """Female rows and distinct crashes per licence state, so far."""
    per_crash = latest_values(spark, table_path,
                              ["drvr_lic_state_id", "crash_id"], snapshot_path)
    return (per_crash.groupBy("drvr_lic_state_id")
            .agg(F.sum("female_rows").cast("bigint").alias("female_rows"),
                 F.count(F.lit(1)).alias("crashes")))
