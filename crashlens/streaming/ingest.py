"""Streamed ingests: damages with key validation, persons paired to units.

Damages: each micro-batch is split into accepted rows (readable crash
number, as a 64-bit key) and quarantined rows (with a reason); both go to
their own table under ``batch_id=<n>`` with overwrite, so a replayed batch
replaces its own output and every input row lands in exactly one table.

Persons to units: streamed person rows are deduplicated in the state store
(a row seen in an earlier batch adds nothing), which keeps of each row the
columns of a pair and a fingerprint of the others. They are joined to the distinct
units, staged once before the stream starts as a table bucketed on the
join key. No batch repeats the units deduplication, and each batch
shuffles only its own person rows to meet the buckets; the units side is
read in place. Pairs are appended through the file sink, whose commit log
makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators.relations import (
    PERSON_PAIR_COLUMNS,
    UNIT_PAIR_COLUMNS,
    distinct_rows,
)
from crashlens.plans.quality import (
    accepted_damages,
    classify_damage_keys,
    quarantined_damages,
)

BATCH = "batch_id"


def _damages_writer(accepted_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_damage_keys(batch).persist()
        try:
            (accepted_damages(classified).write.mode("overwrite")
             .parquet(f"{accepted_path.rstrip('/')}/{BATCH}={batch_id}"))
            (quarantined_damages(classified).write.mode("overwrite")
             .parquet(f"{quarantine_path.rstrip('/')}/{BATCH}={batch_id}"))
        finally:
            classified.unpersist()
    return write


def damages_ingest_stream(damages: DataFrame, accepted_path: str,
                          quarantine_path: str, checkpoint: str,
                          until_caught_up: bool = True) -> StreamingQuery:
    """Start the damages ingest; see the module notes."""
    writer = (damages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_damages_writer(accepted_path, quarantine_path)))
    writer = (writer.trigger(availableNow=True) if until_caught_up
              else writer.trigger(processingTime="10 seconds"))
    return writer.start()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """An ingest table without its batch column."""
    return spark.read.parquet(path).drop(BATCH)


def stage_distinct_units(units: DataFrame, path: str, table_name: str,
                         buckets: int | None = None) -> DataFrame:
    """Write the distinct units rows, narrowed to the pair columns, as an
    external table ``table_name`` at ``path`` bucketed on
    (crash_id, unit_nbr). ``buckets`` defaults to the session's shuffle
    partition count. ``units`` is a stored table, which is read three times."""
    spark = units.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (distinct_rows(units, ("crash_id", "unit_nbr", *UNIT_PAIR_COLUMNS), stored=True)
     .repartition(buckets, "crash_id", "unit_nbr")  # one file for each bucket
     .write.mode("errorifexists")
     .bucketBy(buckets, "crash_id", "unit_nbr")
     .sortBy("crash_id", "unit_nbr")
     .option("path", path)
     .saveAsTable(table_name))
    return spark.table(table_name)


def person_units_stream(persons: DataFrame, staged_units: DataFrame,
                        output_path: str, checkpoint: str,
                        until_caught_up: bool = True) -> StreamingQuery:
    """Start pairing streamed persons with staged distinct units.

    A checkpoint that holds whole person rows as state, as earlier versions
    wrote them, cannot be continued: start with a new one and a new output.
    """
    pairs = (distinct_rows(persons, PERSON_PAIR_COLUMNS)
             .join(staged_units, ["crash_id", "unit_nbr"], "inner")
             .select(*PERSON_PAIR_COLUMNS, *UNIT_PAIR_COLUMNS))
    writer = (pairs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("path", output_path))
    writer = (writer.trigger(availableNow=True) if until_caught_up
              else writer.trigger(processingTime="10 seconds"))
    return writer.start()
