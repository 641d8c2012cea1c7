"""Merge a delivery of corrected crashes into a stored table.

The merged rows are written to a new folder, and only then does the table
point to it, in one catalog change. Readers see the old table or the new one,
a failed merge leaves the old one as it was, and the old folder stays for
whoever still reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.relations import split_by_hash


def replace_crashes(stored: DataFrame, delivery: DataFrame, key: str = "crash_id") -> DataFrame:
    """``stored`` with every crash of ``delivery`` replaced whole, or added.

    A delivered crash has exactly the delivery's rows, repeats included; all
    others keep theirs. Rows without a crash number count as one crash. Stored
    rows that surely belong to no delivered crash are not shuffled.
    """
    delivered = delivery.select(delivery[key].alias("_delivered")).distinct()
    # Equal keys hash alike only if their types agree.
    common = stored.select(key).union(delivery.select(key)).schema[0].dataType
    maybe, kept = split_by_hash(stored, F.xxhash64(F.col(key).cast(common)),
                                delivered.select(F.xxhash64(F.col("_delivered").cast(common)).alias("_key_hash")))
    replaced = maybe.join(delivered, maybe[key].eqNullSafe(delivered["_delivered"]), "left_anti")
    return kept.union(replaced).unionByName(delivery.select(stored.columns))


def merge_crashes(spark: SparkSession, table: str, delivery: DataFrame, path: str, key: str = "crash_id") -> DataFrame:
    """Replace the delivered crashes in the external Parquet table ``table``.

    ``path`` is a new folder for the merged rows. Merging the same delivery
    again gives the same rows. Two merges into one table must not overlap.
    """
    replace_crashes(spark.table(table), delivery, key).write.mode("errorifexists").parquet(path)
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
