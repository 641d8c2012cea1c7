"""Table profiles: NULL and placeholder counts, repeats, key conflicts.

Column profiles scan their table once. They compute every count in a
single global aggregate (one row per table) and unpivot it afterwards, so
the work stays a map-side partial aggregate plus a tiny merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.relations import row_key, split_repeats

# The placeholder label counted by column profiles.
PLACEHOLDER = "NA"


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: row_count, null_count, na_count.

    ``na_count`` counts values exactly equal to ``NA``; it is 0 for columns
    that are not text.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append((F.count(F.lit(1)) - F.count(c)).alias(f"_null{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count(F.when(c == PLACEHOLDER, 1)).alias(f"_na{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_na{i}"))
    totals = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(field.name).alias("column_name"),
                 F.col(f"_null{i}").alias("null_count"),
                 F.col(f"_na{i}").alias("na_count"))
        for i, field in enumerate(df.schema.fields)])
    return (totals.select(F.col("_rows").alias("row_count"),
                          F.inline(entries))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    "row_count", "null_count", "na_count"))


def row_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row: row_count, distinct_rows (NULLs equal) and repeat_rows.

    A short hash is taken of every row; only rows that share theirs are
    compared in full, so the repeats are counted and not the distinct rows.
    """
    again, _ = split_repeats(df)
    per_row = again.groupBy(*row_key(again)).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = per_row.select(F.lit(0).alias("_row"), (F.col("_copies") - 1).alias("_repeats"))
    counted = df.select(F.lit(1).alias("_row"), F.lit(0).cast("bigint").alias("_repeats")).union(repeats)
    return counted.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_row"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_row") - F.col("_repeats")), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum("_repeats"), F.lit(0)).cast("bigint").alias("repeat_rows"))


def key_conflicts(df: DataFrame, keys, rows_name: str) -> DataFrame:
    """Keys carrying more than one distinct whole row.

    Returns the key columns, ``versions`` (distinct whole rows under the
    key) and ``rows_name`` (all rows under the key, repeats included). NULL
    is an ordinary key value. The first aggregate hashes on every column,
    so a hot key is spread across tasks before its versions are counted.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum("_copies").alias(rows_name))
            .filter(F.col("versions") >= 2))
