"""Deterministic ranking: top-N, rank bands, best per group, numbering.

Every ranking orders by a metric descending (NULL last) and breaks ties by
the key ascending by code point, NULL last, so results never depend on
partitioning or input order.

Plan shapes, chosen so no step gathers an unbounded set into one task:

- ``top_n`` is ``ORDER BY ... LIMIT n``, which Spark runs as a per-partition
  top-k followed by a merge of at most ``n`` rows per partition
  (TakeOrderedAndProject). Numbering happens on those ``n`` rows only.
- ``top_per_group`` is a row_number window partitioned by the group; Spark
  adds a partial per-group limit before the shuffle (WindowGroupLimit).
- ``number_rows`` numbers a whole table: a range-partitioned sort, written
  once, a per-partition row number, and per-partition offsets computed from one
  count per partition (a table bounded by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import shared_dir


def rank_order(metric: str, keys) -> list[Column]:
    """Metric descending with NULL last, then keys ascending with NULL last."""
    if isinstance(keys, str):
        keys = [keys]
    return [F.desc_nulls_last(metric)] + [F.asc_nulls_last(k) for k in keys]


def top_n(df: DataFrame, metric: str, keys, n: int,
          rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in rank order, with their rank 1..n.

    Fewer rows give fewer results. ``rank_col=None`` leaves the rank out.
    """
    order = rank_order(metric, keys)
    top = df.orderBy(*order).limit(n)
    if rank_col is None:
        return top
    # At most n rows reach this window, and they already sit in one
    # partition after the limit.
    return top.withColumn(rank_col,
                          F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_band(df: DataFrame, metric: str, keys, lo: int, hi: int,
              rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``lo`` to ``hi`` inclusive, keeping their absolute rank."""
    return top_n(df, metric, keys, hi, rank_col).filter(F.col(rank_col) >= lo)


def top_per_group(df: DataFrame, group, metric: str, keys, n: int = 1,
                  rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows of each group, numbered 1..n within the group."""
    if isinstance(group, str):
        group = [group]
    window = Window.partitionBy(*group).orderBy(*rank_order(metric, keys))
    return (df.withColumn(rank_col, F.row_number().over(window).cast("int"))
              .filter(F.col(rank_col) <= n))


def arg_max(df: DataFrame, metric: str, key: str) -> DataFrame:
    """The one key with the largest metric (ties to the smaller key)."""
    return top_n(df, metric, key, 1, rank_col=None).select(key)


def rows_at_max(df: DataFrame, metric: str) -> DataFrame:
    """All rows whose metric equals the largest one; empty input, no rows.

    The maximum is a one-row aggregate, broadcast into an equi-join.
    """
    peak = df.agg(F.max(metric).alias("_peak"))
    return (df.join(F.broadcast(peak), F.col(metric) == F.col("_peak"))
              .drop("_peak"))


def number_rows(df: DataFrame, order: list[Column],
                rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Number every row 1..N in ``order``, which must be a total order.

    Tables of more than two thousand million rows need ``rank_type`` "long".

    Runs distributed: the range-partitioned sort keeps partitions in order,
    each partition numbers its own rows, and the start of each partition
    comes from a running sum over one count per partition. The sorted rows
    are written to the shared folder when this is called, because both uses
    must see the same partition boundaries, which Spark samples anew for
    every plan; that starts a Spark job.
    """
    shared_dir(df.sparkSession)
    part = (df.repartitionByRange(*order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    local = part.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return (local.join(F.broadcast(starts), "_part")
                 .withColumn(rank_col, (F.col("_start") + F.col("_pos")).cast(rank_type))
                 .drop("_part", "_pos", "_start"))
