"""Connected components of a large graph, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import fresh_dir


def _stored(links: DataFrame) -> DataFrame:
    """``links`` written to the shared folder and read back, which cuts their lineage."""
    path = fresh_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``links`` has columns ``a`` and ``b``, integers, in any order and number;
    rows with a null are left out. Returns ``node`` and ``component`` for each
    node of a link.

    Every round hangs the larger neighbours of a node, and then its smaller
    ones, on its smallest neighbour, so long chains shrink by half and the
    links end as stars around the smallest nodes. Minima are combined before
    each shuffle, and adaptive execution splits the joins of popular nodes.
    """
    links = _stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = _stored(small.unionByName(lower.select("a", F.col("least").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
