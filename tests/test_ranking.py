"""Ranking operators: ties, NULLs, bands and whole-table numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens.operators.ranking import (
    arg_max,
    number_rows,
    rank_band,
    rank_order,
    rows_at_max,
    top_n,
    top_per_group,
)


def _counts(spark):
    rows = [("b", 5), ("a", 5), (None, 5), ("c", 7), ("d", None), ("e", 1)]
    return spark.createDataFrame(rows, "k string, n long")


def test_top_n_breaks_ties_by_key_nulls_last(spark):
    got = [tuple(r) for r in top_n(_counts(spark), "n", "k", 5).collect()]
    assert got == [("c", 7, 1), ("a", 5, 2), ("b", 5, 3), (None, 5, 4), ("e", 1, 5)]


def test_top_n_fewer_rows_and_null_metric_last(spark):
    got = [tuple(r) for r in top_n(_counts(spark), "n", "k", 10).collect()]
    assert got[-1] == ("d", None, 6) and len(got) == 6


def test_rank_band_keeps_absolute_ranks(spark):
    got = [tuple(r) for r in rank_band(_counts(spark), "n", "k", 2, 3).collect()]
    assert got == [("a", 5, 2), ("b", 5, 3)]
    assert rank_band(_counts(spark), "n", "k", 9, 15).count() == 0


def test_arg_max_and_rows_at_max(spark):
    assert arg_max(_counts(spark), "n", "k").collect()[0][0] == "c"
    tied = spark.createDataFrame([("x", 3), (None, 3), ("y", 1)], "k string, n long")
    assert sorted(rows_at_max(tied, "n").collect(), key=str) == sorted(
        [("x", 3), (None, 3)], key=str)
    empty = spark.createDataFrame([], "k string, n long")
    assert rows_at_max(empty, "n").count() == 0
    assert arg_max(empty, "n", "k").count() == 0


def test_top_per_group(spark):
    rows = [("s1", "m1", 3), ("s1", "m2", 3), ("s1", "m3", 9), ("s2", None, 2),
            ("s2", "m1", 2), (None, "m9", 1)]
    df = spark.createDataFrame(rows, "g string, k string, n long")
    got = {(r["g"], r["rank"]): r["k"] for r in top_per_group(df, "g", "n", "k", 2)
           .select("g", "k", "rank").collect()}
    assert got == {("s1", 1): "m3", ("s1", 2): "m1", ("s2", 1): "m1",
                   ("s2", 2): None, (None, 1): "m9"}


def test_number_rows_matches_a_global_row_number(spark):
    # Many partitions and many ties, so partition boundaries fall inside ties.
    df = (spark.range(0, 5000, numPartitions=13)
          .select((F.col("id") % 37).alias("n"),
                  F.when(F.col("id") % 101 == 0, None)
                  .otherwise(F.format_string("k%05d", F.col("id"))).alias("k"),
                  F.col("id")))
    order = rank_order("n", ["k", "id"])
    got = {r["id"]: r["rank"] for r in number_rows(df, order).collect()}
    want = {r["id"]: r["rank"] for r in df.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 5001))


def test_number_rows_on_empty_input(spark):
    empty = spark.createDataFrame([], "k string, n long")
    assert number_rows(empty, rank_order("n", "k")).count() == 0


def test_number_rows_without_exchange_reuse(spark):
    df = spark.range(0, 2000, numPartitions=9).select(
        (F.col("id") % 13).alias("n"), F.col("id").cast("string").alias("k"))
    order = rank_order("n", "k")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["k"]: r["rank"] for r in number_rows(df, order).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    want = {r["k"]: r["rank"] for r in df.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_number_rows_with_a_column_outside_the_order(spark, reuse):
    df = spark.range(0, 60_000, numPartitions=12).select(
        (F.col("id") % 97).alias("n"), F.col("id").cast("string").alias("k"),
        F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    order = rank_order("n", "k")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {r["k"]: r["rank"] for r in number_rows(df, order).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    want = {r["k"]: r["rank"] for r in df.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
