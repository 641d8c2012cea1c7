"""Checked loading of feeds and merging of corrected crashes, on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sinks.merging import merge_crashes, replace_crashes
from crashlens.sources.checked_load import load_checked

SCHEMA = T.StructType([T.StructField("ID", T.LongType()), T.StructField("AGE", T.IntegerType()),
                       T.StructField("NAME", T.StringType())])


def test_failed_fields_are_reported(spark, tmp_path):
    feed = tmp_path / "feed.csv"
    feed.write_text('id,age,name\n1,NA,NA\n2,,\n3,"",""\n99999999999999999999,NA,"a, b"\n5,41,x\n')
    table, failures = load_checked(spark, str(feed), SCHEMA, str(tmp_path / "table"))
    assert table.columns == ["ID", "AGE", "NAME"]
    assert sorted(map(tuple, table.collect()), key=str) == sorted(
        [(1, None, "NA"), (2, None, None), (3, None, ""), (None, None, "a, b"), (5, 41, "x")], key=str)
    assert set(map(tuple, failures.collect())) == {("age", "NA", 2), ("age", "", 1), ("id", "99999999999999999999", 1)}


def test_merged_crashes_are_replaced_whole(spark, tmp_path):
    rows = "crash_id long, unit_nbr int, colour string"
    first = str(tmp_path / "first")
    spark.createDataFrame([(1, 1, "RED"), (1, 2, "RED"), (2, 1, "BLU"), (None, 1, "GRN")], rows).write.parquet(first)
    delivery = spark.createDataFrame([(1, 1, "TAN"), (1, 1, "TAN"), (3, 1, "WHI")], rows)
    want = sorted([(1, 1, "TAN"), (1, 1, "TAN"), (2, 1, "BLU"), (3, 1, "WHI"), (None, 1, "GRN")], key=str)
    spark.catalog.createTable("merged_units_test", path=first, source="parquet")
    try:
        for turn in ("second", "third"):  # the same delivery again changes nothing
            merged = merge_crashes(spark, "merged_units_test", delivery, str(tmp_path / turn))
            assert sorted(map(tuple, merged.collect()), key=str) == want
        broken = delivery.withColumn("colour", F.raise_error(F.lit("broken delivery")).cast("string"))
        with pytest.raises(Exception, match="broken delivery"):
            merge_crashes(spark, "merged_units_test", broken, str(tmp_path / "fourth"))
        assert sorted(map(tuple, spark.table("merged_units_test").collect()), key=str) == want
    finally:
        spark.sql("DROP TABLE merged_units_test")


def test_rows_of_other_crashes_stay_where_they_are(spark):
    stored = spark.range(0, 4000, 1, 4).selectExpr("id AS crash_id", "'RED' AS colour")
    delivery = spark.createDataFrame([(7, "TAN"), (4001, "WHI")], "crash_id int, colour string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = replace_crashes(stored, delivery).select("*", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((row.crash_id, row.colour) for row in merged) == sorted(
        [(n, "RED") for n in range(4000) if n != 7] + [(7, "TAN"), (4001, "WHI")])
    by_part = {}
    for row in merged:
        by_part.setdefault(row.part, []).append(row.crash_id)
    assert sum(len(ids) for ids in by_part.values() if len(ids) > 900 and max(ids) - min(ids) < 1000) > 3900
