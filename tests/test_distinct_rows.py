import re

import pytest
from pyspark.sql import functions as F

from crashlens.operators import relations
from crashlens.operators.profiling import row_profile
from crashlens.operators.relations import distinct_rows, drop_repeats, rows_with_keys, split_by_hash
from crashlens.plans.vehicles import distinct_records

SCHEMA = "id long, a string, b string, n int, x double"
ROWS = [(1, "p", None, 1, 0.0), (1, None, "p", 1, 0.0), (1, "p", None, 1, -0.0), (1, "p", "", 1, 0.0),
        (1, "p1:q", "r", 1, None), (1, "p", "1:qr", 1, None), (1, "p", None, None, 0.0), (2, None, None, None, None),
        (2, None, None, None, None)]


def test_rows_that_differ_anywhere_stay_apart(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    expected = sorted(row.id for row in table.dropDuplicates().collect())
    assert expected == [1] * 6 + [2]
    assert sorted(row.id for row in distinct_rows(table, ["id"]).collect()) == expected
    assert sorted(row.id for row in distinct_rows(table, ["id"], stored=True).collect()) == expected
    assert row_profile(table, "t").first().asDict() == {
        "table_name": "t", "row_count": 9, "distinct_rows": 7, "repeat_rows": 2}


@pytest.mark.parametrize("narrowed", [
    lambda table: distinct_rows(table, ["id"]),
    lambda table: distinct_records(table, ["id"]),
    lambda table: row_profile(table, "t"),
])
def test_other_columns_are_not_shuffled(spark, narrowed):
    plan = narrowed(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert keys and not any(re.search(r"\b[abn]#", key) for key in keys)


def test_only_rows_with_a_repeat_are_shuffled_whole(spark, tmp_path):
    # Rows 0 to 999 come once, row 1000 three times, row 1001 twice with zeros of either sign.
    table = spark.range(1000).selectExpr("id", "cast(id as string) a", "cast(null as string) b", "0 n", "0.0D x")
    more = [(1000, None, "q", 1, None)] * 3 + [(1001, "p", None, 1, 0.0), (1001, "p", None, 1, -0.0)]
    table.union(spark.createDataFrame(more, SCHEMA)).write.parquet(f"{tmp_path}/table")
    table = spark.read.parquet(f"{tmp_path}/table")
    found = drop_repeats(table)
    assert found.schema == table.schema
    assert sorted(row.id for row in found.collect()) == list(range(1002))
    row_hash = F.xxhash64("id")
    maybe, surely_not = split_by_hash(table, row_hash, spark.range(990, 995).select(F.xxhash64("id")))
    assert {row.id for row in maybe.collect()} >= set(range(990, 995))
    assert surely_not.count() > 990 and maybe.count() + surely_not.count() == 1005


@pytest.mark.parametrize("bits", [relations.MAP_BITS, 64])  # in 64 bits, most keys are taken for others
def test_rows_are_kept_by_key_whatever_the_hash(spark, monkeypatch, bits):
    monkeypatch.setattr(relations, "MAP_BITS", bits)
    rows = spark.createDataFrame([(n % 200, f"row {n}") for n in range(600)] + [(None, "no key"), (7, "row 7")], "id long, a string")
    keys = spark.createDataFrame([(n,) for n in range(0, 400, 7)], "number long")
    expected = rows.join(keys, rows["id"] == keys["number"], "left_semi")
    found = rows_with_keys(rows, F.col("id"), keys)
    assert found.schema == rows.schema
    assert sorted(found.collect()) == sorted(expected.collect())
    assert rows_with_keys(rows, F.col("id"), keys.limit(0)).count() == 0


def test_rows_without_a_repeat_are_profiled_by_a_short_hash(spark):
    table = spark.createDataFrame([(n, f"row {n}", None, n, 0.5) for n in range(50)], SCHEMA)
    for rows, expected in ((table, ("t", 50, 50, 0)), (table.limit(0), ("t", 0, 0, 0))):
        profile = row_profile(rows, "t")
        assert tuple(profile.collect()[0]) == expected
        plan = profile._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "isFinalPlan=true" in plan and "sha2" not in plan
