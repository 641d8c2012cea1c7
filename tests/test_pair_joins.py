"""Pairing joins must not gather one side in the driver, however small it looks."""

import pytest

from crashlens.operators.relations import unit_damages
from crashlens.plans import analyses, approx
from crashlens.sources.schemas import PERSONS_SCHEMA, UNITS_SCHEMA


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder, tables = tmp_path_factory.mktemp("feeds"), []
    for name, schema in (("persons", PERSONS_SCHEMA), ("units", UNITS_SCHEMA)):
        row = [1 if field.name.lower() in ("crash_id", "unit_nbr") else None for field in schema]
        spark.createDataFrame([row], schema).write.parquet(f"{folder}/{name}")
        tables.append(spark.read.parquet(f"{folder}/{name}"))
    return tables


@pytest.mark.parametrize("analysis", [
    analyses.alcohol_rows_by_zip,
    approx.approx_alcohol_crashes_by_zip,
    analyses.speeding_make_counts,
    analyses.top_alcohol_zips,
    analyses.top_alcohol_zips_by_crashes,
    analyses.top_speeding_makes_by_crashes,
    analyses.top_speeding_makes,
])
def test_pairs_are_merged_not_broadcast(feeds, analysis):
    plan = analysis(*feeds)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_damages_are_merged_not_broadcast(spark, feeds, tmp_path):
    spark.createDataFrame([("1", "FENCE")], "crash_id string, damaged_property string").write.parquet(f"{tmp_path}/damages")
    pairs = unit_damages(feeds[1], spark.read.parquet(f"{tmp_path}/damages"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and pairs.count() == 1
