"""Data-quality checks, profiles, staged tables and approximate counts."""

from __future__ import annotations


import pytest

from crashlens import jobs
from crashlens.plans import quality
from tests.oracle import assert_same_rows

CASES = [
    ("unmatched_persons", quality.UNMATCHED_PERSONS_SQL),
    ("damage_key_quarantine", quality.DAMAGE_KEY_QUARANTINE_SQL),
    ("orphan_damages", quality.ORPHAN_DAMAGES_SQL),
    ("feed_row_profile", quality.FEED_ROW_PROFILE_SQL),
    ("unit_key_conflicts", quality.UNIT_KEY_CONFLICTS_SQL),
    ("person_key_conflicts", quality.PERSON_KEY_CONFLICTS_SQL),
    ("distinct_persons", quality.DISTINCT_PERSONS_SQL),
    ("distinct_units", quality.DISTINCT_UNITS_SQL),
    ("distinct_damages", quality.DISTINCT_DAMAGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


def test_null_profile_matches_sql(spark, odd_dir):
    assert_same_rows(jobs.feed_null_profile(spark, odd_dir), odd_dir,
                     quality.FEED_NULL_PROFILE_SQL)


def test_quarantine_and_accepted_partition_the_feed(spark, odd_dir, tmp_path):
    damages = spark.read.parquet(f"{odd_dir}/damages.parquet")
    accepted, quarantine = quality.write_damage_split(damages, str(tmp_path / "split"))
    n_acc = spark.read.parquet(accepted).count()
    n_q = spark.read.parquet(quarantine).count()
    assert n_acc + n_q == damages.count()
    assert n_q > 0
    assert_same_rows(spark.read.parquet(accepted).select("crash_key", "damaged_property"),
                     odd_dir, quality.ACCEPTED_DAMAGES_SQL)


def test_crash_key_parsing(spark):
    from crashlens.functions.columns import crash_key, crash_key_reason
    # Made-up crash numbers, including junk text and out-of-range values.
    rows = [(" 0012 ",), ("12",), ("N/A",), ("",), ("  ",), (None,),
            ("9223372036854775807",), ("9223372036854775808",), ("1.5",),
            ("#REF",), ("-7",)]
    df = spark.createDataFrame(rows, "t string").select(
        crash_key("t").alias("k"), crash_key_reason("t").alias("r"))
    got = [tuple(r) for r in df.collect()]
    assert got == [(12, None), (12, None), (None, "not a number"),
                   (None, "not a number"), (None, "not a number"),
                   (None, "missing"), (9223372036854775807, None),
                   (None, "not a number"), (None, "not a number"),
                   (None, "not a number"), (-7, None)]


def _within_five_percent(estimates: dict, exact: dict) -> None:
    assert set(estimates) == set(exact)
    for key, value in exact.items():
        assert abs(estimates[key] - value) <= 0.05 * value, (key, estimates[key], value)


@pytest.mark.parametrize("sample", ["odd", "sf0.1"])
def test_female_crash_estimates_within_five_percent(spark, sample):
    import os
    from crashlens.plans import analyses
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    persons = spark.read.parquet(f"{data_dir}/persons.parquet")
    est = {r[0]: r[1] for r in jobs.approx_female_crashes_by_state(spark, data_dir).collect()}
    exact = {r["drvr_lic_state_id"]: r["crashes"]
             for r in analyses.female_persons_by_state(persons).collect()}
    _within_five_percent(est, exact)


@pytest.mark.parametrize("sample", ["odd", "sf0.1"])
def test_vin_estimates_within_five_percent(spark, sample):
    import os
    from pyspark.sql import functions as F
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    units = spark.read.parquet(f"{data_dir}/units.parquet")
    est = {r[0]: r[1] for r in jobs.approx_distinct_vins_by_make(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in units.groupBy("veh_make_id")
             .agg(F.count_distinct("vin")).collect()}
    _within_five_percent(est, exact)


def test_alcohol_estimates_within_five_percent(spark, odd_dir):
    est = {r[0]: r[1] for r in jobs.approx_alcohol_crashes_by_zip(spark, odd_dir).collect()}
    exact = {r["drvr_zip"]: r["crashes"]
             for r in jobs.alcohol_rows_by_zip(spark, odd_dir).collect()}
    _within_five_percent(est, exact)

