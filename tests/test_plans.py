"""Physical plans: no Python in the hot path, no all-pairs joins,
filters at the scan, top-k instead of full sorts, bounded broadcasts."""

from __future__ import annotations

import pytest

from crashlens import jobs


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


LAZY_JOBS = [
    "male_fatalities", "two_wheelers", "two_wheelers_by_kind", "top_female_state",
    "female_states_at_max", "female_persons_by_state", "top_female_state_by_crashes",
    "persons_by_gender_and_severity", "makes_by_casualties", "casualties_by_make",
    "colour_counts", "top_colours", "licence_state_counts", "top_states",
    "top_makes_per_state", "crash_casualty_totals", "unit_damage_ratings",
    "person_units", "ethnicity_by_body_style_counts", "top_ethnicity_by_body_style",
    "top_alcohol_zips", "top_alcohol_zips_by_crashes", "alcohol_rows_by_zip",
    "fatalities_by_body_style", "top_speeding_makes", "speeding_rows_by_make",
    "unit_damages", "severe_damage_count", "severe_damage_crashes",
    "unmatched_persons", "orphan_damages", "feed_null_profile", "feed_row_profile",
    "unit_key_conflicts", "person_key_conflicts", "approx_female_crashes_by_state",
    "approx_alcohol_crashes_by_zip", "approx_distinct_vins_by_make",
    "top_speeding_makes_by_crashes", "fatalities_by_hour",
    "fatality_rate_by_restraint", "hit_and_run_by_state",
    "helmet_use_of_killed_riders", "alcohol_result_by_severity",
    "death_count_conflicts",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_all_pairs_join(spark, sample_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sample_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_filters_and_columns_reach_the_scan(spark, sample_dir):
    plan = _plan(jobs.male_fatalities(spark, sample_dir))
    assert "EqualTo(prsn_gndr_id,MALE)" in plan
    assert "ReadSchema: struct<prsn_injry_sev_id:string,prsn_gndr_id:string>" in plan
    speeding = _plan(jobs.top_speeding_makes(spark, sample_dir))
    assert "StringContains(contrib_factr_1_id,SPEED)" in speeding
    assert "Not(In(drvr_lic_type_id, [NA,UNKNOWN,UNLICENSED]))" in speeding


def test_top_n_is_a_top_k_not_a_global_window(spark, sample_dir):
    for name in ("top_colours", "top_states", "top_alcohol_zips",
                 "makes_by_casualties", "top_speeding_makes"):
        plan = _plan(getattr(jobs, name)(spark, sample_dir))
        assert "TakeOrderedAndProject" in plan, name


def test_top_lists_are_broadcast_into_semi_joins(spark, sample_dir):
    plan = _plan(jobs.top_speeding_makes(spark, sample_dir))
    assert plan.count("LeftSemi") >= 2
    assert "BroadcastExchange" in plan


def test_whole_table_rank_numbers_each_partition_apart(spark, sample_dir):
    plan = _plan(jobs.casualties_by_make(spark, sample_dir))
    assert "windowspecdefinition(_part" in plan


def test_dedup_combines_map_side(spark, sample_dir):
    plan = _plan(jobs.person_units(spark, sample_dir))
    # A partial and a final aggregate for each side's whole-row dedup.
    assert plan.count("HashAggregate") >= 4


def test_severe_damage_condition_filters_units_before_dedup(spark, sample_dir):
    plan = _plan(jobs.severe_damage_count(spark, sample_dir))
    # The ratings are derived after the dedup in the query, so a Filter on
    # the raw scale labels means the condition was pushed below it.
    filters = [line for line in plan.splitlines()
               if line.startswith("Condition") and "veh_dmag_scl" in line]
    assert filters


def test_hot_crash_join_is_split_by_adaptive_execution(spark):
    from pyspark.sql import functions as F

    from crashlens.operators.relations import person_units
    from crashlens.sources.schemas import PERSONS_SCHEMA, UNITS_SCHEMA

    def feed(schema, rows):
        # Made-up rows: a third of them belong to crash 1.
        cols = []
        for field in schema.fields:
            if field.name == "crash_id":
                value = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id"))
            elif field.name == "unit_nbr":
                value = F.lit(1)
            elif field.name == "prsn_nbr":
                value = F.hash(F.col("id"))
            else:
                value = F.lit(None)
            cols.append(value.cast(field.dataType).alias(field.name))
        return spark.range(rows).select(*cols)

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        counted = person_units(feed(PERSONS_SCHEMA, 30000), feed(UNITS_SCHEMA, 300)) \
            .groupBy("veh_make_id").count()
        rows = counted.collect()
        plan = counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    # The 100 hot unit rows are identical, so 10000 hot persons pair with
    # one unit; each other person pairs with the unit of the same id.
    hot = 10000 * 1
    others = sum(1 for i in range(300) if i % 3)
    assert rows[0]["count"] == hot + others
    assert "skew=true" in plan
