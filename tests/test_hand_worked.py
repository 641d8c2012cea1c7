"""Analyses over small tables with ties, NULLs and repeats, against answers worked by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.functions.columns import crash_key_reason, death_hour
from crashlens.plans import analyses, approx, quality
from crashlens.sources.schemas import PERSONS_SCHEMA, UNITS_SCHEMA
from crashlens.streaming.ingest import stage_distinct_units


def table(spark, schema, rows):
    """Rows given by the columns that matter; all others are NULL."""
    names = [field.name.lower() for field in schema.fields]
    full = [tuple(row.get(name) for name in names) for row in rows]
    return spark.createDataFrame(full, schema).toDF(*names)


def unit(crash, number=1, **values):
    return {"crash_id": crash, "unit_nbr": number, **values}


def answers(df):
    return [tuple(row) for row in df.collect()]


def test_top_colours_and_states(spark):
    units = table(spark, UNITS_SCHEMA, [
        unit(1, veh_color_id="RED", veh_lic_state_id="B"), unit(1, veh_color_id="RED", veh_lic_state_id="B"),
        unit(2, veh_color_id="BLU", veh_lic_state_id="A"), unit(3, veh_color_id="BLU", veh_lic_state_id="A"),
        unit(4, veh_color_id=None, veh_lic_state_id="NA"), unit(5, veh_color_id="GRN", veh_lic_state_id="NA"),
        unit(6, veh_color_id="GRN", veh_lic_state_id="NA"), unit(7, veh_color_id="GRN", veh_lic_state_id="C")])
    assert analyses.top_colours(units, 2).select("veh_color_id", "rank").collect() == [("GRN", 1), ("BLU", 2)]
    assert analyses.top_states(units, 3).select("veh_lic_state_id", "rank").collect() == [
        ("A", 1), ("B", 2), ("C", 3)]


def test_top_alcohol_zips(spark):
    units = table(spark, UNITS_SCHEMA, [
        unit(1, contrib_factr_1_id="UNDER INFLUENCE - ALCOHOL"), unit(2, contrib_factr_p1_id="HAD ALCOHOL"),
        unit(3, contrib_factr_1_id="UNSAFE SPEED"), unit(2, contrib_factr_p1_id="HAD ALCOHOL")])
    persons = table(spark, PERSONS_SCHEMA, [
        {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, "drvr_zip": 70002},
        {"crash_id": 2, "unit_nbr": 1, "prsn_nbr": 1, "drvr_zip": 70001},
        {"crash_id": 2, "unit_nbr": 1, "prsn_nbr": 1, "drvr_zip": 70001},
        {"crash_id": 2, "unit_nbr": 1, "prsn_nbr": 2, "drvr_zip": None},
        {"crash_id": 3, "unit_nbr": 1, "prsn_nbr": 1, "drvr_zip": 70003}])
    zips = [row["drvr_zip"] for row in analyses.top_alcohol_zips(persons, units).collect()]
    assert zips == [70001, 70002]


def test_top_speeding_makes(spark):
    fast = {"contrib_factr_1_id": "UNSAFE SPEED", "veh_color_id": "RED", "veh_lic_state_id": "A"}
    units = table(spark, UNITS_SCHEMA, [
        unit(1, veh_make_id="Y", **fast), unit(2, veh_make_id="X", **fast), unit(3, veh_make_id="Z", **fast),
        unit(4, veh_make_id="W", **{**fast, "contrib_factr_1_id": None})])
    persons = table(spark, PERSONS_SCHEMA, [
        {"crash_id": crash, "unit_nbr": 1, "prsn_nbr": 1, "drvr_lic_type_id": kind}
        for crash, kind in ((1, "DRIVER LICENSE"), (2, "DRIVER LICENSE"), (3, "UNLICENSED"), (4, "DRIVER LICENSE"))])
    makes = [row["veh_make_id"] for row in analyses.top_speeding_makes(persons, units).collect()]
    assert makes == ["X", "Y"]


def test_top_makes_per_state(spark):
    units = table(spark, UNITS_SCHEMA, [
        unit(n, veh_lic_state_id="A", veh_make_id=make) for n, make in enumerate("DDCCBBAE")])
    rows = analyses.top_makes_per_state(units).orderBy("rank").collect()
    assert [row["veh_make_id"] for row in rows] == ["B", "C", "D"]


def test_unit_key_conflicts(spark):
    units = table(spark, UNITS_SCHEMA, [
        unit(1, vin="a"), unit(1, vin="a"), unit(2, vin="a"), unit(2, vin="b"), unit(2, vin="b"), unit(3)])
    rows = quality.unit_key_conflicts(units).collect()
    assert [(row["crash_id"], row["unit_nbr"], row["versions"]) for row in rows] == [(2, 1, 2)]


def test_alcohol_result_by_severity(spark):
    persons = table(spark, PERSONS_SCHEMA, [
        {"crash_id": 1, "prsn_nbr": 1, "prsn_alc_rslt_id": "Positive", "prsn_injry_sev_id": "KILLED"},
        {"crash_id": 1, "prsn_nbr": 1, "prsn_alc_rslt_id": "Positive", "prsn_injry_sev_id": "KILLED"},
        {"crash_id": 2, "prsn_nbr": 1, "prsn_alc_rslt_id": None, "prsn_injry_sev_id": "KILLED"},
        {"crash_id": 3, "prsn_nbr": 1}])
    assert set(answers(analyses.alcohol_result_by_severity(persons))) == {
        ("Positive", "KILLED", 2), (None, "KILLED", 1), (None, None, 1)}


def test_death_count_conflicts(spark):
    killed = {"prsn_injry_sev_id": "KILLED"}
    persons = table(spark, PERSONS_SCHEMA, [
        {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1, **killed}, {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 2, **killed},
        {"crash_id": 2, "unit_nbr": 1, "prsn_nbr": 1, **killed}, {"crash_id": 2, "unit_nbr": 1, "prsn_nbr": 1, **killed},
        {"crash_id": 3, "unit_nbr": None, "prsn_nbr": 1, **killed}, {"crash_id": 4, "unit_nbr": 1, "prsn_nbr": 1}])
    units = table(spark, UNITS_SCHEMA, [
        unit(1, death_cnt=1), unit(1, death_cnt=None), unit(2, death_cnt=1), unit(4, death_cnt=0)])
    assert set(answers(quality.death_count_conflicts(persons, units))) == {(1, 1, 2, 1), (3, None, 1, None)}


def test_empty_vehicle_ids_count(spark):
    units = table(spark, UNITS_SCHEMA, [
        unit(1, veh_make_id="X", vin=""), unit(2, veh_make_id="X", vin="x"), unit(3, veh_make_id="X", vin="y"),
        unit(4, veh_make_id="Y", vin=""), unit(5, veh_make_id="Z", vin=None)])
    found = {make: round(vins) for make, vins in answers(approx.approx_distinct_vins_by_make(units))}
    assert found == {"X": 3, "Y": 1, "Z": 0}


@pytest.mark.parametrize("text, reason", [
    ("12", None), (" 012 ", None), ("12\n", "not a number"), ("12\r\n", "not a number"), (None, "missing")])
def test_crash_numbers_end_with_the_text(spark, text, reason):
    row = spark.createDataFrame([(text,)], "crash_id string").select(crash_key_reason("crash_id"))
    assert row.first()[0] == reason


def test_times_of_death_end_with_the_text(spark):
    times = spark.createDataFrame([("14:05",), ("14:05\n",), ("243PM",), ("243PM\n",)], "t string")
    assert answers(times.select(death_hour("t"))) == [(14,), (None,), (14,), (None,)]


def test_staged_units_have_a_file_for_each_bucket_at_most(spark, tmp_path):
    units = table(spark, UNITS_SCHEMA, [unit(n) for n in range(300)]).repartition(12)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        staged = stage_distinct_units(units, str(tmp_path / "units"), "staged_units_test", buckets=4)
        assert staged.select(F.input_file_name()).distinct().count() <= 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.sql("DROP TABLE IF EXISTS staged_units_test")
