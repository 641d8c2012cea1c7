"""Hand-built rows for NULLs, ties, repeats and the severe-damage logic.

The crash numbers, makes and labels below are made up for the tests.
"""

from __future__ import annotations

from crashlens.operators.relations import person_units, unit_damages
from crashlens.plans import analyses
from tests.helpers import damages_df, persons_df, units_df

C1, C2, C3 = 10000000001, 10000000002, 10000000003


def test_male_fatalities_exact_labels_and_empty(spark):
    df = persons_df(spark, [
        {"crash_id": C1, "prsn_nbr": 1, "prsn_gndr_id": "MALE", "prsn_injry_sev_id": "KILLED"},
        {"crash_id": C1, "prsn_nbr": 1, "prsn_gndr_id": "MALE", "prsn_injry_sev_id": "KILLED"},
        {"crash_id": C1, "prsn_nbr": 2, "prsn_gndr_id": "MALE ", "prsn_injry_sev_id": "KILLED"},
        {"crash_id": C2, "prsn_nbr": 1, "prsn_gndr_id": "Male", "prsn_injry_sev_id": "KILLED"},
        {"crash_id": C2, "prsn_nbr": 2, "prsn_gndr_id": None, "prsn_injry_sev_id": "KILLED"},
    ])
    assert analyses.male_fatalities(df).collect()[0]["n"] == 2
    assert analyses.male_fatalities(df.limit(0)).collect()[0]["n"] == 0


def test_two_wheelers_counts_each_row_once(spark):
    df = units_df(spark, [
        {"crash_id": C1, "unit_nbr": 1, "veh_body_styl_id": "MOTORCYCLE",
         "unit_desc_id": "PEDALCYCLIST"},
        {"crash_id": C1, "unit_nbr": 2, "veh_body_styl_id": "POLICE MOTORCYCLE"},
        {"crash_id": C1, "unit_nbr": 3, "unit_desc_id": "PEDALCYCLIST"},
        {"crash_id": C1, "unit_nbr": 4, "veh_body_styl_id": "Motorcycle"},
        {"crash_id": C1, "unit_nbr": 5},
    ])
    assert analyses.two_wheelers(df).collect()[0]["n"] == 3
    kinds = {r["kind"]: r["unit_rows"] for r in analyses.two_wheelers_by_kind(df).collect()}
    assert kinds == {"MOTORCYCLE": 1, "POLICE MOTORCYCLE": 1, "PEDALCYCLIST": 2}
    empty = {r["kind"]: r["unit_rows"]
             for r in analyses.two_wheelers_by_kind(df.limit(0)).collect()}
    assert empty == {"MOTORCYCLE": 0, "POLICE MOTORCYCLE": 0, "PEDALCYCLIST": 0}


def test_top_female_state_null_can_win_and_no_female_gives_no_row(spark):
    df = persons_df(spark, [
        {"crash_id": C1, "prsn_nbr": i, "prsn_gndr_id": "FEMALE", "drvr_lic_state_id": s}
        for i, s in enumerate([None, None, "Texan", "NA"])])
    rows = analyses.top_female_state(df).collect()
    assert len(rows) == 1 and rows[0][0] is None
    males = df.withColumn("prsn_gndr_id", df["prsn_gndr_id"].substr(0, 0))
    assert analyses.top_female_state(males).count() == 0


def test_makes_by_casualties_null_counts_and_short_lists(spark):
    rows = []
    for i, make in enumerate(["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "NA", None]):
        rows.append({"crash_id": C1, "unit_nbr": i, "veh_make_id": make,
                     "tot_injry_cnt": 10 - i, "death_cnt": 1})
    rows.append({"crash_id": C1, "unit_nbr": 20, "veh_make_id": "AAA",
                 "tot_injry_cnt": None, "death_cnt": 5})
    rows.append({"crash_id": C1, "unit_nbr": 21, "veh_make_id": "ZZZ",
                 "tot_injry_cnt": None, "death_cnt": 3})
    df = units_df(spark, rows)
    full = [tuple(r) for r in analyses.casualties_by_make(df).orderBy("rank").collect()]
    assert full == [("AAA", 11, 1), ("BBB", 10, 2), ("CCC", 9, 3), ("DDD", 8, 4),
                    ("EEE", 7, 5), ("FFF", 6, 6), ("ZZZ", None, 7)]
    band = [tuple(r) for r in analyses.makes_by_casualties(df).collect()]
    assert band == [("EEE", 5), ("FFF", 6), ("ZZZ", 7)]
    assert analyses.makes_by_casualties(df.filter("veh_make_id < 'D'")).count() == 0


def test_person_units_dedups_whole_rows_only(spark):
    persons = persons_df(spark, [
        {"crash_id": C1, "unit_nbr": 1, "prsn_nbr": 1, "drvr_zip": 75001},
        {"crash_id": C1, "unit_nbr": 1, "prsn_nbr": 1, "drvr_zip": 75001},
        {"crash_id": C1, "unit_nbr": None, "prsn_nbr": 2},
        {"crash_id": C2, "unit_nbr": 99, "prsn_nbr": 1},
    ])
    units = units_df(spark, [
        {"crash_id": C1, "unit_nbr": 1, "vin": "VIN-A", "veh_make_id": "AAA"},
        {"crash_id": C1, "unit_nbr": 1, "vin": "VIN-B", "veh_make_id": "AAA"},
        {"crash_id": C1, "unit_nbr": 1, "vin": "VIN-B", "veh_make_id": "AAA"},
        {"crash_id": C2, "unit_nbr": 1, "veh_make_id": "BBB"},
    ])
    pairs = [tuple(r) for r in person_units(persons, units)
             .select("crash_id", "unit_nbr", "prsn_nbr", "veh_make_id").collect()]
    assert pairs == [(C1, 1, 1, "AAA"), (C1, 1, 1, "AAA")]


def test_severe_damage_truth_table(spark):
    units = units_df(spark, [
        # rating 1 is 5, not insured: severe only with a NULL property.
        {"crash_id": C1, "unit_nbr": 1, "veh_dmag_scl_1_id": "DAMAGED 5",
         "veh_dmag_scl_2_id": "NA", "fin_resp_type_id": "SURETY BOND"},
        # rating 2 is 7 and insured: severe with any property.
        {"crash_id": C2, "unit_nbr": 1, "veh_dmag_scl_1_id": "NO DAMAGE",
         "veh_dmag_scl_2_id": "DAMAGED 7 HIGHEST",
         "fin_resp_type_id": "PROOF OF LIABILITY INSURANCE"},
        # rating 4 is not above 4.
        {"crash_id": C3, "unit_nbr": 1, "veh_dmag_scl_1_id": "DAMAGED 4",
         "veh_dmag_scl_2_id": "DAMAGED 4", "fin_resp_type_id": "INSURANCE"},
    ])
    damages = damages_df(spark, [
        {"crash_id": str(C1), "damaged_property": None},
        {"crash_id": f" 0{C1} ", "damaged_property": "FENCE"},
        {"crash_id": str(C2), "damaged_property": "NONE"},
        {"crash_id": str(C2), "damaged_property": "NONE"},
        {"crash_id": str(C2), "damaged_property": ""},
        {"crash_id": str(C3), "damaged_property": None},
        {"crash_id": "N/A", "damaged_property": None},
    ])
    assert unit_damages(units, damages).count() == 5
    # C1 with NULL property (rating 1 > 4), C2 with 'NONE' and '' (rating 2).
    assert analyses.severe_damage_count(units, damages).collect()[0]["n"] == 3
    # C2 is insured and severe, but has recorded property: no crash counts.
    assert analyses.severe_damage_crashes(units, damages).collect()[0]["n"] == 0
    no_damages = damages.filter("crash_id = 'N/A'")
    assert analyses.severe_damage_crashes(units, no_damages).collect()[0]["n"] == 1


def test_damage_rating_labels(spark):
    units = units_df(spark, [
        {"crash_id": C1, "unit_nbr": i, "veh_dmag_scl_1_id": label}
        for i, label in enumerate(["DAMAGED 5", "DAMAGED 7 HIGHEST", "damaged 5",
                                   "NO DAMAGE", "NA", "DAMAGED", None])])
    got = [r["rating1"] for r in analyses.unit_damage_ratings(units)
           .orderBy("unit_nbr").collect()]
    assert got == [5, 7, 5, None, None, None, None]


def test_death_hour_formats(spark):
    from crashlens.functions.columns import death_hour
    texts = ["14:05", "00:38", "9:15", "243PM", "1205AM", "1200PM", "531AM",
             "25:00", "1360PM", "", None, "12:5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(death_hour("t")).collect()]
    assert got == [14, 0, 9, 14, 0, 12, 5, None, None, None, None, None]


def test_hot_crash_and_large_copy_groups(spark):
    # One crash holds most rows, and one person row is copied many times.
    persons_rows = [{"crash_id": C1, "unit_nbr": 1, "prsn_nbr": 1,
                     "prsn_ethnicity_id": "GROUP A"}] * 400
    persons_rows += [{"crash_id": C1, "unit_nbr": 1, "prsn_nbr": i,
                      "prsn_ethnicity_id": "GROUP B"} for i in range(2, 152)]
    persons_rows += [{"crash_id": C2, "unit_nbr": 1, "prsn_nbr": 1,
                      "prsn_ethnicity_id": "GROUP C"}]
    units_rows = [{"crash_id": C1, "unit_nbr": 1, "vin": f"V{i}",
                   "veh_body_styl_id": "VAN"} for i in range(3)] * 50
    units_rows += [{"crash_id": C2, "unit_nbr": 1, "veh_body_styl_id": "BUS"}]
    persons, units = persons_df(spark, persons_rows), units_df(spark, units_rows)
    pairs = person_units(persons.repartition(5), units.repartition(5))
    # 151 distinct persons x 3 distinct units in the hot crash, 1 x 1 elsewhere.
    assert pairs.count() == 151 * 3 + 1
    top = {r["veh_body_styl_id"]: r["prsn_ethnicity_id"] for r in
           analyses.top_ethnicity_by_body_style(persons, units).collect()}
    assert top == {"VAN": "GROUP B", "BUS": "GROUP C"}
