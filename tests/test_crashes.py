"""Crash-level analyses against answers worked by hand and the optimum's own conditions."""

from __future__ import annotations

import numpy as np
import pytest

from crashlens.functions.columns import street
from crashlens.plans import crashes
from crashlens.sources.schemas import PERSONS_SCHEMA, UNITS_SCHEMA
from tests.test_hand_worked import answers, table, unit


@pytest.mark.parametrize("text, name", [
    ("FENCE AT 12 ELM ST", "ELM ST"), ("FENCE AT 12  ELM ST ", "ELM ST"), ("FENCE AT 12   ", None), ("FENCE", None),
    (None, None), ("POLE AT X AT 7 OAK AT 8 ASH", "OAK AT 8 ASH"), ("SIGN AT 5 A\nB", "A\nB"), ("AT 5 ELM", None)])
def test_streets(spark, text, name):
    assert answers(spark.createDataFrame([(text,)], "t string").select(street("t"))) == [(name,)]


def test_crash_facts(spark):
    units = table(spark, UNITS_SCHEMA, [
        unit(1, 1, tot_injry_cnt=2, death_cnt=None, contrib_factr_2_id="UNSAFE SPEED", veh_dmag_scl_2_id="DAMAGED 3"),
        unit(1, 1, tot_injry_cnt=1), unit(1, 2, tot_injry_cnt=3, veh_dmag_scl_1_id="DAMAGED"), unit(2)])
    persons = table(spark, PERSONS_SCHEMA, [{"crash_id": 1, "unit_nbr": None, "prsn_nbr": 1}] * 2 + [
        {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1}, {"crash_id": 3, "unit_nbr": 1, "prsn_nbr": 1}])
    damages = spark.createDataFrame([(" 01", "FENCE"), ("1", "FENCE"), ("1", None), ("4", None), ("x", "FENCE")],
                                    "crash_id string, damaged_property string")
    assert set(answers(crashes.crash_facts(persons, units, damages))) == {
        (1, 2, 2, 5, None, False, True, 3, 1), (2, 1, 0, None, None, False, False, None, 0),
        (3, 0, 1, None, None, False, False, None, 0), (4, 0, 0, None, None, False, False, None, 0)}


def test_factor_pairs(spark):
    units = table(spark, UNITS_SCHEMA, [
        unit(1, contrib_factr_1_id="B", contrib_factr_2_id="A"), unit(1, 2, contrib_factr_1_id="B"),
        unit(2, contrib_factr_1_id="A"), unit(2, 2, contrib_factr_p1_id="B"), unit(3, contrib_factr_1_id="A"),
        unit(4, contrib_factr_1_id="NA", contrib_factr_2_id="C"), unit(5)])
    assert answers(crashes.factor_pairs(units)) == [("A", "B", 2, pytest.approx(2 * 5 / (3 * 2)))]


def test_death_odds_are_the_optimum(spark):
    rng = np.random.default_rng(5)
    traits = rng.random((400, 5)) < 0.4
    killed = rng.random(400) < np.where(traits[:, 0], 0.5, 0.2)
    units = table(spark, UNITS_SCHEMA, [
        unit(n, unit_desc_id="PEDALCYCLIST" if t[1] else None, contrib_factr_1_id="ALCOHOL" if t[2] else None,
             contrib_factr_2_id="SPEEDING" if t[3] else "NA") for n, t in enumerate(traits)])
    persons = table(spark, PERSONS_SCHEMA, [
        {"crash_id": n, "unit_nbr": 1, "prsn_nbr": 1, "prsn_gndr_id": "MALE" if t[0] else None,
         "drvr_lic_type_id": "DRIVER LICENSE" if t[4] else "NA", "prsn_injry_sev_id": "KILLED" if dead else None}
        for n, (t, dead) in enumerate(zip(traits, killed, strict=True))])
    found = {row["term"]: row for row in crashes.death_odds(persons, units).collect()}
    weights = np.log([found[term]["odds_ratio"] for term in crashes.ODDS_TERMS])
    assert [found[term]["pairs"] for term in crashes.ODDS_TERMS] == traits.sum(axis=0).tolist()
    assert [found[term]["killed"] for term in crashes.ODDS_TERMS] == traits[killed].sum(axis=0).tolist()
    # At the minimum the expected deaths equal the actual ones, less the pull of the penalty.
    low, high = -20.0, 20.0
    for _ in range(80):
        constant = (low + high) / 2
        expected = 1 / (1 + np.exp(-(constant + traits @ weights)))
        low, high = (constant, high) if expected.sum() < killed.sum() else (low, constant)
    assert traits.T @ (expected - killed) + weights == pytest.approx(np.zeros(5), abs=1e-5)
    assert crashes.death_odds(persons.where("prsn_injry_sev_id IS NULL"), units).count() == 0
    assert crashes.death_odds(persons.limit(0), units).count() == 0
