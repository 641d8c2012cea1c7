"""Crash chains and units recorded twice, on hand-worked rows and made-up records."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from crashlens.plans.vehicles import COMPARED, crash_chains, fit_matches, same_vehicle_pairs
from tests.helpers import units_df


def vin(n):
    return f"MADEUPVIN{n:08d}"


def test_crashes_that_share_vehicles_form_chains(spark):
    seen = [(10, vin(1)), (30, vin(1)), (30, vin(2)), (20, vin(2)), (20, vin(2)), (40, vin(3)),  # 10-30-20, 40 alone
            (50, "UNKNOWN VIN"), (60, "UNKNOWN VIN"), (70, None), (80, None), (90, vin(4)), (91, vin(4))]
    units = units_df(spark, [{"crash_id": crash, "unit_nbr": 1, "vin": number} for crash, number in seen])
    assert sorted(map(tuple, crash_chains(units).collect())) == [
        (10, 10, 3), (20, 10, 3), (30, 10, 3), (90, 90, 2), (91, 90, 2)]
    assert crash_chains(units.limit(0)).count() == 0


def test_long_chains_and_popular_vehicles(spark):
    links = [(n, vin(n)) for n in range(200)] + [(n + 1, vin(n)) for n in range(200)]
    links += [(1000 + n, vin(999)) for n in range(300)]
    units = units_df(spark, [{"crash_id": crash, "unit_nbr": 1, "vin": number} for crash, number in links])
    sizes = crash_chains(units).groupBy("chain_id", "chain_crashes").count().collect()
    assert sorted(map(tuple, sizes)) == [(0, 201, 201), (1000, 300, 300)]


def test_other_vehicle_ids_can_be_given(spark):
    units = units_df(spark, [{"crash_id": n, "unit_nbr": 1, "ownr_zip": 7 + n % 2} for n in range(4)])
    found = crash_chains(units, F.col("ownr_zip").cast("string")).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 2), (1, 1, 2), (2, 0, 2), (3, 1, 2)]


def test_match_probabilities_are_learnt_from_patterns():
    random = np.random.default_rng(3)
    match = random.random(60_000) < 0.15
    chance = np.where(match[:, None], [0.95, 0.9, 0.85, 0.9], [0.1, 0.3, 0.2, 0.05])
    drawn = np.where(random.random(chance.shape) < chance, 1, 2)
    drawn[random.random(chance.shape) < 0.1] = 0
    patterns, which, pairs = np.unique(drawn, axis=0, return_inverse=True, return_counts=True)
    share = np.bincount(which.ravel(), weights=match) / pairs
    often = pairs > 400
    assert np.abs(fit_matches(patterns, pairs.astype(float)) - share)[often].max() < 0.06


def test_records_of_one_vehicle_are_found(spark):
    random, rows = np.random.default_rng(4), []
    for crash in range(150):  # made-up crashes; every third has its first vehicle twice, once with another colour
        units = [{c: int(random.integers(0, 30)) if c in ("veh_mod_year", "ownr_zip") else f"L{random.integers(0, 8)}"
                  for c in COMPARED} for _ in range(3)]
        units = [unit | {"crash_id": crash, "unit_nbr": n + 1, "vin": vin(n)} for n, unit in enumerate(units)]
        if crash % 3 == 0:
            units.append(units[0] | {"vin": None, "veh_color_id": "NA" if crash % 2 else "RED"})
        rows += units + units[:1]
    found = same_vehicle_pairs(units_df(spark, rows))
    assert found.columns == ["crash_id", "unit_nbr_a", "vin_a", "unit_nbr_b", "vin_b", "probability"]
    got = {tuple(row)[:5] for row in found.collect()}
    assert got == {(crash, 1, vin(0), 1, None) for crash in range(0, 150, 3)}


def test_crashes_with_one_unit_have_no_pairs(spark):
    assert same_vehicle_pairs(units_df(spark, [{"crash_id": 1, "unit_nbr": 1}, {"crash_id": 2, "unit_nbr": 1}])).count() == 0
