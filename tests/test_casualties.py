"""Subtotals worked by hand, and intervals against plain resampling of crashes."""

from __future__ import annotations

import numpy as np
import pytest

from crashlens.plans.casualties import fatality_rate_intervals, severity_cube
from crashlens.sources.schemas import PERSONS_SCHEMA, UNITS_SCHEMA
from tests.test_hand_worked import answers, table, unit


def test_severity_cube_tells_missing_labels_from_subtotals(spark):
    units = table(spark, UNITS_SCHEMA, [
        unit(1, 1, veh_lic_state_id="TX", veh_make_id="A", veh_body_styl_id="V", tot_injry_cnt=2, death_cnt=None),
        unit(1, 2, veh_lic_state_id=None, veh_make_id="A", veh_body_styl_id="V", tot_injry_cnt=1, death_cnt=None)])
    found = answers(severity_cube(units))
    assert len(found) == len(set(found)) == 12
    assert (None, None, None, False, False, False, 2, 1, 3, None) in found
    assert (None, None, None, True, False, False, 1, 1, 1, None) in found
    assert (None, "A", None, False, True, False, 2, 1, 3, None) in found
    assert (None, "A", "V", True, True, True, 1, 1, 1, None) in found


def test_intervals_equal_resampled_crashes(spark):
    rng = np.random.default_rng(3)
    sizes, makes = rng.integers(1, 6, 300), rng.choice(["A", "B", ""], 300, p=[0.6, 0.35, 0.05])
    deaths = rng.binomial(sizes, 0.15)
    units = table(spark, UNITS_SCHEMA, [unit(n, veh_make_id=make or None) for n, make in enumerate(makes.tolist())] * 2)
    persons = table(spark, PERSONS_SCHEMA, [
        {"crash_id": n, "unit_nbr": 1, "prsn_nbr": k, "prsn_injry_sev_id": "KILLED" if k < deaths[n] else None}
        for n in range(300) for k in range(int(sizes[n]))])
    found = {row["veh_make_id"]: row for row in fatality_rate_intervals(persons, units).collect()}
    assert set(found) == {make or None for make in ("A", "B", "") if (deaths[makes == make] > 0).sum() >= 20}
    times = rng.multinomial(300, np.full(300, 1 / 300), 20_000)
    for make, row in found.items():
        own = makes == make
        assert (row["pairs"], row["killed"]) == (sizes[own].sum(), deaths[own].sum())
        assert row["rate"] == pytest.approx(1000 * row["killed"] / row["pairs"])
        low, high = np.quantile(1000 * (times[:, own] @ deaths[own]) / (times[:, own] @ sizes[own]), [0.025, 0.975])
        assert abs(row["low"] - low) < 0.05 * (high - low) and abs(row["high"] - high) < 0.05 * (high - low)
    assert None in {row["veh_make_id"] for row in fatality_rate_intervals(persons, units, least=1).collect()}
    assert fatality_rate_intervals(persons.limit(0), units).count() == 0
