"""Casualties for comparison: a table with all subtotals, and death rates with the range that chance explains."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.relations import person_units

# --------------------------------------------------------------- subtotals
_LEVELS = {"by_state": "veh_lic_state_id", "by_make": "veh_make_id", "by_body": "veh_body_styl_id"}


def severity_cube(units: DataFrame) -> DataFrame:
    """Unit rows, crashes, injuries and deaths by licence state, make and body style, with every subtotal.

    One row per combination of labels in each of the eight subsets of the three
    columns, from the grand total to all three. ``by_state``, ``by_make`` and
    ``by_body`` say whether the column is in the subset, which tells units
    without a label from a subtotal.
    """
    return units.cube(*_LEVELS.values()).agg(
        *((F.grouping(column) == 0).alias(name) for name, column in _LEVELS.items()),
        F.count(F.lit(1)).alias("unit_rows"), F.count_distinct("crash_id").alias("crashes"),
        F.sum("tot_injry_cnt").alias("injuries"), F.sum("death_cnt").alias("deaths"))


SEVERITY_CUBE_SQL = """
SELECT veh_lic_state_id, veh_make_id, veh_body_styl_id, grouping(veh_lic_state_id) = 0 AS by_state,
       grouping(veh_make_id) = 0 AS by_make, grouping(veh_body_styl_id) = 0 AS by_body, count(*) AS unit_rows,
       count(DISTINCT crash_id) AS crashes, sum(tot_injry_cnt)::BIGINT AS injuries, sum(death_cnt)::BIGINT AS deaths
FROM units GROUP BY CUBE (veh_lic_state_id, veh_make_id, veh_body_styl_id)
"""

# -------------------------------------------------------------- death rates
#: Fewest crashes with a death for which a make's rate says anything.
LEAST_FATAL_CRASHES = 20
#: Draws behind each interval. They place its ends to about 1 % of its width.
DRAWS = 10_000


def rate_interval(crashes: np.ndarray, pairs: np.ndarray, killed: np.ndarray, seed: int) -> tuple[float, float]:
    """The middle 95 % of death rates over crashes drawn anew with replacement.

    ``crashes`` counts the crashes that have the same ``pairs`` and ``killed``.
    In a draw from many crashes each comes up a Poisson-distributed number of
    times, and so do all alike together, whatever their number.
    """
    rng = np.random.default_rng(seed)
    all_pairs, all_killed = np.zeros(DRAWS), np.zeros(DRAWS)
    for alike, people, dead in zip(crashes, pairs, killed, strict=True):
        times = rng.poisson(alike, DRAWS)
        all_pairs += times * people
        all_killed += times * dead
    drawn = all_pairs > 0
    low, high = np.quantile(1000 * all_killed[drawn] / all_pairs[drawn], [0.025, 0.975], method="inverted_cdf")
    return float(low), float(high)


def fatality_rate_intervals(persons: DataFrame, units: DataFrame, least: int = LEAST_FATAL_CRASHES) -> DataFrame:
    """Killed per 1000 person-unit pairs of each make, with a 95 % bootstrap interval over whole crashes.

    Deaths in one crash are not independent, so chance acts on crashes. Makes
    with deaths in fewer than ``least`` crashes are left out; missing labels
    count as a make. Spark counts the crashes that are alike, so a task gets a few
    counts for a make and never its crashes. Reruns give the same intervals.
    """
    pairs = person_units(persons, units, ("crash_id", "unit_nbr", "prsn_injry_sev_id"), ("veh_make_id",))
    killed = F.count(F.when(F.col("prsn_injry_sev_id") == "KILLED", 1))
    alike = pairs.groupBy("veh_make_id", "crash_id").agg(F.count(F.lit(1)).alias("pairs"), killed.alias("killed")) \
        .groupBy("veh_make_id", "pairs", "killed").agg(F.count(F.lit(1)).alias("crashes"))

    def interval(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["pairs", "killed"])
        make, crashes = rows["veh_make_id"].iloc[0], rows["crashes"]
        if crashes[rows["killed"] > 0].sum() < least:
            return pd.DataFrame()
        people, dead = int((crashes * rows["pairs"]).sum()), int((crashes * rows["killed"]).sum())
        low, high = rate_interval(crashes.to_numpy(), rows["pairs"].to_numpy(), rows["killed"].to_numpy(),
                                  zlib.crc32(str(make).encode()))
        return pd.DataFrame({"veh_make_id": [make], "pairs": people, "killed": dead, "rate": 1000 * dead / people,
                             "low": low, "high": high})

    return alike.groupBy("veh_make_id").applyInPandas(
        interval, "veh_make_id string, pairs long, killed long, rate double, low double, high double")
