"""Analyses whose subject is the crash: facts, streets, causes and odds of death.

Crashes are matched across feeds by number. Each feed is first reduced to one
row per crash (or to the few values that a crash names), so only narrow rows
cross a join, and repeated feed rows change nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import (
    ALCOHOL,
    FACTOR_COLUMNS,
    SPEED,
    contains_any,
    crash_key,
    damage_rating,
    is_licensed,
    is_two_wheeler,
    street,
)
from crashlens.operators.relations import person_units
from crashlens.plans.analyses import CRASH_KEY_SQL, RATING_SQL


def _names(text: str):
    """True if a contributing factor of the unit contains ``text``, else false."""
    return F.coalesce(contains_any(FACTOR_COLUMNS, text), F.lit(False))


# ------------------------------------------------------------ crash table
def crash_facts(persons: DataFrame, units: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash number found in any feed.

    Injuries and deaths are the largest counts recorded for each unit, summed
    over the crash's units; NULL if none is recorded. A crash that a feed lacks
    has 0 counts, NULL sums and ratings, and false causes there.
    """
    rating = F.greatest(damage_rating("veh_dmag_scl_1_id"), damage_rating("veh_dmag_scl_2_id"))
    by_unit = units.groupBy("crash_id", "unit_nbr").agg(
        F.max("tot_injry_cnt").cast("bigint").alias("injuries"), F.max("death_cnt").cast("bigint").alias("deaths"),
        F.max(_names(ALCOHOL)).alias("alcohol"), F.max(_names(SPEED)).alias("speed"), F.max(rating).alias("top_rating"))
    from_units = by_unit.groupBy("crash_id").agg(
        F.count("unit_nbr").alias("unit_count"), F.sum("injuries").alias("injuries"), F.sum("deaths").alias("deaths"),
        F.max("alcohol").alias("alcohol"), F.max("speed").alias("speed"), F.max("top_rating").alias("top_rating"))
    from_persons = persons.select("crash_id", "unit_nbr", "prsn_nbr").distinct() \
        .groupBy("crash_id").agg(F.count(F.lit(1)).alias("person_count"))
    from_damages = damages.select(crash_key("crash_id").alias("crash_id"), "damaged_property").distinct() \
        .groupBy("crash_id").agg(F.count("damaged_property").alias("damaged_objects"))

    def known(name: str, default):
        return F.coalesce(name, F.lit(default)).alias(name)

    return from_units.join(from_persons, "crash_id", "full").join(from_damages, "crash_id", "full") \
        .where("crash_id IS NOT NULL").select(
            "crash_id", known("unit_count", 0), known("person_count", 0), "injuries", "deaths",
            known("alcohol", False), known("speed", False), "top_rating", known("damaged_objects", 0))


def write_crash_facts(persons: DataFrame, units: DataFrame, damages: DataFrame, path: str) -> str:
    """Write the crash table to a new folder; returns the folder."""
    crash_facts(persons, units, damages).write.mode("errorifexists").parquet(path)
    return path


_FACTORS_SQL = "concat_ws('|', contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id)"

CRASH_FACTS_SQL = f"""
WITH by_unit AS (
  SELECT crash_id, unit_nbr, max(tot_injry_cnt) AS injuries, max(death_cnt) AS deaths,
         bool_or({_FACTORS_SQL} LIKE '%ALCOHOL%') AS alcohol, bool_or({_FACTORS_SQL} LIKE '%SPEED%') AS speed,
         max(greatest({RATING_SQL.format(c='veh_dmag_scl_1_id')},
                      {RATING_SQL.format(c='veh_dmag_scl_2_id')})) AS rating
  FROM units GROUP BY ALL),
u AS (SELECT crash_id, count(*) AS unit_count, sum(injuries)::BIGINT AS injuries, sum(deaths)::BIGINT AS deaths,
             bool_or(alcohol) AS alcohol, bool_or(speed) AS speed, max(rating) AS top_rating
      FROM by_unit GROUP BY ALL),
p AS (SELECT crash_id, count(*) AS person_count
      FROM (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr FROM persons) GROUP BY ALL),
d AS (SELECT {CRASH_KEY_SQL.format(c='crash_id')} AS key, count(DISTINCT damaged_property) AS damaged_objects
      FROM damages GROUP BY ALL),
ids AS (SELECT crash_id FROM u UNION SELECT crash_id FROM p UNION SELECT key FROM d WHERE key IS NOT NULL)
SELECT ids.crash_id, coalesce(unit_count, 0) AS unit_count, coalesce(person_count, 0) AS person_count,
       injuries, deaths, coalesce(alcohol, false) AS alcohol, coalesce(speed, false) AS speed, top_rating,
       coalesce(damaged_objects, 0) AS damaged_objects
FROM ids LEFT JOIN u ON u.crash_id = ids.crash_id LEFT JOIN p ON p.crash_id = ids.crash_id
         LEFT JOIN d ON d.key = ids.crash_id
"""


# ---------------------------------------------------------------- streets
def crashes_by_street(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per street named in the damaged-property text.

    A crash counts once for each street that its damages name. Only damages
    whose crash the units feed has are counted.
    """
    named = damages.select(crash_key("crash_id").alias("crash_id"), street("damaged_property").alias("street")) \
        .where("crash_id IS NOT NULL AND street IS NOT NULL").distinct()
    crashes = units.groupBy("crash_id").agg(F.max(F.coalesce(F.col("death_cnt") > 0, F.lit(False))).alias("fatal"))
    return named.join(crashes, "crash_id").groupBy("street").agg(
        F.count(F.lit(1)).alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))


CRASHES_BY_STREET_SQL = f"""
WITH named AS (
  SELECT DISTINCT {CRASH_KEY_SQL.format(c='crash_id')} AS key,
         trim(regexp_extract(damaged_property, ' AT [0-9]+ (.*[^ ].*)', 1, 's'), ' ') AS street
  FROM damages WHERE regexp_matches(damaged_property, ' AT [0-9]+ .*[^ ]', 's'))
SELECT street, count(*) AS crashes, count(*) FILTER (WHERE fatal) AS fatal_crashes
FROM named JOIN (SELECT crash_id, coalesce(max(death_cnt), 0) > 0 AS fatal FROM units GROUP BY ALL) u
  ON u.crash_id = named.key
GROUP BY street
"""


# ----------------------------------------------------------------- causes
def factor_pairs(units: DataFrame) -> DataFrame:
    """Contributing factors named by the same crash, with their lift.

    The lift is how many times more crashes name both than if the two were
    independent. Crashes are first counted by the set of factors they name;
    pairs are formed once for each distinct set, not for each crash.
    """
    named = F.array_compact(F.array(*(F.when(F.col(c) != "NA", F.col(c)) for c in FACTOR_COLUMNS)))
    rows = units.where("crash_id IS NOT NULL").select("crash_id", F.explode_outer(named).alias("factor")).distinct()
    sets = rows.groupBy("crash_id").agg(F.array_sort(F.collect_list("factor")).alias("factors")) \
        .groupBy("factors").agg(F.count(F.lit(1)).alias("crashes"))
    single = sets.select(F.explode("factors").alias("factor"), "crashes") \
        .groupBy("factor").agg(F.sum("crashes").alias("total"))
    later = F.slice("factors", F.col("place") + 2, F.size("factors"))
    pairs = sets.select("factors", "crashes", F.posexplode("factors").alias("place", "factor_a")) \
        .select("factor_a", F.explode(later).alias("factor_b"), "crashes") \
        .groupBy("factor_a", "factor_b").agg(F.sum("crashes").alias("crashes"))
    everything = sets.agg(F.sum("crashes").cast("double")).scalar()
    a = single.select(F.col("factor").alias("factor_a"), F.col("total").alias("total_a"))
    b = single.select(F.col("factor").alias("factor_b"), F.col("total").alias("total_b"))
    lift = F.col("crashes") * everything / (F.col("total_a").cast("double") * F.col("total_b"))
    return pairs.join(a, "factor_a").join(b, "factor_b").select("factor_a", "factor_b", "crashes", lift.alias("lift"))


FACTOR_PAIRS_SQL = """
WITH named AS (
  SELECT DISTINCT crash_id, factor
  FROM (SELECT crash_id, unnest([contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id]) AS factor FROM units)
  WHERE factor <> 'NA'),
single AS (SELECT factor, count(*) AS total FROM named GROUP BY factor),
pairs AS (SELECT a.factor AS factor_a, b.factor AS factor_b, count(*) AS crashes
          FROM named a JOIN named b ON a.crash_id = b.crash_id AND a.factor < b.factor GROUP BY ALL)
SELECT factor_a, factor_b, crashes,
       crashes * (SELECT count(DISTINCT crash_id) FROM units)::DOUBLE / (a.total::DOUBLE * b.total) AS lift
FROM pairs JOIN single a ON a.factor = factor_a JOIN single b ON b.factor = factor_b
"""


# ---------------------------------------------------------- odds of death
ODDS_TERMS = ("male", "two_wheeler", "alcohol", "speed", "licensed")


def fit_log_odds(terms: np.ndarray, pairs: np.ndarray, killed: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Constant and weights of a logistic regression over counted patterns.

    Minimises the negative log-likelihood plus half of ``penalty`` times the
    sum of the squared weights, the constant's left out, by Newton steps that
    are halved until they lower it.
    """
    x = np.column_stack([np.ones(len(terms)), terms])
    ridge = penalty * np.append(0.0, np.ones(terms.shape[1]))

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((pairs * np.logaddexp(0, z) - killed * z).sum() + (ridge * w * w).sum() / 2)

    rate = killed.sum() / pairs.sum()
    w = np.append(np.log(rate / (1 - rate)), np.zeros(terms.shape[1]))
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (pairs * p - killed) + ridge * w
        step = np.linalg.solve((x * (pairs * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-12:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-10:
            break
    return w


def death_odds(persons: DataFrame, units: DataFrame) -> DataFrame:
    """How much each trait of a person-unit pair changes the odds of death.

    Returns, for each of ``ODDS_TERMS``, the pairs that have it, those killed
    among them, and the odds ratio adjusted for the other terms. There are no
    rows if all pairs, or none, were killed. Spark counts the pairs by their
    pattern of terms, at most 64 rows, and the regression is fitted to those
    counts, so this starts a job when called.
    """
    pairs = person_units(persons, units, person_cols=("crash_id", "unit_nbr", "prsn_gndr_id", "prsn_injry_sev_id",
                                                      "drvr_lic_type_id"),
                         unit_cols=("veh_body_styl_id", "unit_desc_id", *FACTOR_COLUMNS))
    tests = (F.col("prsn_gndr_id") == "MALE", is_two_wheeler(), _names(ALCOHOL), _names(SPEED), is_licensed())
    flags = [F.coalesce(test, F.lit(False)).cast("int").alias(name) for name, test in zip(ODDS_TERMS, tests, strict=True)]
    counts = pairs.groupBy(*flags).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("prsn_injry_sev_id") == "KILLED").alias("killed")).collect()
    table = np.array([tuple(row) for row in counts], dtype=np.float64).reshape(-1, len(ODDS_TERMS) + 2)
    terms, total, killed = table[:, :-2], table[:, -2], table[:, -1]
    rows = []
    if 0 < killed.sum() < total.sum():
        ratios = np.exp(fit_log_odds(terms, total, killed)[1:])
        rows = [(name, int(terms[:, k] @ total), int(terms[:, k] @ killed), float(ratios[k]))
                for k, name in enumerate(ODDS_TERMS)]
    return persons.sparkSession.createDataFrame(rows, "term string, pairs bigint, killed bigint, odds_ratio double")
