"""Analyses that follow vehicles: chains of crashes, and units recorded twice."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crashlens.operators.graphs import connected_components
from crashlens.operators.relations import row_key
from crashlens.session import fresh_dir


def known_vin(column: str = "vin") -> Column:
    """The vehicle identification number, NULL where the text is a placeholder: a real one has 17 characters."""
    return F.when(F.length(column) == 17, F.col(column))


# ----------------------------------------------------------- crash chains
def crash_chains(units: DataFrame, vehicle: Column | None = None) -> DataFrame:
    """Chains of crashes that share vehicles, directly or through other crashes.

    ``vehicle`` identifies a vehicle (default: its VIN); rows where it is NULL
    link nothing. One row per crash that shares a vehicle with another one:
    ``crash_id``, ``chain_id`` (the chain's smallest crash number) and
    ``chain_crashes``. A vehicle links each of its crashes to its first one
    only, so one that is seen very often makes no more links than crashes.
    """
    seen = units.select((known_vin() if vehicle is None else vehicle).alias("vehicle"), "crash_id") \
        .where("vehicle IS NOT NULL AND crash_id IS NOT NULL").distinct()
    first = seen.groupBy("vehicle").agg(F.min("crash_id").alias("b"), F.count(F.lit(1)).alias("crashes")) \
        .where("crashes > 1")
    members = connected_components(seen.join(first, "vehicle").select(F.col("crash_id").alias("a"), "b"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("chain_crashes"))
    return members.join(sizes, "component").select(
        F.col("node").alias("crash_id"), F.col("component").alias("chain_id"), "chain_crashes")


# --------------------------------------------------- units recorded twice
#: What two records of one vehicle should have in common.
COMPARED = ("veh_lic_state_id", "veh_mod_year", "veh_color_id", "veh_make_id", "veh_mod_id", "veh_body_styl_id",
            "ownr_zip", "fin_resp_type_id")
_SILENT, _AGREES, _DIFFERS = range(3)


def fit_matches(patterns: np.ndarray, pairs: np.ndarray, starts: int = 12) -> np.ndarray:
    """The probability that pairs with each pattern are matches, learnt without any labelled pairs.

    A pattern says for each field whether it agrees, differs or says nothing.
    Matches and other pairs each have their own chance of agreeing in a field,
    independently of the other fields; expectation maximisation finds the
    chances, and the share of matches, under which the patterns are likeliest.
    It may climb a lesser peak, so it begins at several points, and the one that
    got highest is followed to its end. Matches are the class that agrees more.
    """
    agrees, differs = (patterns == _AGREES).astype(float), (patterns == _DIFFERS).astype(float)

    def climb(share: float, chance: np.ndarray, rounds: int) -> tuple[float, np.ndarray, np.ndarray, float]:
        for _ in range(rounds):
            logs = agrees @ np.log(chance.T) + differs @ np.log(1 - chance.T) + np.log([share, 1 - share])
            total = np.logaddexp(logs[:, 0], logs[:, 1])
            member = np.exp(logs - total[:, None])
            weight = (member * pairs[:, None]).T
            compared = weight @ (agrees + differs)
            new = np.clip(np.where(compared > 0, weight @ agrees / np.maximum(compared, 1e-300), chance), 1e-12, 1 - 1e-12)
            moved = np.abs(new - chance).max()
            share, chance = float(np.clip(weight[0].sum() / pairs.sum(), 1e-12, 1 - 1e-12)), new
            if moved < 1e-11:
                break
        return share, chance, member, float(total @ pairs)

    random = np.random.default_rng(1)
    begin = [(0.1, np.repeat([[0.9], [0.2]], patterns.shape[1], axis=1))]
    begin += [(random.uniform(0.02, 0.5), random.uniform(0.05, 0.95, (2, patterns.shape[1]))) for _ in range(starts - 1)]
    best = max((climb(*start, 300) for start in begin), key=lambda end: end[3])
    _, chance, member, _ = climb(*best[:2], 50_000)
    return member[:, int(chance[1].sum() > chance[0].sum())]


def distinct_records(units: DataFrame, columns) -> DataFrame:
    """The distinct whole rows, as ``columns`` and a fingerprint of the others, which gives equal records an order."""
    return units.select(*row_key(units, columns)).dropDuplicates()


def same_vehicle_pairs(units: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of unit rows of one crash that probably describe the same vehicle.

    Every two distinct rows of a crash are compared in the fields ``COMPARED``;
    NULL, ``NA`` and ``UNKNOWN`` say nothing. Returns the pairs that match with a
    probability above ``least``, the lower unit number first, then the lower VIN,
    NULL last. There are no rows if no crash has two.

    Spark compares the pairs within each crash, which has a few dozen units at
    most, and counts them by pattern: 3**8 of them at most reach the driver,
    where the model is fitted. The probabilities travel back as a small table.
    """
    spark = units.sparkSession
    named = ("crash_id", "unit_nbr", "vin")
    rows = distinct_records(units, (*named, *COMPARED))
    others = [column for column in rows.columns if column not in named]
    place = F.row_number().over(W.partitionBy("crash_id").orderBy("unit_nbr", F.asc_nulls_last("vin"), *others))
    said = [F.when(~F.col(c).cast("string").isin("NA", "UNKNOWN"), F.col(c)).alias(c) for c in COMPARED]
    path = fresh_dir(spark, "unit-records")
    rows.select(*named, *said, place.alias("place")).write.parquet(path)
    a, b = spark.read.parquet(path).alias("a"), spark.read.parquet(path).alias("b")
    pattern = F.array(*(F.coalesce(F.when(F.col(f"a.{c}") == F.col(f"b.{c}"), _AGREES).when(
        F.col(f"a.{c}") != F.col(f"b.{c}"), _DIFFERS), F.lit(_SILENT)) for c in COMPARED))
    pairs = a.join(b, (F.col("a.crash_id") == F.col("b.crash_id")) & (F.col("a.place") < F.col("b.place"))).select(
        "a.crash_id", F.col("a.unit_nbr").alias("unit_nbr_a"), F.col("a.vin").alias("vin_a"),
        F.col("b.unit_nbr").alias("unit_nbr_b"), F.col("b.vin").alias("vin_b"), pattern.alias("pattern"))
    counted = pairs.groupBy("pattern").agg(F.count(F.lit(1)).alias("pairs")).orderBy("pattern").collect()
    likely = []
    if counted:
        chances = fit_matches(np.array([row["pattern"] for row in counted]), np.array([row["pairs"] for row in counted], float))
        likely = [(row["pattern"], float(chance)) for row, chance in zip(counted, chances, strict=True) if chance > least]
    found = spark.createDataFrame(likely, "pattern array<int>, probability double")
    return pairs.join(F.broadcast(found), "pattern").drop("pattern")
