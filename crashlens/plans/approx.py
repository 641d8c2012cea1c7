"""Approximate distinct counts with mergeable HLL sketches.

Each group keeps a DataSketches HLL sketch (``hll_sketch_agg``), which
stays small for small groups and merges across partitions, so a hot group
costs one sketch per task rather than a shuffle of its distinct values.
With ``lg_k = 14`` the relative standard error is about 0.8%, so estimates
stay well within 5% of the exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import ALCOHOL, FACTOR_COLUMNS, contains_any
from crashlens.operators.relations import person_units

# log2 of the number of sketch buckets.
LG_K = 14


def approx_distinct(column: str, lg_k: int = LG_K) -> Column:
    """Estimated distinct non-NULL values of ``column``, as a double.

    The sketch skips empty text, so every value gets a character in front.
    """
    value = F.concat(F.lit("="), F.col(column).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_female_crashes_by_state(persons: DataFrame) -> DataFrame:
    """Estimated distinct crashes with a female person, per licence state."""
    return (persons.filter(F.col("prsn_gndr_id") == "FEMALE")
            .groupBy("drvr_lic_state_id")
            .agg(approx_distinct("crash_id").alias("crashes_estimate")))


def approx_alcohol_crashes_by_zip(persons: DataFrame, units: DataFrame,
                                  pairs: DataFrame | None = None) -> DataFrame:
    """Estimated distinct crashes naming alcohol, per driver ZIP."""
    if pairs is None:
        pairs = person_units(persons, units)
    return (pairs.filter(contains_any(FACTOR_COLUMNS, ALCOHOL)
                         & F.col("drvr_zip").isNotNull())
            .groupBy("drvr_zip")
            .agg(approx_distinct("crash_id").alias("crashes_estimate")))


def approx_distinct_vins_by_make(units: DataFrame) -> DataFrame:
    """Estimated distinct vehicle ids per make (0 when all are NULL)."""
    return (units.groupBy("veh_make_id")
            .agg(F.coalesce(approx_distinct("vin"), F.lit(0.0))
                 .alias("vins_estimate")))
