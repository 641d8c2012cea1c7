"""Persons arriving as a stream, paired with stored units."""

import re
import uuid

from crashlens.sources.schemas import PERSONS_SCHEMA
from crashlens.streaming import feed_stream, person_units_stream, run_until_caught_up, stage_distinct_units
from tests.helpers import persons_df, units_df


def test_streamed_rows_are_told_apart_by_a_fingerprint(spark, tmp_path):
    row = {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1}
    arriving = [
        [row, row, {**row, "prsn_age": 30}],  # the last differs only in a column that pairs lack
        [row, {**row, "prsn_age": 30}, {**row, "prsn_type_id": ""}, {**row, "unit_nbr": None}],
    ]
    for rows in arriving:
        persons_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/persons")
    unit = {"crash_id": 1, "unit_nbr": 1, "veh_make_id": "MAKE"}
    units_df(spark, [unit, unit, {**unit, "vin": "V"}, {**unit, "unit_nbr": 2}]).write.parquet(f"{tmp_path}/units")
    units = stage_distinct_units(spark.read.parquet(f"{tmp_path}/units"), f"{tmp_path}/staged", f"staged_{uuid.uuid4().hex}", 2)
    assert units.count() == 3
    query = person_units_stream(feed_stream(spark, f"{tmp_path}/persons", PERSONS_SCHEMA, files_per_batch=1), units,
                                f"{tmp_path}/pairs", f"{tmp_path}/checkpoint")
    run_until_caught_up(query)
    assert spark.read.parquet(f"{tmp_path}/pairs").count() == 3 * 2
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", query._jsq.explainInternal(False))
    assert keys and not any("prsn_age" in key for key in keys)
