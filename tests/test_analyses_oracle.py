"""Every analysis against the SQL that states it, on two samples."""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import analyses, casualties, crashes
from tests.oracle import assert_same_rows

CASES = [
    ("male_fatalities", analyses.MALE_FATALITIES_SQL),
    ("two_wheelers", analyses.TWO_WHEELERS_SQL),
    ("two_wheelers_by_kind", analyses.TWO_WHEELERS_BY_KIND_SQL),
    ("top_female_state", analyses.TOP_FEMALE_STATE_SQL),
    ("female_states_at_max", analyses.FEMALE_STATES_AT_MAX_SQL),
    ("female_persons_by_state", analyses.FEMALE_PERSONS_BY_STATE_SQL),
    ("top_female_state_by_crashes", analyses.TOP_FEMALE_STATE_BY_CRASHES_SQL),
    ("persons_by_gender_and_severity",
     analyses.PERSONS_BY_GENDER_AND_SEVERITY_SQL),
    ("makes_by_casualties", analyses.MAKES_BY_CASUALTIES_SQL),
    ("casualties_by_make", analyses.CASUALTIES_BY_MAKE_SQL),
    ("colour_counts", analyses.COLOUR_COUNTS_SQL),
    ("top_colours", analyses.TOP_COLOURS_SQL),
    ("licence_state_counts", analyses.LICENCE_STATE_COUNTS_SQL),
    ("top_states", analyses.TOP_STATES_SQL),
    ("top_makes_per_state", analyses.TOP_MAKES_PER_STATE_SQL),
    ("crash_casualty_totals", analyses.CRASH_CASUALTY_TOTALS_SQL),
    ("unit_damage_ratings", analyses.UNIT_DAMAGE_RATINGS_SQL),
    ("person_units", analyses.PERSON_UNITS_SQL),
    ("ethnicity_by_body_style_counts",
     analyses.ETHNICITY_BY_BODY_STYLE_COUNTS_SQL),
    ("top_ethnicity_by_body_style", analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    ("top_alcohol_zips", analyses.TOP_ALCOHOL_ZIPS_SQL),
    ("top_alcohol_zips_by_crashes", analyses.TOP_ALCOHOL_ZIPS_BY_CRASHES_SQL),
    ("alcohol_rows_by_zip", analyses.ALCOHOL_ROWS_BY_ZIP_SQL),
    ("fatalities_by_body_style", analyses.FATALITIES_BY_BODY_STYLE_SQL),
    ("top_speeding_makes", analyses.TOP_SPEEDING_MAKES_SQL),
    ("speeding_rows_by_make", analyses.SPEEDING_ROWS_BY_MAKE_SQL),
    ("unit_damages", analyses.UNIT_DAMAGES_SQL),
    ("severe_damage_count", analyses.SEVERE_DAMAGE_COUNT_SQL),
    ("severe_damage_crashes", analyses.SEVERE_DAMAGE_CRASHES_SQL),
    ("top_speeding_makes_by_crashes", analyses.TOP_SPEEDING_MAKES_BY_CRASHES_SQL),
    ("fatalities_by_hour", analyses.FATALITIES_BY_HOUR_SQL),
    ("fatality_rate_by_restraint", analyses.FATALITY_RATE_BY_RESTRAINT_SQL),
    ("hit_and_run_by_state", analyses.HIT_AND_RUN_BY_STATE_SQL),
    ("helmet_use_of_killed_riders", analyses.HELMET_USE_OF_KILLED_RIDERS_SQL),
    ("crash_facts", crashes.CRASH_FACTS_SQL),
    ("crashes_by_street", crashes.CRASHES_BY_STREET_SQL),
    ("factor_pairs", crashes.FACTOR_PAIRS_SQL),
    ("severity_cube", casualties.SEVERITY_CUBE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_sample(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_medium_sample(spark, medium_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, medium_dir), medium_dir, sql)
