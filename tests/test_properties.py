"""Answers ignore input order and partitioning; repeats only move raw counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans import analyses
from crashlens.sources.feeds import load_feeds


def _answers(persons, units, damages):
    return {
        "male_fatalities": analyses.male_fatalities(persons),
        "two_wheelers": analyses.two_wheelers(units),
        "top_female_state": analyses.top_female_state(persons),
        "makes_by_casualties": analyses.makes_by_casualties(units),
        "top_ethnicity_by_body_style": analyses.top_ethnicity_by_body_style(persons, units),
        "top_alcohol_zips": analyses.top_alcohol_zips(persons, units),
        "severe_damage_count": analyses.severe_damage_count(units, damages),
        "top_speeding_makes": analyses.top_speeding_makes(persons, units),
    }


def _collect(frames):
    return {k: sorted(tuple(r) for r in v.collect()) if k != "top_ethnicity_by_body_style"
            else sorted((tuple(r) for r in v.collect()), key=str)
            for k, v in frames.items()}


def test_shuffled_and_repartitioned_inputs_give_same_answers(spark, sample_dir):
    feeds = load_feeds(spark, sample_dir)
    base = _collect(_answers(*feeds))
    shuffled = [df.orderBy(F.rand(3)).repartition(7) for df in feeds]
    assert _collect(_answers(*shuffled)) == base


def test_doubling_rows_doubles_raw_counts_only(spark, sample_dir):
    feeds = load_feeds(spark, sample_dir)
    base = _collect(_answers(*feeds))
    doubled = _collect(_answers(*[df.unionAll(df) for df in feeds]))
    for name in ("male_fatalities", "two_wheelers"):
        assert doubled[name] == [(2 * base[name][0][0],)]
    for name in base:
        if name not in ("male_fatalities", "two_wheelers"):
            assert doubled[name] == base[name], name
