"""One entry point per analysis: ``(spark, data_dir) -> DataFrame``.

Each reads the feed tables it needs from ``data_dir`` (Parquet files named
``persons``, ``units`` and ``damages``) and returns the analysis as a lazy
DataFrame. Jobs that write (staged tables, reports) put their output in a
fresh folder under the session's shared folder (see
``crashlens.session.shared_dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import relations
from crashlens.plans import analyses, approx, casualties, crashes, quality, report_job, vehicles
from crashlens.session import fresh_dir
from crashlens.sinks import reports
from crashlens.sources.feeds import load_feeds, load_table


def _persons(spark, data_dir):
    return load_table(spark, data_dir, "persons")


def _units(spark, data_dir):
    return load_table(spark, data_dir, "units")


def _damages(spark, data_dir):
    return load_table(spark, data_dir, "damages")


# ------------------------------------------------------------ single feeds
def male_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killed male person rows."""
    return analyses.male_fatalities(_persons(spark, data_dir))


def two_wheelers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-wheeler unit rows."""
    return analyses.two_wheelers(_units(spark, data_dir))


def two_wheelers_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-wheeler unit rows per kind."""
    return analyses.two_wheelers_by_kind(_units(spark, data_dir))


def top_female_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence state with most female person rows."""
    return analyses.top_female_state(_persons(spark, data_dir))


def female_states_at_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence states tied for most female person rows."""
    return analyses.female_states_at_max(_persons(spark, data_dir))


def female_persons_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female person rows and distinct crashes per licence state."""
    return analyses.female_persons_by_state(_persons(spark, data_dir))


def top_female_state_by_crashes(spark: SparkSession, data_dir: str
                                ) -> DataFrame:
    """Licence state with most distinct crashes involving a female."""
    return analyses.top_female_state_by_crashes(_persons(spark, data_dir))


def persons_by_gender_and_severity(spark: SparkSession, data_dir: str
                                   ) -> DataFrame:
    """Person rows per gender and injury severity."""
    return analyses.persons_by_gender_and_severity(_persons(spark, data_dir))


def makes_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes ranked 5th to 15th by injuries plus deaths."""
    return analyses.makes_by_casualties(_units(spark, data_dir))


def casualties_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every make with its injuries-plus-deaths total and rank."""
    return analyses.casualties_by_make(_units(spark, data_dir))


def colour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows per colour."""
    return analyses.colour_counts(_units(spark, data_dir))


def top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten colours with most unit rows."""
    return analyses.top_colours(_units(spark, data_dir))


def licence_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows per vehicle-licence state."""
    return analyses.licence_state_counts(_units(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 vehicle-licence states with most unit rows, NA excluded."""
    return analyses.top_states(_units(spark, data_dir))


def top_makes_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three makes with most unit rows per licence state."""
    return analyses.top_makes_per_state(_units(spark, data_dir))


def crash_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows, injuries and deaths per crash."""
    return analyses.crash_casualty_totals(_units(spark, data_dir))


def unit_damage_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage ratings of every unit row."""
    return analyses.unit_damage_ratings(_units(spark, data_dir))


# ------------------------------------------------------- person-unit pairs
def person_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct person rows paired with distinct unit rows."""
    return relations.person_units(_persons(spark, data_dir),
                                  _units(spark, data_dir))


def ethnicity_by_body_style_counts(spark: SparkSession, data_dir: str
                                   ) -> DataFrame:
    """Pair counts per body style and ethnicity."""
    return analyses.ethnicity_by_body_style_counts(
        _persons(spark, data_dir), _units(spark, data_dir))


def top_ethnicity_by_body_style(spark: SparkSession, data_dir: str
                                ) -> DataFrame:
    """Most frequent ethnicity per body style."""
    return analyses.top_ethnicity_by_body_style(
        _persons(spark, data_dir), _units(spark, data_dir))


def top_alcohol_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five driver ZIPs with most pairs naming alcohol."""
    return analyses.top_alcohol_zips(_persons(spark, data_dir),
                                     _units(spark, data_dir))


def top_alcohol_zips_by_crashes(spark: SparkSession, data_dir: str
                                ) -> DataFrame:
    """Five driver ZIPs with most distinct crashes naming alcohol."""
    return analyses.top_alcohol_zips_by_crashes(_persons(spark, data_dir),
                                                _units(spark, data_dir))


def alcohol_rows_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and distinct crashes naming alcohol per driver ZIP."""
    return analyses.alcohol_rows_by_zip(_persons(spark, data_dir),
                                        _units(spark, data_dir))


def fatalities_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killed persons per body style."""
    return analyses.fatalities_by_body_style(_persons(spark, data_dir),
                                             _units(spark, data_dir))


def top_speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes among speeding, licensed pairs."""
    return analyses.top_speeding_makes(_persons(spark, data_dir),
                                       _units(spark, data_dir))


def speeding_rows_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every make with its speeding pair count, ranked."""
    return analyses.speeding_rows_by_make(_persons(spark, data_dir),
                                          _units(spark, data_dir))


def top_speeding_makes_by_crashes(spark: SparkSession, data_dir: str
                                  ) -> DataFrame:
    """Top five makes by distinct crashes among speeding, licensed pairs."""
    return analyses.top_speeding_makes_by_crashes(_persons(spark, data_dir),
                                                  _units(spark, data_dir))


def fatalities_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killed person rows per hour of death."""
    return analyses.fatalities_by_hour(_persons(spark, data_dir))


def fatality_rate_by_restraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killed person rows per 1000 for each restraint label."""
    return analyses.fatality_rate_by_restraint(_persons(spark, data_dir))


def hit_and_run_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit-and-run units and crashes per vehicle-licence state."""
    return analyses.hit_and_run_by_state(_units(spark, data_dir))


def helmet_use_of_killed_riders(spark: SparkSession, data_dir: str
                                ) -> DataFrame:
    """Two-wheeler riders and killed riders per helmet label."""
    return analyses.helmet_use_of_killed_riders(_persons(spark, data_dir),
                                                _units(spark, data_dir))


# ------------------------------------------------------- unit-damage pairs
def unit_damages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unit rows paired with distinct damage rows of their crash."""
    return relations.unit_damages(_units(spark, data_dir),
                                  _damages(spark, data_dir))


def severe_damage_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe distinct unit-damage pairs."""
    return analyses.severe_damage_count(_units(spark, data_dir),
                                        _damages(spark, data_dir))


def severe_damage_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured severe crashes with no damaged property recorded."""
    return analyses.severe_damage_crashes(_units(spark, data_dir),
                                          _damages(spark, data_dir))


def alcohol_result_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows per alcohol test result and injury severity."""
    return analyses.alcohol_result_by_severity(_persons(spark, data_dir))


# --------------------------------------------------------------- crashes
def crash_facts(spark: SparkSession, data_dir: str,
                path: str | None = None) -> DataFrame:
    """The crash table from all three feeds, written as a table."""
    persons, units, damages = load_feeds(spark, data_dir)
    return spark.read.parquet(crashes.write_crash_facts(
        persons, units, damages, path or fresh_dir(spark, "crash-facts")))


def crashes_by_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and fatal crashes per street named in the damages feed."""
    return crashes.crashes_by_street(_units(spark, data_dir),
                                     _damages(spark, data_dir))


def factor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributing factors named together in one crash, with their lift."""
    return crashes.factor_pairs(_units(spark, data_dir))


def death_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted odds ratios of death for five traits of person-unit pairs."""
    return crashes.death_odds(_persons(spark, data_dir),
                              _units(spark, data_dir))


# ---------------------------------------------------------- data quality
def death_count_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with more killed persons than counted deaths."""
    return quality.death_count_conflicts(_persons(spark, data_dir),
                                         _units(spark, data_dir))


def unmatched_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows pointing at no unit of their crash."""
    return quality.unmatched_persons(_persons(spark, data_dir),
                                     _units(spark, data_dir))


def damage_key_quarantine(spark: SparkSession, data_dir: str,
                          path: str | None = None) -> DataFrame:
    """Split damages rows into accepted and quarantine tables (one pass);
    returns the quarantine table as written."""
    root = path or fresh_dir(spark, "damage-keys")
    _, quarantine = quality.write_damage_split(_damages(spark, data_dir), root)
    return spark.read.parquet(quarantine).select(
        "crash_id", "damaged_property", "reason")


def orphan_damages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable damages crash numbers that name no crash in units."""
    return quality.orphan_damages(_damages(spark, data_dir),
                                  _units(spark, data_dir))


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NA counts per column of each feed."""
    return quality.feed_null_profile(_persons(spark, data_dir),
                                     _units(spark, data_dir),
                                     _damages(spark, data_dir))


def feed_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats of each feed."""
    return quality.feed_row_profile(_persons(spark, data_dir),
                                    _units(spark, data_dir),
                                    _damages(spark, data_dir))


def unit_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units keys with more than one row version."""
    return quality.unit_key_conflicts(_units(spark, data_dir))


def person_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons keys with more than one row version."""
    return quality.person_key_conflicts(_persons(spark, data_dir))


# Jobs whose result is a written table; a third argument names its folder.
TABLE_WRITERS = ("damage_key_quarantine", "distinct_persons", "distinct_units",
                 "distinct_damages", "crash_facts")


def _staged_distinct(spark, data_dir, name, path):
    path = quality.write_distinct(load_table(spark, data_dir, name),
                                  path or fresh_dir(spark, f"distinct-{name}"))
    return spark.read.parquet(path)


def distinct_persons(spark: SparkSession, data_dir: str,
                     path: str | None = None) -> DataFrame:
    """Persons without exact repeats, written as a staged table."""
    return _staged_distinct(spark, data_dir, "persons", path)


def distinct_units(spark: SparkSession, data_dir: str,
                     path: str | None = None) -> DataFrame:
    """Units without exact repeats, written as a staged table."""
    return _staged_distinct(spark, data_dir, "units", path)


def distinct_damages(spark: SparkSession, data_dir: str,
                     path: str | None = None) -> DataFrame:
    """Damages without exact repeats, written as a staged table."""
    return _staged_distinct(spark, data_dir, "damages", path)


# ---------------------------------------------------------- approximations
def approx_female_crashes_by_state(spark: SparkSession, data_dir: str
                                   ) -> DataFrame:
    """Estimated distinct crashes with a female person per licence state."""
    return approx.approx_female_crashes_by_state(_persons(spark, data_dir))


def approx_alcohol_crashes_by_zip(spark: SparkSession, data_dir: str
                                  ) -> DataFrame:
    """Estimated distinct crashes naming alcohol per driver ZIP."""
    return approx.approx_alcohol_crashes_by_zip(_persons(spark, data_dir),
                                                _units(spark, data_dir))


def approx_distinct_vins_by_make(spark: SparkSession, data_dir: str
                                 ) -> DataFrame:
    """Estimated distinct vehicle ids per make."""
    return approx.approx_distinct_vins_by_make(_units(spark, data_dir))


# ---------------------------------------------------------------- reports
def crash_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily report into a fresh folder; return the lines written."""
    root = fresh_dir(spark, "crash-reports")
    persons, units, damages = load_feeds(spark, data_dir)
    report_job.run_crash_report(spark, persons, units, damages, root)
    return reports.read_report_lines(spark, root)


def write_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes ranked 5th to 15th written as a one-file CSV report; returns
    the file's lines."""
    folder = fresh_dir(spark, "table-report")
    reports.write_table_report(
        analyses.makes_by_casualties(_units(spark, data_dir)), folder,
        "makes_by_casualties.csv",
        header=report_job.MAKE_RANK_HEADER, order_by=["rank"])
    return reports.read_file_lines(spark, folder)


def write_scalar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killed male person rows written as a one-line report; returns the
    file's lines."""
    folder = fresh_dir(spark, "scalar-report")
    reports.write_scalar_report(
        analyses.male_fatalities(_persons(spark, data_dir)), folder,
        "male_fatalities.txt")
    return reports.read_file_lines(spark, folder)


def unit_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows of one crash that probably describe the same vehicle."""
    return vehicles.same_vehicle_pairs(load_table(spark, data_dir, "units"))


def severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties by licence state, make and body style, with every subtotal."""
    return casualties.severity_cube(load_table(spark, data_dir, "units"))


def fatality_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rate of each make, with the range that chance explains."""
    return casualties.fatality_rate_intervals(_persons(spark, data_dir), _units(spark, data_dir))
