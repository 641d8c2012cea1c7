"""The crash analyses: functions from feed DataFrames to a lazy result.

Each analysis takes the persons, units and/or damages DataFrames (any
source: CSV feeds, Parquet tables, staged tables) and returns a DataFrame;
nothing is collected to the driver. Parameters that the daily report fixes
(how many ranks, the rating threshold) are keyword arguments with the same
defaults.

Counting rules, kept deliberately:

- Single-feed counts count raw rows, repeats included.
- Analyses over person-unit or unit-damage pairs work on distinct rows
  (see ``crashlens.operators.relations``).
- ``NA`` is dropped only where an analysis says so (makes by casualties,
  top licence states); elsewhere it is an ordinary label, as is ``UNKNOWN``.
- Rankings break ties by key ascending by code point, NULL last.

Beside each analysis sits the SQL that states the same result over tables
named ``persons``, ``units`` and ``damages``; the tests run it in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import (
    ALCOHOL,
    FACTOR_COLUMNS,
    INSURANCE,
    SPEED,
    casualties,
    contains_any,
    crash_key,
    damage_rating,
    death_hour,
    is_licensed,
    is_two_wheeler,
    two_wheeler_kind_flags,
)
from crashlens.operators.ranking import (
    arg_max,
    number_rows,
    rank_band,
    rank_order,
    rows_at_max,
    top_n,
    top_per_group,
)
from crashlens.operators.relations import (
    keep_top_values,
    person_units,
    unit_damages,
)

# ---------------------------------------------------------------- SQL pieces
# Distinct person rows paired with distinct unit rows of the same crash/unit.
PERSON_UNITS_SQL = """
SELECT p.crash_id, p.unit_nbr, p.prsn_nbr, p.prsn_ethnicity_id, p.drvr_zip,
       p.drvr_lic_type_id, u.veh_body_styl_id, u.veh_make_id, u.veh_color_id,
       u.veh_lic_state_id, u.contrib_factr_1_id, u.contrib_factr_2_id,
       u.contrib_factr_p1_id
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM units) u
  ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
"""

# A damages crash number read from text, as a BIGINT or NULL.
CRASH_KEY_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
                 "THEN TRY_CAST(trim({c}) AS BIGINT) END")

# The damage rating of a scale label: its 9th character as a digit.
RATING_SQL = ("CASE WHEN regexp_full_match(substr({c}, 9, 1), '[0-9]') "
              "THEN CAST(substr({c}, 9, 1) AS INTEGER) END")

UNIT_DAMAGES_SQL = f"""
SELECT u.crash_id, u.unit_nbr, u.fin_resp_type_id, d.damaged_property,
       {RATING_SQL.format(c='u.veh_dmag_scl_1_id')} AS rating1,
       {RATING_SQL.format(c='u.veh_dmag_scl_2_id')} AS rating2
FROM (SELECT DISTINCT * FROM units) u
JOIN (SELECT {CRASH_KEY_SQL.format(c='crash_id')} AS k, damaged_property
      FROM (SELECT DISTINCT * FROM damages)) d
  ON u.crash_id = d.k
"""


def _any_factor_sql(text: str) -> str:
    return "(" + " OR ".join(f"{c} LIKE '%{text}%'" for c in FACTOR_COLUMNS) + ")"


def _ranked_sql(inner: str, key: str, metric: str, n: int | None = None,
                keep_metric: bool = False) -> str:
    cols = f"{key}, {metric}, " if keep_metric else f"{key}, "
    where = f" WHERE rank <= {n}" if n is not None else ""
    return (f"SELECT * FROM (SELECT {cols}CAST(row_number() OVER ("
            f"ORDER BY {metric} DESC NULLS LAST, {key} ASC NULLS LAST) "
            f"AS INTEGER) AS rank FROM ({inner}) ranked_input){where}")


# ------------------------------------------------------------ single feeds
def male_fatalities(persons: DataFrame) -> DataFrame:
    """Person rows of males who were killed: one row, ``n``."""
    return (persons
            .filter((F.col("prsn_gndr_id") == "MALE")
                    & (F.col("prsn_injry_sev_id") == "KILLED"))
            .agg(F.count(F.lit(1)).alias("n")))


MALE_FATALITIES_SQL = """
SELECT count(*) AS n FROM persons
WHERE prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED'
"""


def two_wheelers(units: DataFrame) -> DataFrame:
    """Unit rows that are motorcycles, police motorcycles or pedal cyclists."""
    return units.filter(is_two_wheeler()).agg(F.count(F.lit(1)).alias("n"))


TWO_WHEELERS_SQL = """
SELECT count(*) AS n FROM units
WHERE veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
   OR unit_desc_id = 'PEDALCYCLIST'
"""


def two_wheelers_by_kind(units: DataFrame) -> DataFrame:
    """Unit rows per two-wheeler kind; always three rows, zero when absent.

    One pass: each kind is a conditional count in a single global aggregate,
    then the three counts are unpivoted.
    """
    kinds = two_wheeler_kind_flags()
    counts = units.agg(*[F.count(F.when(test, 1)).alias(f"k{i}")
                         for i, (_, test) in enumerate(kinds)])
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"),
                               F.col(f"k{i}").alias("unit_rows"))
                      for i, (kind, _) in enumerate(kinds)])
    return counts.select(F.inline(pairs))


TWO_WHEELERS_BY_KIND_SQL = """
SELECT 'MOTORCYCLE' AS kind, count(*) FILTER (WHERE veh_body_styl_id = 'MOTORCYCLE') AS unit_rows FROM units
UNION ALL
SELECT 'POLICE MOTORCYCLE', count(*) FILTER (WHERE veh_body_styl_id = 'POLICE MOTORCYCLE') FROM units
UNION ALL
SELECT 'PEDALCYCLIST', count(*) FILTER (WHERE unit_desc_id = 'PEDALCYCLIST') FROM units
"""


def _female(persons: DataFrame) -> DataFrame:
    return persons.filter(F.col("prsn_gndr_id") == "FEMALE")


def female_state_counts(persons: DataFrame) -> DataFrame:
    """Female person rows per driver-licence state (NULL is a state)."""
    return (_female(persons).groupBy("drvr_lic_state_id")
            .agg(F.count(F.lit(1)).alias("female_rows")))


def top_female_state(persons: DataFrame) -> DataFrame:
    """The licence state with most female person rows; no row if none."""
    return arg_max(female_state_counts(persons), "female_rows",
                   "drvr_lic_state_id")


TOP_FEMALE_STATE_SQL = """
SELECT drvr_lic_state_id FROM persons WHERE prsn_gndr_id = 'FEMALE'
GROUP BY drvr_lic_state_id
ORDER BY count(*) DESC, drvr_lic_state_id ASC NULLS LAST LIMIT 1
"""


def female_states_at_max(persons: DataFrame) -> DataFrame:
    """Every licence state tied for most female person rows, with the count."""
    return rows_at_max(female_state_counts(persons), "female_rows")


FEMALE_STATES_AT_MAX_SQL = """
WITH c AS (SELECT drvr_lic_state_id, count(*) AS female_rows FROM persons
           WHERE prsn_gndr_id = 'FEMALE' GROUP BY drvr_lic_state_id)
SELECT drvr_lic_state_id, female_rows FROM c
WHERE female_rows = (SELECT max(female_rows) FROM c)
"""


def female_persons_by_state(persons: DataFrame) -> DataFrame:
    """Female person rows and distinct crashes per licence state."""
    return (_female(persons).groupBy("drvr_lic_state_id")
            .agg(F.count(F.lit(1)).alias("female_rows"),
                 F.count_distinct("crash_id").alias("crashes")))


FEMALE_PERSONS_BY_STATE_SQL = """
SELECT drvr_lic_state_id, count(*) AS female_rows,
       count(DISTINCT crash_id) AS crashes
FROM persons WHERE prsn_gndr_id = 'FEMALE' GROUP BY drvr_lic_state_id
"""


def top_female_state_by_crashes(persons: DataFrame) -> DataFrame:
    """The licence state with most distinct crashes with a female person."""
    return arg_max(female_persons_by_state(persons), "crashes",
                   "drvr_lic_state_id")


TOP_FEMALE_STATE_BY_CRASHES_SQL = """
SELECT drvr_lic_state_id FROM persons WHERE prsn_gndr_id = 'FEMALE'
GROUP BY drvr_lic_state_id
ORDER BY count(DISTINCT crash_id) DESC, drvr_lic_state_id ASC NULLS LAST
LIMIT 1
"""


def persons_by_gender_and_severity(persons: DataFrame) -> DataFrame:
    """Person rows per (gender, injury severity); NULL is a value on each side."""
    return (persons.groupBy("prsn_gndr_id", "prsn_injry_sev_id")
            .agg(F.count(F.lit(1)).alias("person_rows")))


PERSONS_BY_GENDER_AND_SEVERITY_SQL = """
SELECT prsn_gndr_id, prsn_injry_sev_id, count(*) AS person_rows
FROM persons GROUP BY prsn_gndr_id, prsn_injry_sev_id
"""


def make_casualties(units: DataFrame) -> DataFrame:
    """Injuries plus deaths per make, ``NA`` and NULL makes dropped.

    A row with either count NULL adds nothing; a make whose rows all add
    nothing has NULL casualties.
    """
    return (units.filter(F.col("veh_make_id") != "NA")
            .groupBy("veh_make_id")
            .agg(F.sum(casualties()).alias("casualties")))


def makes_by_casualties(units: DataFrame, lo: int = 5, hi: int = 15
                        ) -> DataFrame:
    """Makes ranked ``lo`` to ``hi`` by injuries plus deaths."""
    return rank_band(make_casualties(units), "casualties", "veh_make_id",
                     lo, hi).select("veh_make_id", "rank")


_MAKE_CASUALTIES_SQL = """
SELECT veh_make_id,
       CAST(sum(CAST(tot_injry_cnt AS BIGINT) + death_cnt) AS BIGINT) AS casualties
FROM units WHERE veh_make_id <> 'NA' GROUP BY veh_make_id
"""

MAKES_BY_CASUALTIES_SQL = (
    "SELECT veh_make_id, rank FROM ("
    + _ranked_sql(_MAKE_CASUALTIES_SQL, "veh_make_id", "casualties")
    + ") WHERE rank BETWEEN 5 AND 15")


def casualties_by_make(units: DataFrame) -> DataFrame:
    """Every make with its injuries-plus-deaths total and its rank."""
    ranked = number_rows(make_casualties(units),
                         rank_order("casualties", "veh_make_id"))
    return ranked.select("veh_make_id", "casualties", "rank")


CASUALTIES_BY_MAKE_SQL = _ranked_sql(_MAKE_CASUALTIES_SQL, "veh_make_id",
                                     "casualties", keep_metric=True)


def colour_counts(units: DataFrame) -> DataFrame:
    """Unit rows per vehicle colour, NULL and ``NA`` included."""
    return (units.groupBy("veh_color_id")
            .agg(F.count(F.lit(1)).alias("unit_rows")))


COLOUR_COUNTS_SQL = """
SELECT veh_color_id, count(*) AS unit_rows FROM units GROUP BY veh_color_id
"""


def top_colours(units: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` colours with most unit rows; NULL and ``NA`` take slots."""
    return top_n(colour_counts(units), "unit_rows", "veh_color_id", n
                 ).select("veh_color_id", "rank")


TOP_COLOURS_SQL = (
    "SELECT veh_color_id, rank FROM ("
    + _ranked_sql(COLOUR_COUNTS_SQL, "veh_color_id", "unit_rows", 10) + ")")


def licence_state_counts(units: DataFrame) -> DataFrame:
    """Unit rows per vehicle-licence state, every label included."""
    return (units.groupBy("veh_lic_state_id")
            .agg(F.count(F.lit(1)).alias("unit_rows")))


LICENCE_STATE_COUNTS_SQL = """
SELECT veh_lic_state_id, count(*) AS unit_rows FROM units
GROUP BY veh_lic_state_id
"""


def top_states(units: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` vehicle-licence states with most unit rows, ``NA`` excluded."""
    counts = licence_state_counts(
        units.filter(F.col("veh_lic_state_id") != "NA"))
    return top_n(counts, "unit_rows", "veh_lic_state_id", n
                 ).select("veh_lic_state_id", "rank")


_STATE_COUNTS_NO_NA_SQL = """
SELECT veh_lic_state_id, count(*) AS unit_rows FROM units
WHERE veh_lic_state_id <> 'NA' GROUP BY veh_lic_state_id
"""

TOP_STATES_SQL = (
    "SELECT veh_lic_state_id, rank FROM ("
    + _ranked_sql(_STATE_COUNTS_NO_NA_SQL, "veh_lic_state_id", "unit_rows", 25)
    + ")")


def top_makes_per_state(units: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` makes with most unit rows in each vehicle-licence state."""
    counts = (units.groupBy("veh_lic_state_id", "veh_make_id")
              .agg(F.count(F.lit(1)).alias("unit_rows")))
    return top_per_group(counts, "veh_lic_state_id", "unit_rows",
                         "veh_make_id", k).select(
        "veh_lic_state_id", "veh_make_id", "unit_rows", "rank")


TOP_MAKES_PER_STATE_SQL = """
SELECT * FROM (
  SELECT veh_lic_state_id, veh_make_id, count(*) AS unit_rows,
         CAST(row_number() OVER (PARTITION BY veh_lic_state_id
              ORDER BY count(*) DESC, veh_make_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM units GROUP BY veh_lic_state_id, veh_make_id) t
WHERE rank <= 3
"""


def crash_casualty_totals(units: DataFrame) -> DataFrame:
    """Per crash: unit rows, and injuries and deaths summed over them."""
    return (units.groupBy("crash_id")
            .agg(F.count(F.lit(1)).alias("unit_rows"),
                 F.sum(F.col("tot_injry_cnt").cast("bigint")).alias("injuries"),
                 F.sum(F.col("death_cnt").cast("bigint")).alias("deaths")))


CRASH_CASUALTY_TOTALS_SQL = """
SELECT crash_id, count(*) AS unit_rows,
       CAST(sum(tot_injry_cnt) AS BIGINT) AS injuries,
       CAST(sum(death_cnt) AS BIGINT) AS deaths
FROM units GROUP BY crash_id
"""


def unit_damage_ratings(units: DataFrame) -> DataFrame:
    """Both damage ratings of every unit row, repeats kept."""
    return units.select(
        "crash_id", "unit_nbr",
        "veh_dmag_scl_1_id", damage_rating("veh_dmag_scl_1_id").alias("rating1"),
        "veh_dmag_scl_2_id", damage_rating("veh_dmag_scl_2_id").alias("rating2"))


UNIT_DAMAGE_RATINGS_SQL = f"""
SELECT crash_id, unit_nbr,
       veh_dmag_scl_1_id, {RATING_SQL.format(c='veh_dmag_scl_1_id')} AS rating1,
       veh_dmag_scl_2_id, {RATING_SQL.format(c='veh_dmag_scl_2_id')} AS rating2
FROM units
"""

# ------------------------------------------------------- person-unit pairs
def ethnicity_by_body_style_counts(persons: DataFrame, units: DataFrame,
                                   pairs: DataFrame | None = None
                                   ) -> DataFrame:
    """Pair counts per (body style, ethnicity); NULL is a value on both sides."""
    if pairs is None:
        pairs = person_units(persons, units, ("crash_id", "unit_nbr", "prsn_ethnicity_id"),
                             ("veh_body_styl_id",))
    return (pairs.groupBy("veh_body_styl_id", "prsn_ethnicity_id")
            .agg(F.count(F.lit(1)).alias("pairs")))


ETHNICITY_BY_BODY_STYLE_COUNTS_SQL = f"""
SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS pairs
FROM ({PERSON_UNITS_SQL}) pu GROUP BY veh_body_styl_id, prsn_ethnicity_id
"""


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame,
                                pairs: DataFrame | None = None) -> DataFrame:
    """The most frequent ethnicity of each body style among the pairs."""
    counts = ethnicity_by_body_style_counts(persons, units, pairs)
    return top_per_group(counts, "veh_body_styl_id", "pairs",
                         "prsn_ethnicity_id", 1).select(
        "prsn_ethnicity_id", "veh_body_styl_id")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
SELECT prsn_ethnicity_id, veh_body_styl_id FROM (
  SELECT veh_body_styl_id, prsn_ethnicity_id,
         row_number() OVER (PARTITION BY veh_body_styl_id
                            ORDER BY pairs DESC, prsn_ethnicity_id ASC NULLS LAST) AS pos
  FROM ({ETHNICITY_BY_BODY_STYLE_COUNTS_SQL}) c) t
WHERE pos = 1
"""


def _alcohol_pairs(persons, units, pairs):
    if pairs is None:
        pairs = person_units(persons, units)
    return pairs.filter(contains_any(FACTOR_COLUMNS, ALCOHOL)
                        & F.col("drvr_zip").isNotNull())


def alcohol_rows_by_zip(persons: DataFrame, units: DataFrame,
                        pairs: DataFrame | None = None) -> DataFrame:
    """Per driver ZIP: pairs naming alcohol, and their distinct crashes."""
    return (_alcohol_pairs(persons, units, pairs).groupBy("drvr_zip")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_distinct("crash_id").alias("crashes")))


_ALCOHOL_PAIRS_SQL = f"""
SELECT * FROM ({PERSON_UNITS_SQL}) pu
WHERE {_any_factor_sql('ALCOHOL')} AND drvr_zip IS NOT NULL
"""

ALCOHOL_ROWS_BY_ZIP_SQL = f"""
SELECT drvr_zip, count(*) AS pairs, count(DISTINCT crash_id) AS crashes
FROM ({_ALCOHOL_PAIRS_SQL}) a GROUP BY drvr_zip
"""


def top_alcohol_zips(persons: DataFrame, units: DataFrame, n: int = 5,
                     pairs: DataFrame | None = None) -> DataFrame:
    """The ``n`` driver ZIPs with most pairs naming alcohol, ranked."""
    counts = (_alcohol_pairs(persons, units, pairs).groupBy("drvr_zip")
              .agg(F.count(F.lit(1)).alias("pairs")))
    return top_n(counts, "pairs", "drvr_zip", n).select("drvr_zip", "rank")


TOP_ALCOHOL_ZIPS_SQL = (
    "SELECT drvr_zip, rank FROM ("
    + _ranked_sql(f"SELECT drvr_zip, count(*) AS pairs FROM ({_ALCOHOL_PAIRS_SQL}) a "
                  "GROUP BY drvr_zip", "drvr_zip", "pairs", 5) + ")")


def top_alcohol_zips_by_crashes(persons: DataFrame, units: DataFrame,
                                n: int = 5, pairs: DataFrame | None = None
                                ) -> DataFrame:
    """The ``n`` driver ZIPs with most distinct crashes naming alcohol."""
    counts = (_alcohol_pairs(persons, units, pairs).groupBy("drvr_zip")
              .agg(F.count_distinct("crash_id").alias("crashes")))
    return top_n(counts, "crashes", "drvr_zip", n).select("drvr_zip", "rank")


TOP_ALCOHOL_ZIPS_BY_CRASHES_SQL = (
    "SELECT drvr_zip, rank FROM ("
    + _ranked_sql("SELECT drvr_zip, count(DISTINCT crash_id) AS crashes "
                  f"FROM ({_ALCOHOL_PAIRS_SQL}) a GROUP BY drvr_zip",
                  "drvr_zip", "crashes", 5) + ")")


def fatalities_by_body_style(persons: DataFrame, units: DataFrame
                             ) -> DataFrame:
    """Killed persons per body style over the pairs, with distinct crashes."""
    pairs = person_units(persons, units,
                         person_cols=("crash_id", "unit_nbr", "prsn_injry_sev_id"),
                         unit_cols=("veh_body_styl_id",))
    return (pairs.filter(F.col("prsn_injry_sev_id") == "KILLED")
            .groupBy("veh_body_styl_id")
            .agg(F.count(F.lit(1)).alias("killed_pairs"),
                 F.count_distinct("crash_id").alias("crashes")))


FATALITIES_BY_BODY_STYLE_SQL = """
SELECT u.veh_body_styl_id, count(*) AS killed_pairs,
       count(DISTINCT p.crash_id) AS crashes
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM units) u
  ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
WHERE p.prsn_injry_sev_id = 'KILLED'
GROUP BY u.veh_body_styl_id
"""


def _speeding_pairs(persons, units, colours, states, pairs):
    if pairs is None:
        pairs = person_units(persons, units)
    kept = pairs.filter(contains_any(FACTOR_COLUMNS, SPEED)
                        & is_licensed("drvr_lic_type_id"))
    kept = keep_top_values(kept, "veh_color_id", top_colours(units, colours))
    return keep_top_values(kept, "veh_lic_state_id", top_states(units, states))


def speeding_make_counts(persons: DataFrame, units: DataFrame,
                         colours: int = 10, states: int = 25,
                         pairs: DataFrame | None = None) -> DataFrame:
    """Speeding, licensed pairs per make within the top colours and states."""
    return (_speeding_pairs(persons, units, colours, states, pairs)
            .groupBy("veh_make_id").agg(F.count(F.lit(1)).alias("pairs")))


def top_speeding_makes(persons: DataFrame, units: DataFrame, n: int = 5,
                       colours: int = 10, states: int = 25,
                       pairs: DataFrame | None = None) -> DataFrame:
    """Top ``n`` makes among speeding, licensed pairs in the top colours
    and top licence states; ``NA`` and NULL makes are kept."""
    counts = speeding_make_counts(persons, units, colours, states, pairs)
    return top_n(counts, "pairs", "veh_make_id", n).select("veh_make_id", "rank")


def speeding_rows_by_make(persons: DataFrame, units: DataFrame,
                          colours: int = 10, states: int = 25,
                          pairs: DataFrame | None = None) -> DataFrame:
    """Every make with its speeding pair count and rank (no cut)."""
    counts = speeding_make_counts(persons, units, colours, states, pairs)
    return number_rows(counts, rank_order("pairs", "veh_make_id")).select(
        "veh_make_id", "pairs", "rank")


_SPEEDING_COUNTS_SQL = f"""
SELECT veh_make_id, count(*) AS pairs FROM ({PERSON_UNITS_SQL}) pu
WHERE {_any_factor_sql('SPEED')}
  AND drvr_lic_type_id NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')
  AND veh_color_id IN (SELECT veh_color_id FROM ({TOP_COLOURS_SQL}) tc)
  AND veh_lic_state_id IN (SELECT veh_lic_state_id FROM ({TOP_STATES_SQL}) ts)
GROUP BY veh_make_id
"""

TOP_SPEEDING_MAKES_SQL = (
    "SELECT veh_make_id, rank FROM ("
    + _ranked_sql(_SPEEDING_COUNTS_SQL, "veh_make_id", "pairs", 5) + ")")

SPEEDING_ROWS_BY_MAKE_SQL = _ranked_sql(_SPEEDING_COUNTS_SQL, "veh_make_id",
                                        "pairs", keep_metric=True)

# ------------------------------------------------------- unit-damage pairs
def severe_damage_count(units: DataFrame, damages: DataFrame, above: int = 4,
                        pairs: DataFrame | None = None) -> DataFrame:
    """Distinct unit-damage pairs that are severe: no damaged property and
    rating 1 above ``above``, or insured with rating 2 above ``above``.

    ``pairs`` may supply unit-damage pairs computed elsewhere.
    """
    if pairs is None:
        pairs = unit_damages(units, damages)
    severe = (((F.col("damaged_property").isNull()) & (F.col("rating1") > above))
              | ((F.col("rating2") > above)
                 & F.col("fin_resp_type_id").contains(INSURANCE)))
    return pairs.filter(severe).agg(F.count(F.lit(1)).alias("n"))


SEVERE_DAMAGE_COUNT_SQL = f"""
SELECT count(*) AS n FROM ({UNIT_DAMAGES_SQL}) ud
WHERE (damaged_property IS NULL AND rating1 > 4)
   OR (rating2 > 4 AND fin_resp_type_id LIKE '%INSURANCE%')
"""


def severe_damage_crashes(units: DataFrame, damages: DataFrame,
                          above: int = 4) -> DataFrame:
    """Insured crashes with a rating above ``above`` and no damaged property.

    A crash qualifies through any of its unit rows and is disqualified by
    any readable damages row of it whose property is recorded.
    """
    candidates = (units
                  .filter(F.col("fin_resp_type_id").contains(INSURANCE)
                          & ((damage_rating("veh_dmag_scl_1_id") > above)
                             | (damage_rating("veh_dmag_scl_2_id") > above)))
                  .select("crash_id"))
    recorded = (damages.filter(F.col("damaged_property").isNotNull())
                .select(crash_key("crash_id").alias("crash_id"))
                .filter(F.col("crash_id").isNotNull()))
    return (candidates.join(recorded, "crash_id", "left_anti")
            .agg(F.count_distinct("crash_id").alias("n")))


SEVERE_DAMAGE_CRASHES_SQL = f"""
SELECT count(DISTINCT u.crash_id) AS n FROM units u
WHERE u.fin_resp_type_id LIKE '%INSURANCE%'
  AND ({RATING_SQL.format(c='u.veh_dmag_scl_1_id')} > 4
       OR {RATING_SQL.format(c='u.veh_dmag_scl_2_id')} > 4)
  AND NOT EXISTS (SELECT 1 FROM damages d
                  WHERE {CRASH_KEY_SQL.format(c='d.crash_id')} = u.crash_id
                    AND d.damaged_property IS NOT NULL)
"""


# ------------------------------------------------------- further readings
def fatalities_by_hour(persons: DataFrame) -> DataFrame:
    """Killed person rows per hour of death (NULL when no readable time)."""
    return (persons.filter(F.col("prsn_injry_sev_id") == "KILLED")
            .groupBy(death_hour("prsn_death_time").alias("death_hour"))
            .agg(F.count(F.lit(1)).alias("killed_rows")))


DEATH_HOUR_SQL = (
    "CASE WHEN regexp_full_match({c}, '([01]?[0-9]|2[0-3]):[0-5][0-9]') "
    "THEN CAST(split_part({c}, ':', 1) AS INTEGER) "
    "WHEN regexp_full_match({c}, '(1[0-2]|[1-9])[0-5][0-9](AM|PM)') "
    "THEN CAST(substr({c}, 1, length({c}) - 4) AS INTEGER) % 12 "
    "+ CASE WHEN {c} LIKE '%PM' THEN 12 ELSE 0 END END")

FATALITIES_BY_HOUR_SQL = f"""
SELECT {DEATH_HOUR_SQL.format(c='prsn_death_time')} AS death_hour,
       count(*) AS killed_rows
FROM persons WHERE prsn_injry_sev_id = 'KILLED' GROUP BY 1
"""


def fatality_rate_by_restraint(persons: DataFrame) -> DataFrame:
    """Per restraint label: person rows, killed rows, killed per 1000."""
    killed = F.col("prsn_injry_sev_id") == "KILLED"
    return (persons.groupBy("prsn_rest_id")
            .agg(F.count(F.lit(1)).alias("person_rows"),
                 F.count(F.when(killed, 1)).alias("killed_rows"))
            .withColumn("killed_per_1000",
                        F.col("killed_rows") * 1000.0 / F.col("person_rows")))


FATALITY_RATE_BY_RESTRAINT_SQL = """
SELECT prsn_rest_id, count(*) AS person_rows,
       count(*) FILTER (WHERE prsn_injry_sev_id = 'KILLED') AS killed_rows,
       CAST(count(*) FILTER (WHERE prsn_injry_sev_id = 'KILLED') AS DOUBLE)
         * 1000 / count(*) AS killed_per_1000
FROM persons GROUP BY prsn_rest_id
"""


def hit_and_run_by_state(units: DataFrame) -> DataFrame:
    """Per vehicle-licence state: unit rows, hit-and-run unit rows and the
    distinct crashes with a hit-and-run unit."""
    hnr = F.col("veh_hnr_fl") == "Y"
    return (units.groupBy("veh_lic_state_id")
            .agg(F.count(F.lit(1)).alias("unit_rows"),
                 F.count(F.when(hnr, 1)).alias("hit_and_run_rows"),
                 F.count_distinct(F.when(hnr, F.col("crash_id")))
                 .alias("hit_and_run_crashes")))


HIT_AND_RUN_BY_STATE_SQL = """
SELECT veh_lic_state_id, count(*) AS unit_rows,
       count(*) FILTER (WHERE veh_hnr_fl = 'Y') AS hit_and_run_rows,
       count(DISTINCT crash_id) FILTER (WHERE veh_hnr_fl = 'Y') AS hit_and_run_crashes
FROM units GROUP BY veh_lic_state_id
"""


def top_speeding_makes_by_crashes(persons: DataFrame, units: DataFrame,
                                  n: int = 5, colours: int = 10,
                                  states: int = 25,
                                  pairs: DataFrame | None = None) -> DataFrame:
    """As ``top_speeding_makes``, ranking makes by distinct crashes."""
    counts = (_speeding_pairs(persons, units, colours, states, pairs)
              .groupBy("veh_make_id")
              .agg(F.count_distinct("crash_id").alias("crashes")))
    return top_n(counts, "crashes", "veh_make_id", n).select("veh_make_id", "rank")


TOP_SPEEDING_MAKES_BY_CRASHES_SQL = (
    "SELECT veh_make_id, rank FROM ("
    + _ranked_sql(_SPEEDING_COUNTS_SQL.replace("count(*) AS pairs",
                                               "count(DISTINCT crash_id) AS crashes"),
                  "veh_make_id", "crashes", 5) + ")")


def helmet_use_of_killed_riders(persons: DataFrame, units: DataFrame
                                ) -> DataFrame:
    """Two-wheeler riders per helmet label over person-unit pairs: rider
    pairs, killed pairs and killed per 1000.

    A rider is a person paired with a motorcycle, police motorcycle or
    pedal-cyclist unit; pairs come from distinct whole rows as usual.
    """
    pairs = person_units(persons, units,
                         person_cols=("crash_id", "unit_nbr", "prsn_helmet_id",
                                      "prsn_injry_sev_id"),
                         unit_cols=("veh_body_styl_id", "unit_desc_id"))
    killed = F.col("prsn_injry_sev_id") == "KILLED"
    return (pairs.filter(is_two_wheeler())
            .groupBy("prsn_helmet_id")
            .agg(F.count(F.lit(1)).alias("rider_pairs"),
                 F.count(F.when(killed, 1)).alias("killed_pairs"))
            .withColumn("killed_per_1000",
                        F.col("killed_pairs") * 1000.0 / F.col("rider_pairs")))


HELMET_USE_OF_KILLED_RIDERS_SQL = """
SELECT p.prsn_helmet_id, count(*) AS rider_pairs,
       count(*) FILTER (WHERE p.prsn_injry_sev_id = 'KILLED') AS killed_pairs,
       CAST(count(*) FILTER (WHERE p.prsn_injry_sev_id = 'KILLED') AS DOUBLE)
         * 1000 / count(*) AS killed_per_1000
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM units) u
  ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
WHERE u.veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
   OR u.unit_desc_id = 'PEDALCYCLIST'
GROUP BY p.prsn_helmet_id
"""


def alcohol_result_by_severity(persons: DataFrame) -> DataFrame:
    """Person rows per alcohol test result and injury severity, NULLs included."""
    return (persons.groupBy("prsn_alc_rslt_id", "prsn_injry_sev_id")
            .agg(F.count(F.lit(1)).alias("person_rows")))


ALCOHOL_RESULT_BY_SEVERITY_SQL = """
SELECT prsn_alc_rslt_id, prsn_injry_sev_id, count(*) AS person_rows
FROM persons GROUP BY ALL
"""
