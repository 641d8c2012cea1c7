"""Data-quality checks of the crash feeds.

References between feeds are checked with anti joins against the distinct
keys of the referenced feed; damages crash numbers, stored as text, are
validated and split into accepted rows and a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.columns import crash_key, crash_key_reason
from crashlens.operators.profiling import column_profile, key_conflicts, row_profile
from crashlens.operators.relations import drop_repeats
from crashlens.plans.analyses import CRASH_KEY_SQL
from crashlens.sources.schemas import DAMAGES_SCHEMA, PERSONS_SCHEMA, UNITS_SCHEMA


def unmatched_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person rows (repeats kept) pointing at no unit of their crash.

    A NULL unit number never matches, so such rows are always returned.
    """
    unit_keys = units.select("crash_id", "unit_nbr").distinct()
    return (persons.select("crash_id", "unit_nbr", "prsn_nbr")
            .join(unit_keys, ["crash_id", "unit_nbr"], "left_anti"))


UNMATCHED_PERSONS_SQL = """
SELECT p.crash_id, p.unit_nbr, p.prsn_nbr FROM persons p
WHERE NOT EXISTS (SELECT 1 FROM units u
                  WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr)
"""


def classify_damage_keys(damages: DataFrame) -> DataFrame:
    """Every damages row with its parsed key and, if unreadable, the reason.

    Columns: crash_id (text, unchanged), crash_key (bigint or NULL),
    damaged_property, reason (NULL for accepted rows), and ``outcome``:
    ``accepted`` or ``quarantine``. Each row has exactly one outcome.
    """
    return damages.select(
        "crash_id", crash_key("crash_id").alias("crash_key"),
        "damaged_property",
        crash_key_reason("crash_id").alias("reason")).withColumn(
        "outcome", F.when(F.col("crash_key").isNull(), F.lit("quarantine"))
        .otherwise(F.lit("accepted")))


def accepted_damages(classified: DataFrame) -> DataFrame:
    """Rows with a readable crash number: crash_key, damaged_property."""
    return (classified.filter(F.col("outcome") == "accepted")
            .select("crash_key", "damaged_property"))


def quarantined_damages(classified: DataFrame) -> DataFrame:
    """Rows without a readable crash number, with the reason."""
    return (classified.filter(F.col("outcome") == "quarantine")
            .select("crash_id", "damaged_property", "reason"))


def damage_key_quarantine(damages: DataFrame) -> DataFrame:
    """The quarantine of damages rows whose crash number is unreadable."""
    return quarantined_damages(classify_damage_keys(damages))


def write_damage_split(damages: DataFrame, path: str) -> tuple[str, str]:
    """Write accepted and quarantined damages rows in one pass.

    One scan and one write job; the outcome column partitions the output
    into ``outcome=accepted`` and ``outcome=quarantine`` folders, so every
    input row lands in exactly one of them. Returns both folder paths.
    """
    (classify_damage_keys(damages).write.mode("errorifexists")
     .partitionBy("outcome").parquet(path))
    return f"{path}/outcome=accepted", f"{path}/outcome=quarantine"


DAMAGE_KEY_QUARANTINE_SQL = f"""
SELECT crash_id, damaged_property,
       CASE WHEN crash_id IS NULL THEN 'missing' ELSE 'not a number' END AS reason
FROM damages WHERE ({CRASH_KEY_SQL.format(c='crash_id')}) IS NULL
"""

ACCEPTED_DAMAGES_SQL = f"""
SELECT crash_key, damaged_property FROM (
  SELECT {CRASH_KEY_SQL.format(c='crash_id')} AS crash_key, damaged_property
  FROM damages) d
WHERE crash_key IS NOT NULL
"""


def orphan_damages(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Damages rows with a readable crash number naming no crash in units."""
    crashes = units.select(F.col("crash_id").alias("crash_key")).distinct()
    readable = accepted_damages(classify_damage_keys(damages))
    return readable.join(crashes, "crash_key", "left_anti")


ORPHAN_DAMAGES_SQL = f"""
SELECT crash_key, damaged_property FROM ({ACCEPTED_DAMAGES_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.crash_id = d.crash_key)
"""


def feed_null_profile(persons: DataFrame, units: DataFrame,
                      damages: DataFrame) -> DataFrame:
    """Per column of each feed: rows, NULLs and exact ``NA`` values."""
    return (column_profile(persons, "persons")
            .unionByName(column_profile(units, "units"))
            .unionByName(column_profile(damages, "damages")))


def _null_profile_sql(table: str, schema) -> list[str]:
    parts = []
    for field in schema.fields:
        name = field.name
        is_text = isinstance(field.dataType, T.StringType)
        na = f"count(*) FILTER (WHERE {name} = 'NA')" if is_text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
            f"count(*) AS row_count, count(*) FILTER (WHERE {name} IS NULL) "
            f"AS null_count, CAST({na} AS BIGINT) AS na_count FROM {table}")
    return parts


FEED_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _null_profile_sql("persons", PERSONS_SCHEMA)
    + _null_profile_sql("units", UNITS_SCHEMA)
    + _null_profile_sql("damages", DAMAGES_SCHEMA))


def feed_row_profile(persons: DataFrame, units: DataFrame,
                     damages: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows of each feed."""
    return (row_profile(persons, "persons")
            .unionByName(row_profile(units, "units"))
            .unionByName(row_profile(damages, "damages")))


FEED_ROW_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS repeat_rows" for t in ("persons", "units", "damages"))


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """(crash_id, unit_nbr) keys carrying more than one distinct row."""
    return key_conflicts(units, ["crash_id", "unit_nbr"], "unit_rows")


UNIT_KEY_CONFLICTS_SQL = """
SELECT crash_id, unit_nbr, count(*) AS versions, CAST(sum(c) AS BIGINT) AS unit_rows
FROM (SELECT *, count(*) AS c FROM units GROUP BY ALL) d
GROUP BY crash_id, unit_nbr HAVING count(*) >= 2
"""


def person_key_conflicts(persons: DataFrame) -> DataFrame:
    """(crash_id, unit_nbr, prsn_nbr) keys carrying more than one row."""
    return key_conflicts(persons, ["crash_id", "unit_nbr", "prsn_nbr"],
                         "person_rows")


PERSON_KEY_CONFLICTS_SQL = """
SELECT crash_id, unit_nbr, prsn_nbr, count(*) AS versions,
       CAST(sum(c) AS BIGINT) AS person_rows
FROM (SELECT *, count(*) AS c FROM persons GROUP BY ALL) d
GROUP BY crash_id, unit_nbr, prsn_nbr HAVING count(*) >= 2
"""


def write_distinct(df: DataFrame, path: str) -> str:
    """Stage a feed without exact repeat rows as a Parquet table at ``path``.

    Columns and types stay as in the feed. Returns the path.
    """
    drop_repeats(df).write.mode("errorifexists").parquet(path)
    return path


DISTINCT_PERSONS_SQL = "SELECT DISTINCT * FROM persons"
DISTINCT_UNITS_SQL = "SELECT DISTINCT * FROM units"
DISTINCT_DAMAGES_SQL = "SELECT DISTINCT * FROM damages"


def death_count_conflicts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Units whose persons list more killed people than the unit counts deaths.

    Persons are told apart by their number, so repeated and corrected rows
    count once. ``deaths`` is the largest count among the unit's rows, NULL if
    there is none. More deaths than killed persons is no conflict, since the
    persons feed lists only primary persons.
    """
    killed = (persons.filter(F.col("prsn_injry_sev_id") == "KILLED")
              .groupBy("crash_id", "unit_nbr")
              .agg(F.countDistinct("prsn_nbr").alias("killed"))
              .filter(F.col("killed") > 0))
    deaths = units.groupBy("crash_id", "unit_nbr").agg(F.max("death_cnt").alias("deaths"))
    return (killed.join(deaths, ["crash_id", "unit_nbr"], "left")
            .filter(F.col("deaths").isNull() | (F.col("deaths") < F.col("killed")))
            .select("crash_id", "unit_nbr", "killed", "deaths"))


DEATH_COUNT_CONFLICTS_SQL = """
SELECT k.crash_id, k.unit_nbr, k.killed, d.deaths
FROM (SELECT crash_id, unit_nbr, count(DISTINCT prsn_nbr) AS killed FROM persons
      WHERE prsn_injry_sev_id = 'KILLED' GROUP BY ALL) k
LEFT JOIN (SELECT crash_id, unit_nbr, max(death_cnt) AS deaths FROM units GROUP BY ALL) d
  ON k.crash_id = d.crash_id AND k.unit_nbr = d.unit_nbr
WHERE k.killed > 0 AND (d.deaths IS NULL OR d.deaths < k.killed)
"""
