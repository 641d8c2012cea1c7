"""Deduplication and the two pairing joins of the crash feeds.

The feeds repeat rows, so both joins work on distinct whole rows. Each side
is deduplicated before the join, never after a projection: projecting first
would merge rows that differ only in a dropped column. Deduplicating each
side gives the same pairs as deduplicating the join output, because a
joined row is the two input rows side by side.

Scale notes. Whole rows are compared by the columns in use and a fingerprint of
the others, so rows sharing a crash and unit number still spread across tasks; a partial aggregate removes repeats
before the shuffle, so even a huge group of identical rows collapses map
side. The join then shuffles only the projected columns, and adaptive
execution splits a skewed join partition if one crash is hot.

The ``pair_*``/``join_pairs`` forms take sides that are already distinct,
so a job can stage one deduplicated table and pair it several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.columns import FACTOR_COLUMNS, crash_key, damage_rating

# Columns of a person-unit pair: keys, then person columns, then unit ones.
PERSON_PAIR_COLUMNS = ("crash_id", "unit_nbr", "prsn_nbr", "prsn_ethnicity_id",
                       "drvr_zip", "drvr_lic_type_id")
UNIT_PAIR_COLUMNS = ("veh_body_styl_id", "veh_make_id", "veh_color_id",
                     "veh_lic_state_id") + FACTOR_COLUMNS


def dedup(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column; NULLs compare equal."""
    return df.dropDuplicates()


def row_key(df: DataFrame, columns=()) -> list[Column]:
    """Columns that are equal exactly where whole rows are: ``columns``, and the others in short.

    A SHA-256 fingerprint stands for all other texts and integers. Each enters
    it with its length, and NULL as a mark of its own. Other types stay columns.
    """
    kept, key, told = {name.lower() for name in columns}, [F.col(f"`{name}`") for name in columns], []
    for field in df.schema.fields:
        if field.name.lower() in kept:
            continue
        value = F.col(f"`{field.name}`")
        if field.dataType == T.StringType() or isinstance(field.dataType, T.IntegralType):
            text = value.cast("string")
            told.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
        else:
            key.append(value)
    return [*key, F.unhex(F.sha2(F.concat(*told), 256)).alias("_others")] if told else key


def distinct_rows(df: DataFrame, columns, stored: bool = False) -> DataFrame:
    """The distinct whole rows of ``df``, narrowed to ``columns``; only these and a fingerprint are shuffled.

    Of a ``stored`` table, which is cheap to read three times, only rows that
    may have a repeat are shuffled.
    """
    if stored:
        again, once = split_repeats(df)
        return once.select(*columns).union(distinct_rows(again, columns))
    return df.select(*row_key(df, columns)).dropDuplicates().select(*columns)


# Bits in the map of hashes: 4 MB, or half a million words of 64, whatever the input.
MAP_BITS = 1 << 25


def split_by_hash(rows: DataFrame, row_hash: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose hash may be among ``hashes``, and those whose hash is surely not.

    ``hashes`` has one column of BIGINT hashes. They are marked in a bit map of
    fixed size that every task gets, so the split shuffles no rows. Two hashes
    may share a bit: what is done with the first part must not rely on a match.
    """
    def word(value: Column) -> Column:
        return F.shiftright(F.pmod(value, F.lit(MAP_BITS)), 6).alias("_word")

    def bit(value: Column) -> Column:
        return F.pmod(value, F.lit(64)).cast("int")

    value = F.col(f"`{hashes.columns[0]}`")
    marks = hashes.select(word(value), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(value)).alias("_bit")) \
        .groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    looked_up = rows.withColumns({"_hash": row_hash, "_word": word(row_hash)}).join(F.broadcast(marks), "_word", "left")
    marked = F.coalesce(F.getbit("_bits", bit(F.col("_hash"))) == 1, F.lit(False))
    return tuple(looked_up.where(part).drop("_hash", "_word", "_bits") for part in (marked, ~marked))


def split_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of a stored table that may have a repeat, and those that surely have none.

    A hash of each row's plain texts and integers tells which these are; only
    hashes are shuffled.
    """
    plain = [F.col(f"`{field.name}`") for field in df.schema.fields
             if field.dataType == T.StringType() or isinstance(field.dataType, T.IntegralType)]
    row_hash = F.xxhash64(F.lit(0), *plain)
    repeated = df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return split_by_hash(df, row_hash, repeated.select("_hash"))


def drop_repeats(df: DataFrame) -> DataFrame:
    """``dedup`` for a stored table of wide rows: only rows that may have a repeat are shuffled whole.

    The table is read three times.
    """
    again, once = split_repeats(df)
    return once.union(dedup(again))


# ------------------------------------------------------------ person-unit
def join_pairs(distinct_persons: DataFrame, distinct_units: DataFrame,
               person_cols=PERSON_PAIR_COLUMNS,
               unit_cols=UNIT_PAIR_COLUMNS) -> DataFrame:
    """Join already-distinct persons and units on crash and unit number."""
    p = distinct_persons.select(*person_cols)
    u = distinct_units.select("crash_id", "unit_nbr", *unit_cols)
    # Sizes guessed from compressed files are far too low for a few columns, and
    # Spark would gather one side in the driver: a merge join keeps both apart.
    return p.join(u.hint("merge"), ["crash_id", "unit_nbr"], "inner").select(
        *person_cols, *unit_cols)


def pair_persons(persons: DataFrame, distinct_units: DataFrame,
                 person_cols=PERSON_PAIR_COLUMNS,
                 unit_cols=UNIT_PAIR_COLUMNS) -> DataFrame:
    """Pair distinct person rows with already-distinct unit rows."""
    return join_pairs(distinct_rows(persons, person_cols), distinct_units,
                      person_cols, unit_cols)


def person_units(persons: DataFrame, units: DataFrame,
                 person_cols=PERSON_PAIR_COLUMNS,
                 unit_cols=UNIT_PAIR_COLUMNS) -> DataFrame:
    """Pair each distinct person row with each distinct unit row.

    Pairs match on equal ``crash_id`` and ``unit_nbr``; NULL keys match
    nothing. One output row per pair, so output rows may repeat when the
    inputs differ only in columns not returned.
    """
    return pair_persons(persons, distinct_rows(units, ("crash_id", "unit_nbr", *unit_cols)),
                        person_cols, unit_cols)


# ------------------------------------------------------------ unit-damage
SCALE_COLUMNS = ("veh_dmag_scl_1_id", "veh_dmag_scl_2_id")


def _ratings() -> list[Column]:
    return [damage_rating("veh_dmag_scl_1_id").alias("rating1"),
            damage_rating("veh_dmag_scl_2_id").alias("rating2")]


def distinct_unit_facts(units: DataFrame, stored: bool = False) -> DataFrame:
    """Distinct unit rows narrowed to what both pairings need.

    Deduplication happens on the whole row first; the narrow result can be
    staged once and feed both ``join_pairs`` and ``pair_damages``. ``stored``
    is that of ``distinct_rows``.
    """
    columns = ("crash_id", "unit_nbr", *UNIT_PAIR_COLUMNS, "fin_resp_type_id")
    return distinct_rows(units, columns + SCALE_COLUMNS, stored).select(*columns, *_ratings())


def pair_damages(distinct_units: DataFrame, damages: DataFrame) -> DataFrame:
    """Pair already-distinct unit rows (with ratings) with the distinct
    damage rows of their crash."""
    d = (dedup(damages)
         .select(crash_key("crash_id").alias("_key"), "damaged_property")
         .filter(F.col("_key").isNotNull()))
    u = distinct_units
    # As in join_pairs, a merge join keeps either side out of the driver.
    return (u.join(d.hint("merge"), u["crash_id"] == d["_key"], "inner")
             .select("crash_id", "unit_nbr", "fin_resp_type_id",
                     "damaged_property", "rating1", "rating2"))


def unit_damages(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Pair each distinct unit row with each distinct damage row of its crash.

    A damage row's crash number is read from text (outer spaces removed,
    leading zeros allowed); unreadable numbers match nothing. Returns the
    unit's crash_id, unit_nbr, fin_resp_type_id, the damaged property as
    stored and the two damage ratings.
    """
    columns = ("crash_id", "unit_nbr", "fin_resp_type_id")
    facts = distinct_rows(units, columns + SCALE_COLUMNS).select(*columns, *_ratings())
    return pair_damages(facts, damages)


# ------------------------------------------------------------- semi joins
def keep_top_values(df: DataFrame, column: str, top: DataFrame) -> DataFrame:
    """Rows whose ``column`` value is in ``top`` (a semi join).

    Spark sees the limit of a top-N list and broadcasts it by itself. NULL
    values match nothing.
    """
    values = top.select(F.col(column).alias("_value")).filter(
        F.col("_value").isNotNull())
    return df.join(values, df[column] == values["_value"], "left_semi")


def rows_with_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Rows of a stored table whose ``key`` is in ``keys``: a semi join for wide rows.

    ``keys`` has one column. Keys are shuffled, and of the rows only those
    whose key may be taken for another one by its hash. The table is read
    three times. NULL matches nothing.
    """
    name = keys.columns[0]
    maybe, _ = split_by_hash(rows, F.xxhash64(key), keys.select(F.xxhash64(name)))
    mistaken = maybe.select(key.alias(name)).distinct().join(keys, name, "left_anti")
    unsure, sure = split_by_hash(maybe, F.xxhash64(key), mistaken.select(F.xxhash64(name)))
    return sure.union(unsure.join(keys, key == keys[name], "left_semi"))
