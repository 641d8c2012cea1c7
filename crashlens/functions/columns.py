"""Predicates and derived columns of the crash analyses.

Every function returns a ``pyspark.sql.Column`` built from built-in
expressions, so it runs inside whole-stage code generation and can be
pushed to the scan where Catalyst allows. Labels compare exactly: case,
outer spaces and Unicode matter, and ``NA``/``UNKNOWN`` are ordinary values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three contributing-factor columns of a unit.
FACTOR_COLUMNS = ("contrib_factr_1_id", "contrib_factr_2_id",
                  "contrib_factr_p1_id")

# Text searched for in the contributing factors and the insurance type.
ALCOHOL = "ALCOHOL"
SPEED = "SPEED"
INSURANCE = "INSURANCE"

# Licence types that do not count as a licensed driver.
UNLICENSED_LABELS = ("NA", "UNKNOWN", "UNLICENSED")

# Body styles and unit description counted as two-wheelers.
MOTORCYCLE_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")
PEDALCYCLIST = "PEDALCYCLIST"

# A crash number read from text: optional sign, then decimal digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(columns, text: str) -> Column:
    """True when any column contains ``text`` (case-sensitive substring).

    NULL columns do not match; the result is NULL (dropped by a filter) only
    when no column matches and at least one is NULL.
    """
    tests = [_col(c).contains(text) for c in columns]
    return reduce(lambda a, b: a | b, tests)


def casualties() -> Column:
    """Injuries plus deaths of a row, NULL when either count is NULL.

    Widened to 64 bits first so that a sum over many rows cannot overflow.
    """
    return F.col("tot_injry_cnt").cast("bigint") + F.col("death_cnt")


def damage_rating(label: str | Column) -> Column:
    """The damage rating in a scale label such as ``DAMAGED 5``.

    The 9th character read as a decimal digit; NULL when the label is NULL,
    shorter than 9 characters, or that character is not a digit 0-9.
    """
    ninth = F.substring(_col(label), 9, 1)
    return F.when(ninth.rlike("^[0-9]$"), ninth.cast("int"))


def is_licensed(column: str | Column = "drvr_lic_type_id") -> Column:
    """A licence type other than the unlicensed placeholders; NULL is not."""
    c = _col(column)
    return c.isNotNull() & ~c.isin(*UNLICENSED_LABELS)


def is_two_wheeler() -> Column:
    """Motorcycle or police motorcycle body style, or a pedal cyclist unit."""
    return (F.col("veh_body_styl_id").isin(*MOTORCYCLE_STYLES)
            | (F.col("unit_desc_id") == PEDALCYCLIST))


def two_wheeler_kind_flags() -> list[tuple[str, Column]]:
    """(kind, test) pairs for counting two-wheelers by kind."""
    return [(style, F.col("veh_body_styl_id") == style)
            for style in MOTORCYCLE_STYLES] + [
        (PEDALCYCLIST, F.col("unit_desc_id") == PEDALCYCLIST)]


def crash_key(text: str | Column) -> Column:
    """A crash number read from text, as a 64-bit integer.

    Outer spaces are removed; the rest must be a base-10 integer (leading
    zeros allowed) within the signed 64-bit range. Anything else, NULL
    included, gives NULL.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))


def crash_key_reason(text: str | Column) -> Column:
    """Why a crash number cannot be read: ``missing`` or ``not a number``.

    NULL when the text reads as a key.
    """
    c = _col(text)
    return (F.when(c.isNull(), F.lit("missing"))
            .when(crash_key(c).isNull(), F.lit("not a number")))


# A place such as "FENCE AT 12 ELM ST": a house number, then the street.
_STREET = r"(?s) AT [0-9]+ (.*[^ ].*)"


def street(text: str | Column = "damaged_property") -> Column:
    """The street that a damaged-property text names, without outer spaces;
    NULL if it names none."""
    return F.nullif(F.trim(F.regexp_extract(_col(text), _STREET, 1)), F.lit(""))


# Time of death as text: 24-hour "HH:MM", or 12-hour "hmmAM"/"hhmmPM".
_CLOCK_24H = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
_CLOCK_12H = r"^(1[0-2]|[1-9])[0-5][0-9](AM|PM)\z"


def death_hour(text: str | Column = "prsn_death_time") -> Column:
    """Hour of day 0-23 of a recorded time of death; NULL if unreadable.

    Reads ``14:05`` as 14, ``243PM`` as 14, ``1205AM`` as 0, ``1200PM``
    as 12.
    """
    t = _col(text)
    hour12 = F.regexp_extract(t, _CLOCK_12H, 1).cast("int")
    return (F.when(t.rlike(_CLOCK_24H),
                   F.regexp_extract(t, _CLOCK_24H, 1).cast("int"))
            .when(t.rlike(_CLOCK_12H),
                  hour12 % 12 + F.when(t.endswith("PM"), 12).otherwise(0)))


def csv_field(value: str | Column) -> Column:
    """A value as one comma-separated field.

    NULL becomes an empty field; text holding a comma, a double quote or a
    line break is enclosed in double quotes with inner quotes doubled.
    """
    text = _col(value).cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')),
                      F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))
