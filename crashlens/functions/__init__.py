"""Column expressions shared by the analyses; all are built-in Spark functions."""

from crashlens.functions.columns import (
    ALCOHOL,
    FACTOR_COLUMNS,
    INSURANCE,
    SPEED,
    UNLICENSED_LABELS,
    casualties,
    contains_any,
    crash_key,
    crash_key_reason,
    csv_field,
    damage_rating,
    death_hour,
    is_licensed,
    is_two_wheeler,
    two_wheeler_kind_flags,
)

__all__ = [
    "ALCOHOL", "FACTOR_COLUMNS", "INSURANCE", "SPEED", "UNLICENSED_LABELS",
    "casualties", "contains_any", "crash_key", "crash_key_reason",
    "csv_field", "damage_rating", "death_hour", "is_licensed", "is_two_wheeler",
    "two_wheeler_kind_flags",
]
