"""Feed schemas and readers."""

from crashlens.sources.feeds import (
    load_feeds,
    load_table,
    read_damages_csv,
    read_persons_csv,
    read_units_csv,
)
from crashlens.sources.schemas import (
    DAMAGES_SCHEMA,
    PERSONS_SCHEMA,
    UNITS_SCHEMA,
)

__all__ = [
    "DAMAGES_SCHEMA", "PERSONS_SCHEMA", "UNITS_SCHEMA",
    "load_feeds", "load_table",
    "read_damages_csv", "read_persons_csv", "read_units_csv",
]
