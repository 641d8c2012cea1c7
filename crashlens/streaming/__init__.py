"""Incremental versions of the counts and ingests (Structured Streaming).

Every stream reads feed files as they land (any file source works), keeps
its progress in a checkpoint folder and writes results so that a restart
from the checkpoint neither loses nor double-counts a row.
"""

from crashlens.streaming.aggregates import (
    casualties_by_make_stream,
    compact_changes,
    female_state_counts_stream,
    latest_values,
    male_fatalities_stream,
    read_casualties_by_make,
    read_female_state_counts,
    read_scalar_count,
    two_wheelers_stream,
)
from crashlens.streaming.feeds import feed_stream, run_until_caught_up
from crashlens.streaming.ingest import (
    damages_ingest_stream,
    person_units_stream,
    read_ingested,
    stage_distinct_units,
)

__all__ = [
    "casualties_by_make_stream", "compact_changes", "damages_ingest_stream",
    "feed_stream", "female_state_counts_stream", "latest_values",
    "male_fatalities_stream", "person_units_stream", "read_casualties_by_make",
    "read_female_state_counts", "read_ingested", "read_scalar_count",
    "run_until_caught_up", "stage_distinct_units", "two_wheelers_stream",
]
