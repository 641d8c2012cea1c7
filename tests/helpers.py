"""Small hand-built feed tables for edge-case tests."""

from __future__ import annotations

from crashlens.sources.schemas import DAMAGES_SCHEMA, PERSONS_SCHEMA, UNITS_SCHEMA


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    for row in rows:
        unknown = set(row) - set(names)
        assert not unknown, unknown
    return [tuple(row.get(n) for n in names) for row in rows]


def persons_df(spark, rows):
    return spark.createDataFrame(_rows(PERSONS_SCHEMA, rows), PERSONS_SCHEMA)


def units_df(spark, rows):
    return spark.createDataFrame(_rows(UNITS_SCHEMA, rows), UNITS_SCHEMA)


def damages_df(spark, rows):
    return spark.createDataFrame(_rows(DAMAGES_SCHEMA, rows), DAMAGES_SCHEMA)
