"""crashlens: road-crash analytics on Apache Spark.

The library reads three raw crash-report feeds (units, persons and damaged
property), pairs and deduplicates them, and answers questions about
fatalities, two-wheelers, casualties by vehicle make, alcohol, speeding and
severe damage. Every analysis is a function from DataFrames to a lazy
DataFrame; the caller owns the SparkSession and triggers execution.

Subpackages:

- ``sources``   feed schemas and readers (CSV feeds, Parquet tables)
- ``functions`` column expressions (predicates, damage ratings, key parsing)
- ``operators`` reusable relational building blocks (dedup, pairing joins,
  deterministic ranking, profiling)
- ``plans``     the analyses, data-quality checks and the daily report job
- ``sinks``     single-file report writers with atomic replacement
- ``streaming`` incremental versions of the counts and ingests
- ``jobs``      one entry point per analysis taking ``(spark, data_dir)``
- ``cli``       command line for the daily report
- ``session``   recommended settings, the shared folder
- ``files``     small Hadoop file-system helpers for report folders
"""

__version__ = "0.1.0"
