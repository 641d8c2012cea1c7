"""Session settings and shared scratch space.

The library never creates its own SparkSession inside an analysis; callers
pass one in. ``build_session`` is a convenience for scripts and tests with
settings suited to the crash workloads: adaptive execution (runtime
coalescing of shuffle partitions and splitting of skewed join partitions),
a RocksDB state store for streams (the person-unit stream keeps every
distinct person row as state, which must not live in executor memory) and
no web UI.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings applied by build_session; every one is a standard Spark option.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "crashlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a SparkSession with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Taken from the session: the SparkContext's checkpoint folder, else the
    ``spark.checkpoint.dir`` setting. It is an error if neither is set: a
    folder that the executors do not share would lose what they write.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
