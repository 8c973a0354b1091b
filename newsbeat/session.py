"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL settings every job relies on: UTC day boundaries and adaptive execution,
# which coalesces small shuffle partitions and splits skewed join partitions
# (one keyword or one repeated text can hold a third of all records).
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON object that repeats a member name is valid; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "newsbeat",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SQL_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    # Streaming deduplication and windowed state live in RocksDB, off the JVM
    # heap, so state that grows with distinct records does not pressure GC.
    builder = builder.config("spark.sql.streaming.stateStore.providerClass",
                             "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_defaults(spark)
    return spark


def apply_sql_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, model bundles and job tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), else one below the warehouse, which
    every executor can reach too.  Machine-local temporary folders are never
    used: other executors could not see them.
    """
    ctx_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and ctx_dir:
        # SparkContext appends a random child folder; its parent is the shared root.
        return ctx_dir.rstrip("/").rsplit("/", 1)[0]
    root = (root or spark.conf.get("spark.sql.warehouse.dir") + "/_shared").rstrip("/")
    if not ctx_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder; callers pass stable names."""
    return "/".join([shared_dir(spark), *[p.strip("/") for p in parts]])


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return job_dir(spark, "runs", f"{kind}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used before a job overwrites data it has read, and to run an expensive
    plan once when its result is both written and returned.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
